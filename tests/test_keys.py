import random

from pyspark.sql import functions as F

from tillstar.operators.keys import first_seen_keys, position, sequence_ids, sorted_keys, with_offsets


def test_sequence_ids_match_brute_force(spark):
    rnd = random.Random(7)
    rows = []
    for f in ["a.csv", "b.csv", "c.csv"]:
        for line in range(2, 2 + rnd.randint(5, 40)):
            rows.append((f, line, f"{f}:{line}"))
            if rnd.random() < 0.2:  # an exact repeat of the line
                rows.append((f, line, f"{f}:{line}"))
    rnd.shuffle(rows)
    df = spark.createDataFrame(rows, "source_file string, source_line long, v string")
    got = sequence_ids(df.repartition(5), ["source_file", "source_line"], "id", block_rows=4)
    got_rows = sorted((r["id"], r["source_file"], r["source_line"]) for r in got.collect())
    expect = sorted(rows)
    assert [r[0] for r in got_rows] == list(range(1, len(rows) + 1))
    assert [(r[1], r[2]) for r in got_rows] == [(r[0], r[1]) for r in expect]


def test_sequence_ids_do_not_depend_on_exchange_reuse(spark):
    df = spark.range(200_000).selectExpr("string(id % 977) AS f", "id AS n")
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        ids = sequence_ids(df, ["f", "n"], "id", block_rows=500)
        row = ids.selectExpr("count(DISTINCT id)", "min(id)", "max(id)").first()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert tuple(row) == (200_000, 1, 200_000)


def test_first_sequence_ids_equal_the_start_of_all(spark):
    df = spark.range(500).selectExpr("IF(id % 7 = 0, NULL, string(id % 7)) AS f", "id AS n")
    every = sequence_ids(df, ["f", "n"], "id", block_rows=20)
    for n in (0, 1, 33, 600):
        some = sequence_ids(df, ["f", "n"], "id", block_rows=20, first=n)
        assert sorted(some.collect(), key=lambda r: r["id"]) == \
            sorted(every.where(F.col("id") <= n).collect(), key=lambda r: r["id"])


def test_positions_sort_like_the_order_columns(spark):
    rows = [(f, n) for f in (None, "", "a", "b") for n in (None, 0, 3, 4, 5, 11, 11)]
    df = spark.createDataFrame(rows, "f string, n long").repartition(3)
    placed = with_offsets(df, ["f", "n"], block_rows=4).withColumn("p", position("n", 4)).collect()
    found = sorted(placed, key=lambda r: r.p)
    assert [(r.f, r.n) for r in found] == rows
    assert len({r.p for r in found}) == len(set(rows))


def test_first_seen_keys(spark):
    rows = [("x.csv", 5, "B", "N"), ("x.csv", 3, "A", "N"), ("w.csv", 9, "C", "S"),
            ("x.csv", 4, "B", "N"), ("x.csv", 3, "A", "N")]
    df = spark.createDataFrame(rows, "source_file string, source_line long, branch string, "
                                     "city string")
    keys = first_seen_keys(df, ["branch", "city"], ["source_file", "source_line"], "store_id")
    assert [tuple(r) for r in keys.orderBy("store_id").collect()] == [
        (1, "C", "S"), (2, "A", "N"), (3, "B", "N")]


def test_sorted_keys_code_point_order(spark):
    df = spark.createDataFrame([("toys",), ("Toys ",), ("Toys",), ("Älg",)], "product_line string")
    keys = sorted_keys(df, ["product_line"], "product_id")
    assert [r["product_line"] for r in keys.orderBy("product_id").collect()] == [
        "Toys", "Toys ", "toys", "Älg"]
    assert keys.agg(F.max("product_id")).first()[0] == 4
