import pytest
from pyspark.sql import functions as F

from tillstar.operators import expand as X
from tillstar.plans.summaries import expected_revenue, expansion_reconciliation

SUMMARY = "product_line string, city string, branch string, total_transactions string, " \
          "avg_transaction_value string, avg_customer_rating string"


def _summary(spark, rows):
    return spark.createDataFrame(rows, SUMMARY)


def test_counts_truncate_and_skip_non_positive(spark):
    raw = _summary(spark, [("Toys", "N", "B1", "0", "10", "7"),
                           ("Toys", "N", "B2", "-1", "10", "7"),
                           ("Food", "N", "B3", "2.9", "10", "7"),
                           ("Food", "N", "B4", "10000", "10", "7")])
    rows = X.expand_counts(X.prepared_summary(raw), chunk_rows=700)
    counts = {r["branch"]: r["c"] for r in rows.groupBy("branch").agg(F.count("*").alias("c"))
              .collect()}
    assert counts == {"B3": 2, "B4": 10000}
    seqs = rows.where(F.col("branch") == "B4").select("seq").orderBy("seq").collect()
    assert [r[0] for r in seqs] == list(range(1, 10001))
    ids = X.expand_summary(raw).where(F.col("seq") == 10000).first()["invoice_id"]
    assert ids == "INV-10000-FOO-B4"


def test_null_count_is_an_error(spark):
    raw = _summary(spark, [("Toys", "N", "B1", None, "10", "7")])
    with pytest.raises(Exception):
        X.expand_summary(raw).collect()


def test_draw_ranges_and_nulls(spark):
    raw = _summary(spark, [("Fresh produce", "N", "S0012", "400", "50", "8"),
                           ("Toys", "N", "S0013", "30", None, None)])
    rows = X.expand_summary(raw)
    s = rows.where(F.col("branch") == "S0012").agg(
        F.min("date"), F.max("date"), F.min("time"), F.max("time"), F.min("quantity"),
        F.max("quantity"), F.min("unit_price"), F.max("unit_price"), F.min("total"),
        F.max("total"), F.min("rating"), F.max("rating")).first()
    assert str(s[0]) >= "2024-01-01" and str(s[1]) <= "2024-03-30"
    assert s[2] >= "09:00:00" and s[3] <= "21:59:59"
    assert s[4] >= 1 and s[5] <= 9
    assert s[6] > 10 and s[7] <= 50
    assert s[8] >= 40 and s[9] < 60
    assert s[10] >= 7.2 and s[11] < 8.8
    first = rows.where(F.col("seq") == 7).where(F.col("branch") == "S0012").first()
    assert first["invoice_id"] == "INV-0007-FRE-S0012"
    assert first["tax_5"] == first["gross_income"] == 2.5 and first["cogs"] == 35.0
    empty = rows.where(F.col("branch") == "S0013").first()
    assert empty["total"] is None and empty["rating"] is None
    assert empty["gross_margin_percentage"] == 30.0
    assert {r[0] for r in rows.select("payment").distinct().collect()} <= {
        "Cash", "Ewallet", "Credit card"}


def test_repeatable_whatever_the_partitioning(spark):
    raw = _summary(spark, [("Toys", "N", "B1", "50", "10", "7"),
                           ("Toys", "N", "B1", "50", "10", "7"),
                           ("Food", "S", "B2", "80", "20", "6")])
    a = sorted(tuple(r) for r in X.expand_summary(raw).collect())
    b = sorted(tuple(r) for r in X.expand_summary(raw.repartition(3)).collect())
    assert a == b and len(a) == 180
    # The repeated line expands again with its own draws.
    copies = X.expand_summary(raw).where(F.col("branch") == "B1").where(F.col("seq") == 1)
    assert copies.select("total").distinct().count() == 2


def test_defaults_without_average_columns(spark):
    raw = spark.createDataFrame([("Toys", "N", "Q1", "20")],
                                "product_line string, city string, branch string, "
                                "total_transactions string")
    rows = X.expand_summary(raw)
    s = rows.agg(F.min("total"), F.max("total"), F.min("rating"), F.max("rating"),
                 F.min("cogs"), F.max("tax_5")).first()
    assert s[0] >= 80 and s[1] < 120 and s[2] >= 6.3 and s[3] < 7.7
    assert s[4] == 70.0 and s[5] == 5.0


def test_reconciliation_and_expected_revenue(spark):
    raw = _summary(spark, [("Toys", "N", "B1", "12.0", "10", "7"),
                           ("Toys", "N", "B1", "3", "10", "7"),
                           ("Food", "N", "B1", "0", "20", "7"),
                           ("Food", "S", "B2", "7.5", None, "7")])
    rec = {(r["product_line"], r["branch"]): r for r in expansion_reconciliation(raw).collect()}
    assert rec[("Toys", "B1")]["declared"] == 15 and rec[("Toys", "B1")]["matches"]
    assert 8 <= rec[("Toys", "B1")]["mean_total"] < 12
    assert rec[("Food", "B1")]["expanded"] == 0 and rec[("Food", "B1")]["mean_total"] is None
    assert rec[("Food", "B2")]["mean_total"] is None
    est = {r["branch"]: tuple(r) for r in expected_revenue(raw).collect()}
    assert est["B1"] == ("N", "B1", 15, 150.0, 0, 2)
    assert est["B2"] == ("S", "B2", 7, None, 1, 1)


def test_count_anomalies(spark):
    raw = _summary(spark, [("Toys", "N", "B1", "12.0", "1", "1"), ("Toys", "N", "B1", "0", "1", "1"),
                           ("Toys", "N", "B1", "0", "1", "1"), ("Food", "N", "B1", "2.9", "1", "1"),
                           ("Food", "N", "B2", "-1", "1", "1"), ("Food", "N", "B3", "many", "1", "1")])
    got = sorted((r["raw_count"], r["issue"], r["occurrences"])
                 for r in X.count_anomalies(raw, "t").collect())
    assert got == [("-1", "non_positive", 1), ("0", "non_positive", 2),
                   ("2.9", "fractional", 1), ("many", "not_numeric", 1)]


def test_one_large_line_is_expanded_by_several_tasks(spark):
    rows = X.expand_counts(X.prepared_summary(_summary(spark, [("Toys", "N", "B1", "90000", "10", "7")])))
    per_task = [r["count"] for r in rows.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(per_task) == 90000
    assert len(per_task) > 1
