import datetime as dt
import os
import tempfile
import time

from pyspark.sql import functions as F
from rows import raw_frame

from tillstar.functions.money import exact_sum, round_half_up
from tillstar.operators.clean import CLEAN_COLUMNS, parse_sales
from tillstar.streaming import sales_stream as S


def _land(spark, folder, days):
    """Write one file per landing day; later days get later modification times."""
    start = time.time() - 100
    for i, (day, records) in enumerate(days):
        path = os.path.join(folder, f"day={i:03d}")
        landed = dt.datetime.combine(day, dt.time(3, 0), tzinfo=dt.timezone.utc)
        raw_frame(spark, records, source_file=f"pos/landed={day}/t.csv").withColumn(
            "landed_at", F.lit(landed)).coalesce(1).write.parquet(path)
        for f in os.listdir(path):
            os.utime(os.path.join(path, f), (start + i, start + i))


DAYS = [
    (dt.date(2024, 4, 1), [dict(date="3/31/2024", total="10"), dict(date="4/1/2024", total="5"),
                           dict(branch="C", date="3/31/2024", total=None)]),
    (dt.date(2024, 4, 2), [dict(date="4/1/2024", total="7.25"), dict(date="junk", total="1")]),
    (dt.date(2024, 4, 20), [dict(date="3/31/2024", total="2"), dict(date="4/12/2024", total="3")]),
]


def _batch_view(spark, src):
    return parse_sales(spark.read.option("recursiveFileLookup", "true")
                       .schema(S.POS_TRANSACTIONS_SCHEMA).parquet(src))


def test_ingest_exactly_once_across_restart(spark):
    base = tempfile.mkdtemp(prefix="tillstar-stream-")
    src, out, ckpt = f"{base}/src", f"{base}/sales", f"{base}/ckpt"
    _land(spark, src, DAYS[:2])
    S.start_ingest(S.landed_sales(spark, src, 1), out, ckpt).awaitTermination()
    _land(spark, f"{src}/later", DAYS[2:])
    S.start_ingest(S.landed_sales(spark, src, 1), out, ckpt).awaitTermination()
    S.start_ingest(S.landed_sales(spark, src, 1), out, ckpt).awaitTermination()
    got = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    expect = sorted(tuple(r) for r in _batch_view(spark, src).select(*CLEAN_COLUMNS).collect())
    assert got == expect and len(got) == 7


def test_store_and_daily_totals_count_late_lines(spark):
    base = tempfile.mkdtemp(prefix="tillstar-stream-")
    src = f"{base}/src"
    _land(spark, src, DAYS)
    S.start_totals(S.store_totals(S.landed_sales(spark, src, 1)), f"{base}/s", f"{base}/c1") \
        .awaitTermination()
    stores = {(r["city"], r["branch"]): (r["transaction_count"], r["total_revenue"])
              for r in S.latest_totals(spark, f"{base}/s", ["city", "branch"]).collect()}
    assert stores == {("Northport", "B"): (6, 28.25), ("Northport", "C"): (1, 0.0)}
    S.start_totals(S.daily_store_totals(S.landed_sales(spark, src, 1)), f"{base}/d", f"{base}/c2") \
        .awaitTermination()
    daily = {(r["branch"], r["date"]): (r["transaction_count"], r["total_revenue"])
             for r in S.latest_totals(spark, f"{base}/d", ["city", "branch", "date"]).collect()}
    batch = _batch_view(spark, src).where(F.col("date").isNotNull()).groupBy(
        "branch", "date").agg(F.count("*").alias("n"),
                              round_half_up(exact_sum(F.coalesce(F.col("total"), F.lit(0.0)))))
    assert daily == {(r[0], r[1]): (r[2], r[3]) for r in batch.collect()}
    assert daily[("B", dt.date(2024, 3, 31))] == (2, 12.0)


def test_lateness_limit_records_dropped_lines(spark):
    base = tempfile.mkdtemp(prefix="tillstar-stream-")
    src = f"{base}/src"
    _land(spark, src, DAYS)
    S.start_totals(S.daily_totals_with_lateness(S.landed_sales(spark, src, 2), 7),
                   f"{base}/o", f"{base}/c").awaitTermination()
    got = {(r["branch"], r["date"]): (r["counted_lines"], r["total_revenue"], r["dropped_lines"])
           for r in S.latest_totals(spark, f"{base}/o", ["city", "branch", "date"]).collect()}
    assert got[("B", dt.date(2024, 3, 31))] == (1, 10.0, 1)
    assert got[("B", dt.date(2024, 4, 12))] == (0, 0.0, 1)
    assert got[("C", dt.date(2024, 3, 31))] == (1, 0.0, 0)


def test_compacted_changelog_reads_the_same(spark):
    base = tempfile.mkdtemp(prefix="tillstar-stream-")
    src = f"{base}/src"
    _land(spark, src, DAYS[:2])
    q = S.start_totals(S.store_totals(S.landed_sales(spark, src, 1)), f"{base}/o", f"{base}/c")
    q.awaitTermination()
    upto = S.compact_totals(spark, f"{base}/o", ["city", "branch"])
    assert upto is not None
    _land(spark, f"{src}/later", DAYS[2:])
    S.start_totals(S.store_totals(S.landed_sales(spark, src, 1)), f"{base}/o", f"{base}/c") \
        .awaitTermination()
    got = sorted(tuple(r) for r in S.latest_totals(spark, f"{base}/o", ["city", "branch"])
                 .collect())
    assert got == [("Northport", "B", 6, 28.25), ("Northport", "C", 1, 0.0)]
    assert S.compact_totals(spark, f"{base}/o", ["city", "branch"]) > upto
    again = sorted(tuple(r) for r in S.latest_totals(spark, f"{base}/o", ["city", "branch"])
                   .collect())
    assert again == got
