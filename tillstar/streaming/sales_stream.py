"""Structured Streaming over landed till files.

* ``landed_sales``: a file stream of raw till exports (declared raw schema),
  parsed per value exactly as the batch path does.
* ``start_ingest``: appends parsed lines to a Parquet sales table; the file
  sink and the checkpoint make every line land exactly once across stops.
* ``store_totals`` / ``daily_store_totals`` / ``daily_totals_with_lateness``:
  stateful aggregations kept in the checkpoint's state store.
* ``start_totals``: emits only the keys a micro-batch changed, into a
  changelog folder with one sub-folder per batch id. A replayed batch
  overwrites its own folder, so the sink is idempotent; ``latest_totals``
  reads the newest row of every key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstar.functions.money import money, round_half_up
from tillstar.operators.clean import CLEAN_COLUMNS, parse_sales
from tillstar.operators.quality import utc_date
from tillstar.sources.extracts import POS_TRANSACTIONS_SCHEMA



def _zero():
    return F.lit(0).cast("decimal(18,4)")


def landed_sales(spark: SparkSession, source_dir: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Parsed sales lines from Parquet till files landing under ``source_dir``."""
    reader = (spark.readStream.schema(POS_TRANSACTIONS_SCHEMA)
              .option("recursiveFileLookup", "true"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return parse_sales(reader.parquet(source_dir))


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer


def start_ingest(sales: DataFrame, table_dir: str, checkpoint_dir: str,
                 available_now: bool = True) -> StreamingQuery:
    """Append parsed lines to a durable Parquet sales table, exactly once."""
    writer = (sales.select(*CLEAN_COLUMNS).writeStream.format("parquet")
              .option("checkpointLocation", checkpoint_dir).outputMode("append"))
    return _trigger(writer, available_now).start(table_dir)


def store_totals(sales: DataFrame) -> DataFrame:
    """Running per-store line count and exact revenue (NULL totals count 0)."""
    return sales.groupBy("city", "branch").agg(
        F.count(F.lit(1)).cast("bigint").alias("transaction_count"),
        F.sum(F.coalesce(money(F.col("total")), _zero())).alias("revenue"))


def daily_store_totals(sales: DataFrame) -> DataFrame:
    """Running per-store, per-sale-day totals; late lines update their day."""
    return (sales.where(F.col("date").isNotNull())
            .groupBy("city", "branch", "date")
            .agg(F.count(F.lit(1)).cast("bigint").alias("transaction_count"),
                 F.sum(F.coalesce(money(F.col("total")), _zero())).alias("revenue")))


def daily_totals_with_lateness(sales: DataFrame, allowed_lag_days: int = 7) -> DataFrame:
    """Per store and sale day: lines within the lateness allowance, and those
    that landed too late (counted apart, never silently lost).

    Whether a line is on time depends only on its own sale and landing dates,
    so the result does not depend on how lines are cut into micro-batches.
    """
    dated = sales.where(F.col("date").isNotNull())
    lag = F.datediff(utc_date(F.col("landed_at")), F.col("date"))
    on_time = lag <= allowed_lag_days
    return dated.groupBy("city", "branch", "date").agg(
        F.count(F.when(on_time, F.lit(1))).cast("bigint").alias("counted_lines"),
        F.sum(F.when(on_time, F.coalesce(money(F.col("total")), _zero())).otherwise(_zero()))
        .alias("revenue"),
        F.count(F.when(~on_time, F.lit(1))).cast("bigint").alias("dropped_lines"))


def changelog_writer(out_dir: str):
    """foreachBatch function writing a batch's changed rows to ``batch_id=<id>``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/batch_id={batch_id}")
    return write


def start_totals(totals: DataFrame, out_dir: str, checkpoint_dir: str,
                 available_now: bool = True, state_partitions: int | None = None
                 ) -> StreamingQuery:
    """Run a stateful aggregation, writing changed keys per micro-batch.

    ``state_partitions`` sets how many partitions hold the aggregation state
    when the query first starts (the checkpoint keeps that number across
    restarts); by default the session's shuffle partitions are used. Size it
    to the state (stores, or stores x days), not to the input.
    """
    spark = totals.sparkSession
    writer = (totals.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint_dir)
              .foreachBatch(changelog_writer(out_dir)))
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    if state_partitions:
        spark.conf.set(key, str(state_partitions))
    try:
        return _trigger(writer, available_now).start()
    finally:
        spark.conf.set(key, previous)


SNAPSHOT_DIR = "_snapshot"


def _newest(spark: SparkSession, out_dir: str, keys: list[str]) -> DataFrame:
    """Newest row per key with its batch id, from the latest snapshot and the
    batches written after it."""
    base = out_dir.rstrip("/")
    log = spark.read.parquet(base)
    try:
        snaps = spark.read.parquet(f"{base}/{SNAPSHOT_DIR}")
        upto = snaps.agg(F.max("upto")).first()[0]
    except Exception:
        snaps, upto = None, None
    if upto is not None:
        log = log.where(F.col("batch_id") > upto).unionByName(
            snaps.where(F.col("upto") == upto).withColumnRenamed("upto", "batch_id"))
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    newest = log.groupBy(*keys).agg(
        F.max_by(F.struct(*values, "batch_id"), F.col("batch_id")).alias("v"))
    return newest.select(*keys, *[F.col("v")[c].alias(c) for c in values + ["batch_id"]])


def compact_totals(spark: SparkSession, out_dir: str, keys: list[str]) -> int | None:
    """Fold the changelog into a snapshot of the newest row per key.

    The snapshot is written under ``_snapshot/upto=<batch id>`` (a folder that
    readers of the changelog skip); later reads start from the newest
    snapshot and only read batches written after it. Returns the batch id the
    snapshot covers, or None when there is nothing to fold.
    """
    newest = _newest(spark, out_dir, keys)
    upto = newest.agg(F.max("batch_id")).first()[0]
    if upto is None:
        return None
    (newest.where(F.col("batch_id") <= upto).drop("batch_id")
     .write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/{SNAPSHOT_DIR}/upto={upto}"))
    return upto


def latest_totals(spark: SparkSession, out_dir: str, keys: list[str]) -> DataFrame:
    """The newest emitted row of every key, with revenue rounded half up."""
    newest = _newest(spark, out_dir, keys).drop("batch_id")
    cols = []
    for c in newest.columns:
        if c in keys:
            continue
        if c == "revenue":
            cols.append(round_half_up(F.col(c)).alias("total_revenue"))
        else:
            cols.append(F.col(c))
    return newest.select(*keys, *cols)
