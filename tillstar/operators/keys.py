"""Dense surrogate keys.

* ``sorted_keys``: 1..n in the sort order of a small, already aggregated table.
* ``first_seen_keys``: 1..n in order of each group's first input position.
* ``sequence_ids``: 1..n over a large table in input order, without sending
  the table through a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.session import ensure_checkpoint_dir

# Rows per numbering bucket of ``sequence_ids``: bounds the work of one window
# partition even when a single source file holds a large share of all rows.
DEFAULT_BLOCK_ROWS = 1 << 20


# Largest table, in rows, that is broadcast to every task.
BROADCAST_ROW_LIMIT = 200_000


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of a small derived table by checkpointing it."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def checked_broadcast(df: DataFrame, limit_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast-hint ``df`` only when its counted size is within the limit.

    ``df`` should be materialized so that counting it is cheap; above the
    limit it is returned as is and Spark chooses a shuffle join.
    """
    return F.broadcast(df) if df.count() <= limit_rows else df


def sorted_keys(df: DataFrame, order: list[str], key: str) -> DataFrame:
    """Number the rows of a small table 1..n in ``order`` (code-point order for text).

    The window has no partition, so ``df`` must be bounded: a dimension, never
    a fact.
    """
    w = Window.orderBy(*[F.col(c).asc_nulls_first() for c in order])
    return df.select(F.row_number().over(w).cast("bigint").alias(key), *df.columns)


def first_seen_keys(df: DataFrame, group: list[str], position: list[str],
                    key: str) -> DataFrame:
    """One row per distinct ``group``, keyed 1..n by earliest ``position``.

    The aggregation is partial on the map side, so only one row per group and
    task is shuffled however skewed the groups are; the numbering window runs
    on the small grouped result.
    """
    first = (df.groupBy(*group)
               .agg(F.min(F.struct(*[F.col(c) for c in position])).alias("_first")))
    w = Window.orderBy(F.col("_first").asc_nulls_first(),
                       *[F.col(c).asc_nulls_first() for c in group])
    return first.select(F.row_number().over(w).cast("bigint").alias(key), *group)


def prefix_offsets(counts: DataFrame, order: list[Column], size: str, out: str,
                   partitions: int | None = None) -> DataFrame:
    """Add ``out`` = the sum of ``size`` over all rows before this one in ``order``.

    A two-level prefix sum: rows are range-partitioned by ``order``, each range
    gets the total of the ranges before it from a table with one row per range,
    and the running sum inside a range is a window partitioned by range. No
    step gathers the whole table into one task. The ranged table is stored once,
    since computing it again could draw other range bounds.
    """
    # Without an explicit count, ranges follow the session's shuffle partitions
    # and adaptive execution may merge neighbouring ones; merged ranges stay in
    # key order, so partition ids still order the ranges.
    ensure_checkpoint_dir(counts.sparkSession)
    ranged = (counts.repartitionByRange(partitions, *order) if partitions
              else counts.repartitionByRange(*order)).withColumn(
        "_range", F.spark_partition_id()).checkpoint()
    totals = ranged.groupBy("_range").agg(F.sum(size).alias("_range_rows"))
    before_range = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("_range", F.coalesce(F.sum("_range_rows").over(before_range),
                                               F.lit(0)).alias("_base"))
    before = Window.partitionBy("_range").orderBy(*order) \
        .rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local", F.coalesce(F.sum(size).over(before), F.lit(0)))
    return (local.join(bases, "_range")
            .withColumn(out, F.col("_base") + F.col("_local"))
            .drop("_range", "_base", "_local", size))


def sequence_ids(df: DataFrame, order: list[str], key: str,
                 block_rows: int = DEFAULT_BLOCK_ROWS, first: int | None = None) -> DataFrame:
    """Add ``key`` = 1..n following ``order``; the last order column is integral.

    Rows are cut into buckets of the leading order columns plus a block of the
    last one, and numbered inside their bucket by a window partitioned on the
    bucket, so no task sees more than one block of rows. The table of
    per-bucket counts gives each bucket its offset through a distributed
    prefix sum. NULLs in order columns sort first. Rows
    equal in every order column take consecutive numbers in an unspecified
    order.

    With ``first``, only the rows numbered 1 to ``first`` are returned, and only
    the buckets that hold them (at most ``first``) are shuffled.
    """
    return numbered(with_offsets(df, order, block_rows, first), order[-1], key, first)


def with_offsets(df: DataFrame, order: list[str], block_rows: int = DEFAULT_BLOCK_ROWS,
                 first: int | None = None) -> DataFrame:
    """Add ``_offset``, the number of rows in all buckets before the row's own.

    It also tells buckets apart, so :func:`numbered` needs no other order column
    than the last: a caller can drop the rest before the rows are shuffled. With
    ``first``, only buckets that hold one of the first rows are kept.
    """
    last = order[-1]
    lead = order[:-1]
    # Null-free bucket columns: a NULL flag and a value with NULL replaced.
    bucket_cols = []
    exprs = {}
    for i, c in enumerate(lead):
        exprs[f"_n{i}"] = F.col(c).isNull()
        exprs[f"_v{i}"] = F.coalesce(F.col(c), F.lit("").cast(df.schema[c].dataType))
        bucket_cols += [f"_n{i}", f"_v{i}"]
    exprs["_block"] = F.coalesce(F.floor(F.col(last) / F.lit(block_rows)), F.lit(-1))
    bucket_cols.append("_block")
    blocked = df.withColumns(exprs)
    counts = blocked.groupBy(*bucket_cols).agg(F.count(F.lit(1)).alias("_rows"))
    sort_keys = []
    for i in range(len(lead)):
        sort_keys += [F.col(f"_n{i}").desc(), F.col(f"_v{i}").asc()]
    sort_keys.append(F.col("_block").asc())
    offsets = prefix_offsets(counts, sort_keys, "_rows", "_offset")
    if first is not None:
        offsets = offsets.where(F.col("_offset") < first)
    return blocked.join(checked_broadcast(offsets), bucket_cols).drop(*bucket_cols)


def position(last: str, block_rows: int = DEFAULT_BLOCK_ROWS) -> Column:
    """A number that grows with the input position of a row of :func:`with_offsets`.

    Only rows equal in every order column share one.
    """
    return F.col("_offset") * (block_rows + 1) + F.coalesce(F.pmod(F.col(last), F.lit(block_rows)) + 1, F.lit(0))


def numbered(df: DataFrame, last: str, key: str, first: int | None = None) -> DataFrame:
    """Replace ``_offset`` (see :func:`with_offsets`) by ``key``, up to ``first`` if given."""
    if first is not None:
        df = df.orderBy("_offset", F.col(last).asc_nulls_first()).limit(first)
    rank = F.row_number().over(Window.partitionBy("_offset").orderBy(F.col(last).asc_nulls_first()))
    return df.withColumn(key, (F.col("_offset") + rank).cast("bigint")).drop("_offset")
