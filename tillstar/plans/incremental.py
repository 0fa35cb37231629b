"""Incremental warehouse refresh, one landing day at a time.

After every committed day the warehouse equals a full refresh over all lines
landed so far, whatever order the days arrive in:

* sales are stored once, under their landing day, with the names of their
  product line and store;
* a change log holds what the keys follow from: exact sums per product line, the
  first position of each store and the number of lines per block of a source
  file. A new day adds its own small change, so dimensions may shift without a
  stored sale being rewritten;
* reading attaches the keys: the log's state gives the dimensions, and each
  block's offset plus the rank inside it gives the dense ``sales_id``.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillstar.operators.clean import CLEAN_SCHEMA, parse_sales
from tillstar.operators.keys import DEFAULT_BLOCK_ROWS, prefix_offsets
from tillstar.operators.quality import utc_date
from tillstar.operators.star import (
    FACT_COLUMNS,
    PRODUCT_SET,
    STORE_SET,
    Star,
    checked_broadcast,
    keyed_sales,
    materialize,
    product_keys,
    store_keys,
)
from tillstar.session import new_run_dir
from tillstar.sources.change_log import ChangeLog, write_days
from tillstar.sources.extracts import read_pos
from tillstar.sources.warehouse import LoadRefused

LANDING_DAY = r"landed=([0-9]{4}-[0-9]{2}-[0-9]{2})"
BLOCK = f"coalesce(floor(source_line / {DEFAULT_BLOCK_ROWS}), -1) AS block"
MEASURES = ["unit_price", "cogs", "gross_margin_percentage"]

# Change rows by ``_gid``: a product line, a store (name and city) or a block of
# a source file.
BLOCK_SET = 5
CHANGE_KEYS = ["_gid", "name", "city", "block"]
CHANGE_SCHEMA = (
    "_gid long, name string, city string, block long, "
    "_first struct<source_file: string, source_line: long>, "
    + "".join(f"_{c}_sum decimal(38,4), _{c}_n long, " for c in MEASURES) + "lines long")
# The three change rows to which one sale adds.
SALE_ROWS = [
    f"""stack(3, {PRODUCT_SET}L, product_line, NULL, NULL, {STORE_SET}L, branch, city, NULL,
              {BLOCK_SET}L, source_file, NULL, block) AS (_gid, name, city, block)""",
    "struct(source_file, source_line) AS _first",
    *[e for c in MEASURES for e in (f"CAST(CAST({c} AS DECIMAL(18,4)) AS DECIMAL(38,4)) AS _{c}_sum",
                                    f"CAST({c} IS NOT NULL AS LONG) AS _{c}_n")],
    "1L AS lines"]
MERGED_ROWS = ["min(_first) AS _first",
               *[e for c in MEASURES for e in (f"sum(_{c}_sum) AS _{c}_sum", f"sum(_{c}_n) AS _{c}_n")],
               "sum(lines) AS lines"]
# Rows that would give a dimension a NULL.
INCOMPLETE = f"""CASE _gid WHEN {PRODUCT_SET} THEN name IS NOT NULL AND {" * ".join(f"_{c}_n" for c in MEASURES)} = 0
    WHEN {STORE_SET} THEN name IS NULL OR city IS NULL ELSE false END"""
LANDED_SCHEMA = T.StructType([*CLEAN_SCHEMA.fields, T.StructField("landing_date", T.DateType())])


def landing_day(source_file: Column, landed_at: Column) -> Column:
    """The landing day named in the file path, else the UTC date it landed."""
    named = F.try_to_date(F.regexp_extract(source_file, LANDING_DAY, 1), "yyyy-MM-dd")
    return F.coalesce(named, utc_date(landed_at))


def with_landing_day(sales: DataFrame) -> DataFrame:
    """Typed sales with their ``landing_date``."""
    return sales.withColumn("landing_date", landing_day(F.col("source_file"), F.col("landed_at"))) \
        .select(*LANDED_SCHEMA.fieldNames())


def merged_changes(rows: DataFrame, *more: str) -> DataFrame:
    return rows.groupBy(*CHANGE_KEYS, *more).agg(*map(F.expr, MERGED_ROWS))


class IncrementalWarehouse:
    """A warehouse folder refreshed one landing day at a time by a single writer."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.log = ChangeLog(spark, f"{self.root}/log", CHANGE_SCHEMA, merged_changes)
        self._doubtful = self._incomplete_days()

    @property
    def landed(self) -> set[dt.date]:
        """The committed days."""
        return set(self.log.days)

    def _incomplete_days(self) -> set[dt.date]:
        rows = self.log.landed().where(INCOMPLETE).select("landing_date").distinct().collect()
        return {r[0] for r in rows}

    def _sales(self) -> DataFrame:
        return self.spark.read.schema(LANDED_SCHEMA).parquet(f"{self.root}/sales")

    def land(self, sales: DataFrame) -> list[dt.date]:
        """Store typed sales under their ``landing_date`` (see :func:`with_landing_day`).

        Returns the landed days that wait for their commit, in order. A day must
        land whole; a day that is committed already is left as it is.
        """
        write_days(sales.where(~F.col("landing_date").isin(self.log.days)), f"{self.root}/sales")
        waiting = self._sales().where(~F.col("landing_date").isin(self.log.days))
        days = self.log.land(merged_changes(
            waiting.selectExpr("*", BLOCK).selectExpr("landing_date", *SALE_ROWS), "landing_date"))
        self._doubtful = self._incomplete_days()
        return days

    def commit(self, day: dt.date) -> None:
        """Take a landed day into the warehouse; a committed day changes nothing.

        Raises :class:`~tillstar.sources.warehouse.LoadRefused`, and changes
        nothing, if a dimension would get a NULL.
        """
        # Only days that have such rows themselves can cause one.
        if day in self._doubtful and not self.log.state(also=day).where(INCOMPLETE).isEmpty():
            raise LoadRefused(f"warehouse load refused: landing day {day}")
        self.log.commit(day)

    def star(self) -> Star:
        """The warehouse as of the last commit."""
        state = materialize(self.log.state())
        dim_product = checked_broadcast(materialize(
            product_keys(state.withColumnRenamed("name", "product_line"))))
        dim_store = checked_broadcast(materialize(
            store_keys(state.withColumnRenamed("name", "branch"))))
        blocks = state.where(F.col("_gid") == BLOCK_SET).select(
            F.col("name").alias("file"), F.col("block").alias("_block"), "lines")
        offsets = checked_broadcast(materialize(prefix_offsets(
            blocks, [F.col("file").asc_nulls_first(), F.col("_block").asc()], "lines", "offset")))
        rank = F.expr("row_number() OVER (PARTITION BY source_file, block ORDER BY source_line)")
        sales = self._sales().where(F.col("landing_date").isin(self.log.days)).selectExpr(
            "*", BLOCK).withColumn("rank", rank)
        numbered = sales.join(offsets, F.col("source_file").eqNullSafe(F.col("file"))
                              & (F.col("block") == F.col("_block"))).withColumn(
            "sales_id", (F.col("offset") + F.col("rank")).cast("long"))
        fact = keyed_sales(numbered, dim_product, dim_store, keep=("sales_id",))
        return Star(dim_product, dim_store, fact.select(*FACT_COLUMNS))


def incremental_table_counts(wh: IncrementalWarehouse) -> DataFrame:
    star = wh.star()
    parts = []
    for name, df in (("dim_product", star.dim_product), ("dim_store", star.dim_store),
                     ("fact_sales", star.fact)):
        parts.append(df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count",
            F.lit(len(df.columns)).cast("bigint").alias("column_count")))
    return reduce(DataFrame.unionByName, parts)


def incremental_append_by_landing_day(spark: SparkSession, folder: str) -> DataFrame:
    """Load the till export landing day by landing day, then report the tables.

    Each day is committed on its own; the result equals a full refresh.
    """
    wh = IncrementalWarehouse(spark, new_run_dir(spark, "incremental"))
    for day in wh.land(with_landing_day(parse_sales(read_pos(spark, folder)))):
        wh.commit(day)
    return incremental_table_counts(wh)
