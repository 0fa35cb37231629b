"""The Parquet warehouse: checked versions, reading back and auditing.

A load writes the three tables to a new version, checks NOT NULL on the
dimensions and key uniqueness on all tables there, and then publishes them
together by one small file. Readers follow that file, so they never see half a
load; a refused or stopped one leaves the last published version in place. Earlier
versions stay readable.
"""

from __future__ import annotations

import uuid
from functools import reduce
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.calendar import month_start
from tillstar.operators.quality import constraint_violations
from tillstar.operators.star import Star

TABLES = ("dim_product", "dim_store", "fact_sales")
# Rules that refuse a load; foreign keys are only reported.
BLOCKING_RULES = {("dim_product", "not_null"), ("dim_product", "primary_key"),
                  ("dim_store", "not_null"), ("dim_store", "primary_key"),
                  ("fact_sales", "primary_key")}


class LoadRefused(RuntimeError):
    """The star failed a NOT NULL or primary-key check; readers keep the version before."""


class Version(NamedTuple):
    """A published version: its number, the folder of its tables and what it was loaded from."""

    number: int
    folder: str
    source: str


def published_versions(spark: SparkSession, root: str) -> list[Version]:
    """All published versions in order, one small row each."""
    try:
        rows = spark.read.schema("number int, folder string, source string").parquet(f"{root}/published")
        return sorted(Version(r["number"], r["folder"], r["source"]) for r in rows.collect())
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []


def read_tables(spark: SparkSession, folder: str) -> Star:
    """The tables of one version."""
    return Star(*(spark.read.parquet(f"{folder}/{table}") for table in TABLES))


def write_tables(star: Star, folder: str) -> None:
    """Write the tables of one version, dimensions first."""
    for table, df in zip(TABLES, (star.dim_product, star.dim_store, star.fact)):
        df.write.parquet(f"{folder}/{table}")


def blocking_violations(star: Star) -> dict[tuple[str, str], int]:
    """Counts of violated blocking rules (a handful of numbers)."""
    checks = constraint_violations(star.dim_product, star.dim_store, star.fact,
                                   only=BLOCKING_RULES)
    rows = checks.where(F.col("violations") > 0).collect()
    return {(r["table_name"], r["rule"]): r["violations"] for r in rows}


def load_warehouse(star: Star, root: str, source: str = "", number: int | None = None) -> str:
    """Write the star as a new version and publish it if its stored tables pass the checks.

    ``source`` says what it was loaded from. Versions are numbered from 1 unless
    a higher ``number`` is given.
    """
    spark, root = star.fact.sparkSession, root.rstrip("/")
    before = published_versions(spark, root)
    latest = before[-1].number if before else 0
    number = number or latest + 1
    if number <= latest:
        raise ValueError(f"version {number} is not above the published version {latest}")
    folder = f"{root}/versions/{uuid.uuid4().hex}"
    write_tables(star, folder)
    problems = blocking_violations(read_tables(spark, folder))
    if problems:
        detail = ", ".join(f"{t}.{r}: {n}" for (t, r), n in sorted(problems.items()))
        raise LoadRefused(f"warehouse load refused ({detail})")
    spark.range(0, 1, 1, 1).select(F.lit(folder).alias("folder"), F.lit(source).alias("source")).write.mode(
        "overwrite").parquet(f"{root}/published/number={number}")
    return root


def read_warehouse(spark: SparkSession, root: str, number: int | None = None) -> Star:
    """The tables of the latest published version, or of the one with this number.

    Spark broadcasts dimensions below its size threshold.
    """
    versions = [v for v in published_versions(spark, root.rstrip("/")) if number in (None, v.number)]
    if not versions:
        raise FileNotFoundError(f"no published warehouse{f' version {number}' if number else ''} in {root}")
    return read_tables(spark, versions[-1].folder)


def register_views(spark: SparkSession, root: str) -> None:
    """Expose the stored tables to SQL under their table names."""
    for t, df in zip(TABLES, _tables(spark, root)):
        df.createOrReplaceTempView(t)


def _tables(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    star = read_warehouse(spark, root)
    return star.dim_product, star.dim_store, star.fact


def table_counts(spark: SparkSession, root: str) -> DataFrame:
    """table_name, row_count and column_count of the stored tables."""
    parts = []
    for t, df in zip(TABLES, _tables(spark, root)):
        parts.append(df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
                     .select(F.lit(t).alias("table_name"), "row_count",
                             F.lit(len(df.columns)).cast("bigint").alias("column_count")))
    return reduce(DataFrame.unionByName, parts)


def table_audit(spark: SparkSession, root: str) -> DataFrame:
    """table_name, row_count and stored column names (joined by ', ')."""
    parts = []
    for t, df in zip(TABLES, _tables(spark, root)):
        parts.append(df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
                     .select(F.lit(t).alias("table_name"), "row_count",
                             F.lit(", ".join(df.columns)).alias("columns")))
    return reduce(DataFrame.unionByName, parts)


def write_fact_by_month(fact: DataFrame, path: str) -> str:
    """Write the fact partitioned by sale month (NULL dates in their own partition).

    Rows are brought together by month, and a busy month is split over tasks, so
    that each month has few files but no straggler.
    """
    (fact.withColumn("month", month_start(F.col("date"))).hint("rebalance", "month")
         .write.mode("overwrite").partitionBy("month").parquet(path))
    return path


def month_partition_counts(spark: SparkSession, path: str) -> DataFrame:
    """Rows stored in each month partition of a fact written by month."""
    return (spark.read.parquet(path).groupBy("month")
            .agg(F.count(F.lit(1)).cast("bigint").alias("row_count")))
