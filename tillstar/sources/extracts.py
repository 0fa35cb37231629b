"""Raw extract tables and their declared schemas.

Every value column of an export is text exactly as the CSV held it; only the
landing bookkeeping (``source_file``, ``source_line``, ``landed_at``) is typed.
Reading with a declared schema binds columns by name, never by position, and
keeps a missing column an error instead of a silent NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S = T.StringType()

LANDING_FIELDS = [
    T.StructField("source_file", _S),
    T.StructField("source_line", T.LongType()),
    T.StructField("landed_at", T.TimestampType()),
]

# Till export: one line per sale.
POS_TRANSACTIONS_SCHEMA = T.StructType(
    [T.StructField(name, _S) for name in (
        "invoice_id", "branch", "city", "customer_type", "gender", "product_line",
        "unit_price", "quantity", "tax_5", "total", "date", "time", "payment",
        "cogs", "gross_margin_percentage", "gross_income", "rating")]
    + LANDING_FIELDS)

# Partner-store export: a subset of the sales columns.
FRANCHISE_SALES_SCHEMA = T.StructType(
    [T.StructField(name, _S) for name in (
        "invoice_id", "branch", "city", "product_line", "unit_price", "cogs",
        "gross_margin_percentage", "total", "date")]
    + LANDING_FIELDS)

# Aggregated export: one line per product line and store.
BRANCH_SUMMARIES_SCHEMA = T.StructType(
    [T.StructField(name, _S) for name in (
        "product_line", "city", "branch", "total_transactions",
        "avg_transaction_value", "avg_customer_rating")])

# Aggregated export without the average columns.
STORE_LINE_COUNTS_SCHEMA = T.StructType(
    [T.StructField(name, _S) for name in (
        "product_line", "city", "branch", "total_transactions")])

RAW_SCHEMAS = {
    "pos_transactions": POS_TRANSACTIONS_SCHEMA,
    "franchise_sales_extract": FRANCHISE_SALES_SCHEMA,
    "branch_summaries": BRANCH_SUMMARIES_SCHEMA,
    "store_line_counts": STORE_LINE_COUNTS_SCHEMA,
}


def table_path(folder: str, table: str) -> str:
    return f"{folder.rstrip('/')}/{table}.parquet"


def read_extract(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a landed extract with its declared raw schema."""
    return spark.read.schema(RAW_SCHEMAS[table]).parquet(table_path(folder, table))


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read any table of the folder with the schema stored in its files."""
    return spark.read.parquet(table_path(folder, table))


def spread(df: DataFrame) -> DataFrame:
    """Hash-spread an under-split input over the cluster's parallelism.

    Parsing raw text is CPU-heavy; an export landed as a few large row groups
    would otherwise be parsed by a few tasks. Rows are placed by their line
    position, which is deterministic on retry and keeps no key hot (only exact
    copies share a position). Input that already has enough splits is left
    alone, so large inputs pay no extra shuffle.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target, "source_file", "source_line")
    return df


def read_pos(spark: SparkSession, folder: str) -> DataFrame:
    return spread(read_extract(spark, folder, "pos_transactions"))


def read_franchise(spark: SparkSession, folder: str) -> DataFrame:
    return spread(read_extract(spark, folder, "franchise_sales_extract"))


def read_branch_summaries(spark: SparkSession, folder: str) -> DataFrame:
    return read_extract(spark, folder, "branch_summaries")


def read_store_line_counts(spark: SparkSession, folder: str) -> DataFrame:
    return read_extract(spark, folder, "store_line_counts")
