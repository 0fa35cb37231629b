"""Jobs that read the raw till export from a folder and build typed rows and
the star schema. Each takes ``(spark, folder)`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstar.functions.headers import header_mapping
from tillstar.operators import clean as clean_ops
from tillstar.operators.keys import sequence_ids
from tillstar.operators.star import (
    FACT_COLUMNS,
    INPUT_ORDER,
    Star,
    build_dimensions,
    build_star,
    keyed_sales,
    product_dimension,
    store_dimension,
)
from tillstar.operators.views import sales_view
from tillstar.plans.sql_text import CLEAN_SQL, STAR_SQL_PREFIX
from tillstar.sources.extracts import read_pos, read_table


def sales_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Typed till-export rows, with the landing time carried along."""
    return clean_ops.parse_sales(read_pos(spark, folder))


def sales_star(spark: SparkSession, folder: str, with_sales_id: bool = False) -> Star:
    return build_star(sales_rows(spark, folder), with_sales_id=with_sales_id)


def raw_sales_view(spark: SparkSession, folder: str) -> DataFrame:
    """The till export as the sales view reports aggregate (one pass, no keys)."""
    return sales_view(sales_rows(spark, folder))


def clean_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Every till line as a typed sales row; nothing dropped or merged."""
    return clean_ops.clean_transactions(read_pos(spark, folder))


CLEAN_TRANSACTIONS_SQL = CLEAN_SQL


def normalize_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Raw header to normalized column name, one row per column in table order."""
    rows = header_mapping(read_table(spark, folder, "pos_transactions").columns)
    return spark.createDataFrame(rows, "position bigint, raw_name string, column_name string")


def dim_product_build(spark: SparkSession, folder: str) -> DataFrame:
    """Product dimension: exact means per product line, keyed in sorted order."""
    return product_dimension(sales_rows(spark, folder))


DIM_PRODUCT_SQL = STAR_SQL_PREFIX + "SELECT * FROM dim_product"


def dim_store_build(spark: SparkSession, folder: str) -> DataFrame:
    """Store dimension: distinct (branch, city), keyed by first appearance."""
    return store_dimension(sales_rows(spark, folder))


DIM_STORE_SQL = STAR_SQL_PREFIX + "SELECT * FROM dim_store"


def fact_sales_build(spark: SparkSession, folder: str) -> DataFrame:
    """Sales fact: one row per till line with keys and a dense input-order id."""
    return sales_star(spark, folder, with_sales_id=True).fact


FACT_SALES_SQL = STAR_SQL_PREFIX + "SELECT * FROM fact"


def fact_first_rows(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The first ``n`` sales of the fact in key order.

    Only the blocks of the input that hold these sales are numbered and joined;
    the dimensions still come from all lines.
    """
    sales = sales_rows(spark, folder)
    dim_product, dim_store = build_dimensions(sales)
    rows = keyed_sales(sequence_ids(sales, INPUT_ORDER, "sales_id", first=n),
                       dim_product, dim_store, keep=("sales_id",))
    return rows.orderBy("sales_id").select(*FACT_COLUMNS)


FACT_FIRST_ROWS_SQL = STAR_SQL_PREFIX + "SELECT * FROM fact WHERE sales_id <= 10 ORDER BY sales_id"
