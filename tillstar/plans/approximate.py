"""Approximate dashboards: sketches instead of exact distinct counts and sorts.

HyperLogLog++ (``approx_count_distinct``) and Greenwald-Khanna quantiles
(``percentile_approx``) keep a bounded summary per group, merged map-side, so
their memory does not grow with the rows of a hot group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.operators.views import known_products
from tillstar.plans.build import raw_sales_view, sales_rows

# Relative standard deviation of the distinct-count sketches.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def store_active_days(view: DataFrame) -> DataFrame:
    return view.groupBy("city", "branch").agg(
        F.count(F.lit(1)).cast("bigint").alias("transaction_count"),
        F.approx_count_distinct("date", DISTINCT_RSD).cast("bigint").alias("approx_active_days"))


def ticket_quantiles(view: DataFrame) -> DataFrame:
    q = F.percentile_approx("total", [0.5, 0.9], QUANTILE_ACCURACY)
    g = known_products(view).groupBy("product_line").agg(
        F.count(F.lit(1)).cast("bigint").alias("transaction_count"), q.alias("_q"))
    return g.select("product_line", "transaction_count",
                    F.col("_q")[0].alias("median_total"), F.col("_q")[1].alias("p90_total"))


def city_invoices(sales: DataFrame) -> DataFrame:
    return sales.groupBy("city").agg(
        F.count(F.lit(1)).cast("bigint").alias("line_count"),
        F.approx_count_distinct("invoice_id", DISTINCT_RSD).cast("bigint")
        .alias("approx_invoices"))


def approx_active_days_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct sale dates per store, with exact row counts."""
    return store_active_days(raw_sales_view(spark, folder))


def approx_ticket_quantiles_by_product_line(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of the sale total per product line."""
    return ticket_quantiles(raw_sales_view(spark, folder))


def approx_distinct_invoices_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct invoice ids per city, with exact line counts."""
    return city_invoices(sales_rows(spark, folder))
