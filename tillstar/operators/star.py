"""Star schema: product and store dimensions and the sales fact.

* ``dim_product``: one row per distinct non-NULL product line, exact means of
  price, cost and margin rounded half to even, keyed in code-point order.
* ``dim_store``: distinct (branch, city), keyed by first appearance.
* ``fact_sales``: one row per input line, never deduplicated, with surrogate
  keys (product 0 for a missing product line), zero-filled attributes and a
  dense ``sales_id`` in input order.

Both dimensions come from one grouping-sets aggregation over the sales rows
(combined map-side, so skewed stores or lines cost nothing extra). They are
materialized with ``checkpoint()`` and counted before they are joined, so a
broadcast is only used when their size is known to be small.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillstar.functions.money import exact_quotient, round_half_even
from tillstar.operators.keys import (
    checked_broadcast,
    materialize,
    numbered,
    position,
    sorted_keys,
    with_offsets,
)

# Input order of sales lines: landed file by code point, then line number.
INPUT_ORDER = ["source_file", "source_line"]

DIM_PRODUCT_SCHEMA = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("product_line", T.StringType()),
    T.StructField("unit_price", T.DoubleType()),
    T.StructField("cogs", T.DoubleType()),
    T.StructField("gross_margin_percentage", T.DoubleType()),
])
DIM_STORE_SCHEMA = T.StructType([
    T.StructField("store_id", T.LongType()),
    T.StructField("branch", T.StringType()),
    T.StructField("city", T.StringType()),
])
FACT_SALES_SCHEMA = T.StructType([
    T.StructField("sales_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("store_id", T.LongType()),
    T.StructField("invoice_id", T.StringType()),
    T.StructField("customer_type", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("tax_5", T.DoubleType()),
    T.StructField("total", T.DoubleType()),
    T.StructField("date", T.DateType()),
    T.StructField("time", T.StringType()),
    T.StructField("datetime", T.TimestampNTZType()),
    T.StructField("payment", T.StringType()),
    T.StructField("gross_income", T.DoubleType()),
    T.StructField("rating", T.DoubleType()),
])
FACT_COLUMNS = FACT_SALES_SCHEMA.fieldNames()
FACT_TEXT_FILL = ["invoice_id", "customer_type", "gender", "payment"]
FACT_NUMBER_FILL = ["quantity", "tax_5", "total", "gross_income", "rating"]


def product_dimension(sales: DataFrame) -> DataFrame:
    """Product dimension over typed sales rows (repeats included)."""
    return product_keys(dimension_groups(sales))


def store_dimension(sales: DataFrame, order: list[str] = INPUT_ORDER) -> DataFrame:
    """Store dimension keyed by each (branch, city)'s first input position."""
    return store_keys(dimension_groups(sales, order))


def keyed_sales(sales: DataFrame, dim_product: DataFrame, dim_store: DataFrame,
                keep: tuple[str, ...] = tuple(INPUT_ORDER)) -> DataFrame:
    """Attach surrogate keys and zero-fill the fact attributes (no ``sales_id``).

    The result has every fact column but ``sales_id``, plus the ``keep``
    columns (the input position by default) for later numbering.
    """
    products = dim_product.select("product_id", F.col("product_line").alias("_pl"))
    stores = dim_store.select("store_id", F.col("branch").alias("_br"),
                              F.col("city").alias("_ct"))
    j = sales.join(products, sales["product_line"] == products["_pl"], "left")
    j = j.join(stores, j["branch"].eqNullSafe(stores["_br"])
               & j["city"].eqNullSafe(stores["_ct"]), "left")
    cols = []
    for name in FACT_COLUMNS[1:]:
        c = F.col(name)
        if name == "product_id":
            c = F.coalesce(c, F.lit(0).cast("bigint"))
        elif name in FACT_TEXT_FILL:
            c = F.coalesce(c, F.lit("0"))
        elif name == "quantity":
            c = F.coalesce(c, F.lit(0).cast("bigint"))
        elif name in FACT_NUMBER_FILL:
            c = F.coalesce(c, F.lit(0.0))
        cols.append(c.alias(name))
    cols += [F.col(c) for c in keep if c not in FACT_COLUMNS[1:]]
    return j.select(*cols)


@dataclass
class Star:
    """The three warehouse tables; the fact may be without ``sales_id``."""

    dim_product: DataFrame
    dim_store: DataFrame
    fact: DataFrame


def dimension_groups(sales: DataFrame, order: list[str] = INPUT_ORDER) -> DataFrame:
    """Product-line sums and store first positions from one pass over ``sales``.

    Grouping sets aggregate both groupings in the same scan; the result has one
    row per product line and one per store, tagged by ``_gid``. Input positions are
    compared as numbers, since Spark would sort all rows for the least text.
    """
    if "_offset" not in sales.columns:
        sales = with_offsets(sales, order)
    aggs = [F.min(position(order[-1])).alias("_first")]
    for c in ("unit_price", "cogs", "gross_margin_percentage"):
        m = F.col(c).cast("decimal(18,4)")
        aggs += [F.sum(m).alias(f"_{c}_sum"), F.count(m).alias(f"_{c}_n")]
    return (sales.groupingSets([["product_line"], ["branch", "city"]],
                               "product_line", "branch", "city")
            .agg(*aggs, F.grouping_id().alias("_gid")))


# grouping_id of each grouping set over (product_line, branch, city).
PRODUCT_SET = 3
STORE_SET = 4


def product_keys(groups: DataFrame) -> DataFrame:
    """``dim_product`` from the grouped table: exact means, half-even, sorted keys."""
    lines = groups.where((F.col("_gid") == PRODUCT_SET) & F.col("product_line").isNotNull())
    return products_from_sums(lines)


def products_from_sums(lines: DataFrame) -> DataFrame:
    """``dim_product`` from per-line exact sums and counts (``_<measure>_sum``/``_n``)."""
    means = lines.select("product_line", *[
        round_half_even(exact_quotient(F.col(f"_{c}_sum"), F.col(f"_{c}_n"))).alias(c)
        for c in ("unit_price", "cogs", "gross_margin_percentage")])
    return sorted_keys(means, ["product_line"], "product_id").select(
        *DIM_PRODUCT_SCHEMA.fieldNames())


def store_keys(groups: DataFrame) -> DataFrame:
    """``dim_store`` from the grouped table, keyed by first input position."""
    stores = groups.where(F.col("_gid") == STORE_SET)
    w = Window.orderBy(F.col("_first").asc_nulls_first(), F.col("branch").asc_nulls_first(),
                       F.col("city").asc_nulls_first())
    return stores.select(F.row_number().over(w).cast("bigint").alias("store_id"),
                         "branch", "city")


def build_dimensions(sales: DataFrame, order: list[str] = INPUT_ORDER
                     ) -> tuple[DataFrame, DataFrame]:
    """Both dimensions, materialized and size-checked for broadcasting.

    The raw rows are read once for both; each dimension is then keyed from
    the small grouped table.
    """
    groups = materialize(dimension_groups(sales, order))
    return (checked_broadcast(materialize(product_keys(groups))),
            checked_broadcast(materialize(store_keys(groups))))


def build_star(sales: DataFrame, with_sales_id: bool = True,
               order: list[str] = INPUT_ORDER) -> Star:
    """Model typed sales rows as a star schema.

    ``with_sales_id=False`` skips the input-order numbering for callers that
    only aggregate the fact.
    """
    if with_sales_id:
        sales = with_offsets(sales, order)
    dim_product, dim_store = build_dimensions(sales, order)
    if with_sales_id:
        # Sales get their short keys before the numbering shuffles them, so the names
        # of their file, product line and store stay behind.
        keyed = keyed_sales(sales, dim_product, dim_store, keep=("_offset", order[-1]))
        return Star(dim_product, dim_store, numbered(keyed, order[-1], "sales_id").select(*FACT_COLUMNS))
    keyed = keyed_sales(sales, dim_product, dim_store, keep=())
    return Star(dim_product, dim_store, keyed.select(*FACT_COLUMNS[1:]))
