"""The sales view that reports aggregate.

A report only needs, per sale, the product line, city and branch plus the
fact's measures and attributes. From a loaded warehouse that is the fact
joined to its (broadcast-sized) dimensions; from a raw extract it is the typed
rows with the fact's zero-fill rules applied. Product line and store names are
one-to-one with their surrogate keys, so grouping the view by names equals
grouping the fact by keys and joining the dimensions, with no dimension build
and no join before the aggregation. The unknown product (key 0) is a NULL
product line in the view.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.operators.star import FACT_NUMBER_FILL, FACT_TEXT_FILL, Star

VIEW_COLUMNS = ["product_line", "city", "branch", "invoice_id", "customer_type", "gender",
                "quantity", "tax_5", "total", "date", "time", "datetime", "payment",
                "gross_income", "rating"]


def star_view(star: Star) -> DataFrame:
    """Fact rows with their product line and store names."""
    f = star.fact.join(star.dim_store, "store_id")
    f = f.join(star.dim_product.select("product_id", "product_line"), "product_id", "left")
    return f.select(*VIEW_COLUMNS)


def sales_view(sales: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Typed sales rows as the fact would hold them, keyed by names; ``extra`` columns are carried."""
    cols = []
    for name in VIEW_COLUMNS:
        c = F.col(name)
        if name in FACT_TEXT_FILL:
            c = F.coalesce(c, F.lit("0"))
        elif name == "quantity":
            c = F.coalesce(c, F.lit(0).cast("bigint"))
        elif name in FACT_NUMBER_FILL:
            c = F.coalesce(c, F.lit(0.0))
        cols.append(c.alias(name))
    return sales.select(*cols, *extra)


def known_products(view: DataFrame) -> DataFrame:
    """Rows whose product line is in the product dimension."""
    return view.where(F.col("product_line").isNotNull())
