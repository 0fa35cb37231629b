"""Raw export lines to typed sales rows (one row per line, nothing dropped)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillstar.functions.headers import normalize_headers
from tillstar.functions.parsing import (
    combine_datetime,
    missing_to_null,
    parse_date,
    parse_decimal,
    parse_quantity,
    parse_time,
)

TEXT_COLUMNS = ["invoice_id", "branch", "city", "customer_type", "gender",
                "product_line", "payment"]
DECIMAL_COLUMNS = ["unit_price", "tax_5", "total", "cogs",
                   "gross_margin_percentage", "gross_income", "rating"]

# Typed sales rows, in output order.
CLEAN_SCHEMA = T.StructType([
    T.StructField("invoice_id", T.StringType()),
    T.StructField("branch", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("customer_type", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("product_line", T.StringType()),
    T.StructField("unit_price", T.DoubleType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("tax_5", T.DoubleType()),
    T.StructField("total", T.DoubleType()),
    T.StructField("date", T.DateType()),
    T.StructField("time", T.StringType()),
    T.StructField("payment", T.StringType()),
    T.StructField("cogs", T.DoubleType()),
    T.StructField("gross_margin_percentage", T.DoubleType()),
    T.StructField("gross_income", T.DoubleType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("datetime", T.TimestampNTZType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("source_line", T.LongType()),
])
CLEAN_COLUMNS = CLEAN_SCHEMA.fieldNames()


def _raw(df: DataFrame, name: str):
    """The raw text of a column, or a typed NULL when the export lacks it."""
    if name in df.columns:
        return F.col(name).cast("string")
    return F.lit(None).cast("string")


def parse_sales(raw: DataFrame, extra: tuple[str, ...] = ("landed_at",)) -> DataFrame:
    """Normalize headers and parse every value of a sales export.

    Columns missing from the export come out as NULL of the declared type, so
    the till export and the partner export conform to one schema. Columns
    named in ``extra`` that the export has (landing time, for instance) are
    carried after the declared ones.

    Java only compiles methods of up to 8000 bytes, and the generated code of all
    values is one method, so the expressions are kept short: the parsers take the raw
    text, since no missing-value token has the form of a number, date or time.
    """
    df = normalize_headers(raw)
    carried = [c for c in extra if c in df.columns]
    source_line = (F.col("source_line").cast("bigint") if "source_line" in df.columns
                   else F.lit(None).cast("bigint"))
    values = df.select(
        *[missing_to_null(_raw(df, c)).alias(c) for c in TEXT_COLUMNS],
        *[parse_decimal(_raw(df, c)).alias(c) for c in DECIMAL_COLUMNS],
        parse_quantity(_raw(df, "quantity")).alias("quantity"),
        parse_date(_raw(df, "date")).alias("date"),
        parse_time(_raw(df, "time")).alias("time"),
        _raw(df, "source_file").alias("source_file"),
        source_line.alias("source_line"), *carried)
    typed = values.withColumn("datetime", combine_datetime(F.col("date"), F.col("time")))
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in CLEAN_SCHEMA.fields]
    return typed.select(*cols, *carried)


def clean_transactions(raw: DataFrame) -> DataFrame:
    """The typed sales rows with exactly the declared columns."""
    return parse_sales(raw, extra=())
