"""Disaggregation of summary extracts into repeatable synthetic transactions.

A summary line (product line, city, branch, count, optional mean ticket ``v``
and mean rating ``r``) becomes ``n`` transaction rows, ``n`` being the count
truncated toward zero (none when ``n <= 0``). Rows get an invoice id, a date in
2024-01-01..2024-03-30, a time between 09:00:00 and 21:59:59, uniformly drawn
attributes and measures spread around ``v`` and ``r``.

Draws come from a 64-bit hash of (seed, line, copy, row, field), so the output
depends only on the input and the seed, never on partitioning or retries.
Large counts are exploded in two steps (fixed-size chunks, redistributed,
then rows), so a single huge line is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.headers import normalize_headers
from tillstar.functions.parsing import combine_datetime, missing_to_null, parse_decimal

DEFAULT_SEED = 42
# Rows produced per chunk of one summary line.
CHUNK_ROWS = 10_000
# Values used when the extract has no mean-ticket or mean-rating column.
DEFAULT_TICKET_VALUE = 100.0
DEFAULT_RATING = 7.0
# Window of synthetic sale dates: start day and number of days.
START_DATE = "2024-01-01"
DATE_SPAN_DAYS = 90
# Opening hours: first hour and number of hours.
FIRST_HOUR = 9
OPEN_HOURS = 13
# Attribute values drawn uniformly.
CUSTOMER_TYPES = ["Member", "Normal"]
GENDERS = ["Male", "Female"]
PAYMENTS = ["Cash", "Ewallet", "Credit card"]
MAX_QUANTITY = 9
# Fallback stamp for undated summary lines.
FALLBACK_DATE = "2024-01-15"
FALLBACK_TIME = "12:00:00"

SUMMARY_KEYS = ["product_line", "city", "branch"]
_UNIT = float(1 << 53)


def parse_count(text: Column) -> Column:
    """The count as a number; a NULL or non-numeric count fails the job."""
    value = parse_decimal(missing_to_null(text))
    return F.when(value.isNull(),
                  F.raise_error(F.concat(F.lit("summary count is not a number: "),
                                         F.coalesce(text, F.lit("NULL")))).cast("double")
                  ).otherwise(value)


def truncated_count(text: Column) -> Column:
    """Count truncated toward zero; non-positive counts become 0."""
    n = parse_count(text).cast("bigint")
    return F.greatest(n, F.lit(0).cast("bigint"))


def measure_source(df: DataFrame, name: str, default: float) -> Column:
    if name in df.columns:
        return parse_decimal(missing_to_null(F.col(name)))
    return F.lit(default)


def prepared_summary(raw: DataFrame) -> DataFrame:
    """Normalized summary lines with ``n``, ``v``, ``r`` and a copy number.

    Lines of one group each expand; ``_copy`` tells them apart so that their
    draws differ.
    """
    df = normalize_headers(raw)
    lines = df.select(
        *[missing_to_null(F.col(c)).alias(c) for c in SUMMARY_KEYS],
        truncated_count(F.col("total_transactions")).alias("n"),
        measure_source(df, "avg_transaction_value", DEFAULT_TICKET_VALUE).alias("v"),
        measure_source(df, "avg_customer_rating", DEFAULT_RATING).alias("r"),
        F.col("total_transactions").alias("_raw_count"))
    copies = Window.partitionBy(*SUMMARY_KEYS).orderBy("_raw_count", "v", "r")
    return lines.withColumn("_copy", F.row_number().over(copies)).drop("_raw_count")


def expand_counts(lines: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """One row per unit of ``n`` with ``seq`` = 1..n, exploded chunk by chunk.

    The number of partitions is given, since adaptive execution would merge the
    few bytes of the chunks into one task, which then makes all the rows.
    """
    chunks = lines.where(F.col("n") > 0).withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0).cast("bigint"),
                                       F.floor((F.col("n") - 1) / chunk_rows).cast("bigint"))))
    partitions = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = chunks.repartition(partitions, *SUMMARY_KEYS, "_copy", "_chunk")
    first = F.col("_chunk") * chunk_rows + 1
    last = F.least(F.col("n"), (F.col("_chunk") + 1) * chunk_rows)
    return spread.withColumn("seq", F.explode(F.sequence(first, last))).drop("_chunk")


def invoice_id(seq: Column, product_line: Column, branch: Column) -> Column:
    """``INV-<seq, at least 4 digits>-<first 3 letters upper-cased>-<branch>``."""
    return F.format_string("INV-%04d-%s-%s", seq,
                           F.upper(F.substring(product_line, 1, 3)), branch)


def draw(field: str, seed: int) -> Column:
    """A repeatable uniform draw in [0, 1) for this row and ``field``."""
    h = F.xxhash64(F.lit(seed), F.lit(field), *[F.col(c) for c in SUMMARY_KEYS],
                   F.col("_copy"), F.col("seq"))
    return h.bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / F.lit(_UNIT)


def pick(values: list[str], u: Column) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]),
                        (F.floor(u * len(values)) + 1).cast("int"))


def synthesize(rows: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Dates, times, attributes and measures for expanded rows."""
    v, r = F.col("v"), F.col("r")
    date = F.date_add(F.lit(START_DATE).cast("date"),
                      F.floor(draw("date", seed) * DATE_SPAN_DAYS).cast("int"))
    hour = (F.floor(draw("hour", seed) * OPEN_HOURS) + FIRST_HOUR).cast("int")
    minute = F.floor(draw("minute", seed) * 60).cast("int")
    second = F.floor(draw("second", seed) * 60).cast("int")
    time = F.format_string("%02d:%02d:%02d", hour, minute, second)
    out = rows.select(
        *SUMMARY_KEYS, "seq", "_copy",
        invoice_id(F.col("seq"), F.col("product_line"), F.col("branch")).alias("invoice_id"),
        date.alias("date"), time.alias("time"),
        pick(CUSTOMER_TYPES, draw("customer_type", seed)).alias("customer_type"),
        pick(GENDERS, draw("gender", seed)).alias("gender"),
        pick(PAYMENTS, draw("payment", seed)).alias("payment"),
        (F.floor(draw("quantity", seed) * MAX_QUANTITY) + 1).cast("bigint").alias("quantity"),
        (v / (F.lit(1.0) + draw("unit_price", seed) * 4.0)).alias("unit_price"),
        (v * (F.lit(0.8) + draw("total", seed) * 0.4)).alias("total"),
        (v * 0.05).alias("tax_5"),
        (v * 0.05).alias("gross_income"),
        (v * 0.7).alias("cogs"),
        F.lit(30.0).alias("gross_margin_percentage"),
        (r * (F.lit(0.9) + draw("rating", seed) * 0.2)).alias("rating"))
    return out.withColumn("datetime", combine_datetime(F.col("date"), F.col("time")))


EXPANSION_COLUMNS = [
    "product_line", "city", "branch", "seq", "invoice_id", "date", "time", "datetime",
    "customer_type", "gender", "payment", "quantity", "unit_price", "total", "tax_5",
    "gross_income", "cogs", "gross_margin_percentage", "rating"]


def expand_summary(raw: DataFrame, seed: int = DEFAULT_SEED, keep_copy: bool = True
                   ) -> DataFrame:
    """Summary extract to synthetic transactions (``_copy`` kept for ordering)."""
    rows = synthesize(expand_counts(prepared_summary(raw)), seed)
    cols = EXPANSION_COLUMNS + (["_copy"] if keep_copy else [])
    return rows.select(*cols)


def stamp_defaults(raw: DataFrame) -> DataFrame:
    """Summary lines as they are, stamped with the fallback date and time."""
    df = normalize_headers(raw)
    def num(name):
        return (parse_decimal(missing_to_null(F.col(name))) if name in df.columns
                else F.lit(None).cast("double"))
    date = F.lit(FALLBACK_DATE).cast("date")
    time = F.lit(FALLBACK_TIME)
    return df.select(
        *[F.col(c) for c in SUMMARY_KEYS],
        num("total_transactions").alias("total_transactions"),
        num("avg_transaction_value").alias("avg_transaction_value"),
        num("avg_customer_rating").alias("avg_customer_rating"),
        date.alias("date"), time.alias("time"),
        combine_datetime(date, time).alias("datetime"))


def count_anomalies(raw: DataFrame, table_name: str) -> DataFrame:
    """Summary lines whose count is not a positive whole number."""
    df = normalize_headers(raw)
    text = F.col("total_transactions")
    value = parse_decimal(missing_to_null(text))
    whole = text.rlike(r"^[+-]?[0-9]+(\.0+)?$")
    issue = (F.when(value.isNull(), F.lit("not_numeric"))
             .when(value <= 0, F.lit("non_positive"))
             .when(~whole, F.lit("fractional")))
    flagged = df.select(F.lit(table_name).alias("table_name"), *SUMMARY_KEYS,
                        text.alias("raw_count"), issue.alias("issue"))
    return (flagged.where(F.col("issue").isNotNull())
            .groupBy("table_name", *SUMMARY_KEYS, "raw_count", "issue")
            .agg(F.count(F.lit(1)).cast("bigint").alias("occurrences")))
