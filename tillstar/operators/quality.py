"""Data-quality operators: raw-line audits and warehouse checks.

All of them are aggregations; repeated lines and hot keys are combined
map-side before anything is shuffled, and one-row summaries are assembled
from scalar subqueries rather than joins.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.headers import normalize_header
from tillstar.functions.parsing import (
    missing_to_null,
    parse_date,
    parse_decimal,
    parse_quantity,
    parse_time,
)

# Raw fields whose text must parse, with the parser that checks it.
QUARANTINE_FIELDS = {
    "date": parse_date,
    "time": parse_time,
    "quantity": parse_quantity,
    "total": parse_decimal,
    "rating": parse_decimal,
}


def unparseable_values(raw: DataFrame) -> DataFrame:
    """(source_file, source_line, field, raw_value) of present but unparseable text.

    A value counts when it is neither NULL nor a missing-value token yet its
    parser gives NULL. Exact repeats of a line give one row.
    """
    entries = [
        F.struct(F.lit(name).alias("field"), F.col(name).alias("raw_value"),
                 (missing_to_null(F.col(name)).isNotNull()
                  & parse(missing_to_null(F.col(name))).isNull()).alias("bad"))
        for name, parse in QUARANTINE_FIELDS.items() if name in raw.columns]
    exploded = raw.select("source_file", "source_line",
                          F.explode(F.array(*entries)).alias("e"))
    bad = exploded.where(F.col("e.bad")).select(
        "source_file", "source_line", F.col("e.field").alias("field"),
        F.col("e.raw_value").alias("raw_value"))
    return bad.dropDuplicates(["source_file", "source_line", "field"])


def delivery_audit(raw: DataFrame, table_name: str) -> DataFrame:
    """Per landed file: lines, distinct line positions and repeated lines."""
    per_line = raw.groupBy("source_file", "source_line").agg(
        F.count(F.lit(1)).alias("_n"), F.max("landed_at").alias("_landed"))
    per_file = per_line.groupBy("source_file").agg(
        F.max("_landed").alias("landed_at"),
        F.sum("_n").cast("bigint").alias("line_count"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_lines"))
    return per_file.select(
        F.lit(table_name).alias("table_name"), "source_file", "landed_at", "line_count",
        "distinct_lines", (F.col("line_count") - F.col("distinct_lines")).alias("repeated_lines"))


def repeated_invoices(sales: DataFrame) -> DataFrame:
    """Invoice ids found at two or more distinct file positions."""
    per_position = (sales.where(F.col("invoice_id").isNotNull())
                    .groupBy("invoice_id", "source_file", "source_line")
                    .agg(F.min("total").alias("_t")))
    per_invoice = per_position.groupBy("invoice_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("positions"),
        F.count_distinct("_t").cast("bigint").alias("distinct_totals"),
        F.min("source_file").alias("first_file"),
        F.max("source_file").alias("last_file"))
    return (per_invoice.where(F.col("positions") >= 2)
            .withColumn("conflicting", F.col("distinct_totals") > 1))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def late_arrivals(sales: DataFrame, late_after_days: int = 7) -> DataFrame:
    """Per landing day: lines, dated lines, lines dated more than
    ``late_after_days`` before landing, and the largest lag."""
    lag = F.datediff(F.col("landing_date"), F.col("date"))
    with_day = sales.select(utc_date(F.col("landed_at")).alias("landing_date"), "date")
    return with_day.groupBy("landing_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("line_count"),
        F.count("date").cast("bigint").alias("dated_lines"),
        F.count(F.when(lag > late_after_days, F.lit(1))).cast("bigint").alias("late_lines"),
        F.max(lag).cast("int").alias("max_lag_days"))


def canonical_text(c: Column) -> Column:
    """Unicode-trimmed, lower-cased text."""
    return F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))


def text_variants(frames: list[DataFrame], fields: list[str]) -> DataFrame:
    """Raw values of ``fields`` whose canonical form has several spellings."""
    parts = []
    for df in frames:
        for field in fields:
            v = missing_to_null(F.col(field))
            parts.append(df.select(F.lit(field).alias("field"), v.alias("raw_value"))
                         .where(F.col("raw_value").isNotNull()))
    values = reduce(DataFrame.unionByName, parts)
    counts = values.groupBy("field", "raw_value").agg(
        F.count(F.lit(1)).cast("bigint").alias("line_count"))
    with_canon = counts.withColumn("canonical", canonical_text(F.col("raw_value")))
    spellings = Window.partitionBy("field", "canonical")
    return (with_canon.withColumn("_spellings", F.count(F.lit(1)).over(spellings))
            .where(F.col("_spellings") >= 2)
            .select("field", "raw_value", "canonical", "line_count"))


def invoice_grain(raw: DataFrame) -> DataFrame:
    """One row: lines, positions, invoices and invoices at several positions."""
    per_position = raw.groupBy("invoice_id", "source_file", "source_line").agg(
        F.count(F.lit(1)).alias("_n"))
    per_invoice = per_position.groupBy("invoice_id").agg(
        F.sum("_n").alias("_lines"), F.count(F.lit(1)).alias("_positions"))
    known = F.col("invoice_id").isNotNull()
    s = per_invoice.agg(
        F.sum("_lines").cast("bigint").alias("lines"),
        F.sum("_positions").cast("bigint").alias("distinct_positions"),
        F.count(F.when(known, F.lit(1))).cast("bigint").alias("distinct_invoices"),
        F.count(F.when(known & (F.col("_positions") >= 2), F.lit(1)))
        .cast("bigint").alias("invoices_at_several_positions"))
    return s.select("lines", "distinct_positions", "distinct_invoices",
                    (F.col("lines") - F.col("distinct_positions")).alias("repeated_position_lines"),
                    "invoices_at_several_positions")


def extract_profile(sales: DataFrame, column_count: int) -> DataFrame:
    """One-row profile of a typed extract."""
    lines = (sales.where(F.col("product_line").isNotNull())
             .groupBy("product_line").agg(F.count(F.lit(1)).alias("_n")))
    line_summary = lines.agg(
        F.count(F.lit(1)).cast("bigint").alias("c"),
        F.array_join(F.sort_array(F.collect_list("product_line")), ", ").alias("names"))
    cities = sales.where(F.col("city").isNotNull()).groupBy("city").agg(F.count(F.lit(1)))
    return sales.agg(
        F.count(F.lit(1)).cast("bigint").alias("row_count"),
        F.lit(column_count).cast("bigint").alias("column_count"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        line_summary.select("c").scalar().alias("product_line_count"),
        cities.agg(F.count(F.lit(1)).cast("bigint")).scalar().alias("city_count"),
        line_summary.select("names").scalar().alias("product_lines"))


def detect_grain(columns: list[str]) -> str:
    """'aggregated' for a summary extract, else 'transaction' (names only)."""
    names = {normalize_header(c) for c in columns}
    if "total_transactions" in names and "invoice_id" not in names:
        return "aggregated"
    return "transaction"


def _rule(table: str, rule: str, violations: DataFrame) -> DataFrame:
    return violations.select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                             F.coalesce(F.col("v"), F.lit(0)).cast("bigint").alias("violations"))


def _any_null(df: DataFrame) -> DataFrame:
    cond = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in df.columns])
    return df.agg(F.count(F.when(cond, F.lit(1))).alias("v"))


def _duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(F.sum(F.when(F.col("_n") > 1, F.col("_n"))).alias("v"))


def _orphans(fact: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    return (fact.select(key).join(dim.select(key), key, "left_anti")
            .agg(F.count(F.lit(1)).alias("v")))


def constraint_violations(dim_product: DataFrame, dim_store: DataFrame,
                          fact: DataFrame, only: set | None = None) -> DataFrame:
    """NOT NULL, primary-key and foreign-key violations, one row per rule.

    ``only`` restricts the check to the given (table, rule) pairs, so a caller
    that needs a few rules does not pay for the others' passes over the fact.
    """
    rules = {
        ("dim_product", "not_null"): lambda: _any_null(dim_product),
        ("dim_product", "primary_key"): lambda: _duplicate_keys(dim_product, "product_id"),
        ("dim_store", "not_null"): lambda: _any_null(dim_store),
        ("dim_store", "primary_key"): lambda: _duplicate_keys(dim_store, "store_id"),
        ("fact_sales", "primary_key"): lambda: _duplicate_keys(fact, "sales_id"),
        ("fact_sales", "foreign_key_product"): lambda: _orphans(fact, dim_product, "product_id"),
        ("fact_sales", "foreign_key_store"): lambda: _orphans(fact, dim_store, "store_id"),
    }
    parts = [_rule(t, r, build()) for (t, r), build in rules.items()
             if only is None or (t, r) in only]
    return reduce(DataFrame.unionByName, parts)


def check_row(name: str, expected: Column, actual: Column, frame: DataFrame) -> DataFrame:
    e = expected.cast("string")
    a = actual.cast("string")
    return frame.select(F.lit(name).alias("check_name"), e.alias("expected"), a.alias("actual"),
                        F.coalesce(e == a, F.lit(False)).alias("passed"))


def dense_key_check(name: str, df: DataFrame, key: str) -> DataFrame:
    s = df.agg(F.count(F.lit(1)).alias("n"), F.count_distinct(key).alias("d"),
               F.min(key).alias("lo"), F.max(key).alias("hi"))
    expected = F.format_string("%d distinct keys from 1 to %d", F.col("n"), F.col("n"))
    actual = F.format_string("%d distinct keys from %d to %d", F.col("d"),
                             F.coalesce(F.col("lo"), F.lit(1)),
                             F.coalesce(F.col("hi"), F.lit(0)))
    return check_row(name, expected, actual, s)
