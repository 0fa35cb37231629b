"""Jobs over the aggregated extracts (branch summaries and count-only lines)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.money import money, round_half_up
from tillstar.operators import expand as X
from tillstar.plans.sql_text import decimal_sql
from tillstar.sources.extracts import read_branch_summaries, read_store_line_counts


def _expanded_counts(spark, folder):
    return X.expand_counts(X.prepared_summary(read_branch_summaries(spark, folder)))


def summary_expand_counts(spark: SparkSession, folder: str) -> DataFrame:
    """One stub row per declared transaction of each summary line."""
    return _expanded_counts(spark, folder).select(*X.SUMMARY_KEYS, "seq")


def summary_invoice_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Expanded stubs with their synthetic invoice ids."""
    rows = _expanded_counts(spark, folder)
    return rows.select(*X.SUMMARY_KEYS, "seq",
                       X.invoice_id(F.col("seq"), F.col("product_line"), F.col("branch"))
                       .alias("invoice_id"))


def summary_expansion(spark: SparkSession, folder: str) -> DataFrame:
    """Repeatable synthetic transactions around each summary line's averages."""
    return X.expand_summary(read_branch_summaries(spark, folder), keep_copy=False)


def summary_expansion_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """Expansion of the count-only extract with the default ticket and rating."""
    return X.expand_summary(read_store_line_counts(spark, folder), keep_copy=False)


def summary_default_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Summary lines stamped with the fallback date and time, not expanded."""
    return X.stamp_defaults(read_branch_summaries(spark, folder))


def summary_count_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Summary lines of both aggregated extracts whose count is not a positive whole."""
    return (X.count_anomalies(read_branch_summaries(spark, folder), "branch_summaries")
            .unionByName(X.count_anomalies(read_store_line_counts(spark, folder),
                                           "store_line_counts")))


def expansion_reconciliation(raw: DataFrame, seed: int = X.DEFAULT_SEED) -> DataFrame:
    """Declared counts against expanded rows per group, with the expanded mean."""
    lines = X.prepared_summary(raw)
    declared = lines.groupBy(*X.SUMMARY_KEYS).agg(
        F.sum("n").cast("bigint").alias("declared"))
    rows = X.synthesize(X.expand_counts(lines), seed)
    expanded = rows.groupBy(*X.SUMMARY_KEYS).agg(
        F.count(F.lit(1)).cast("bigint").alias("expanded"),
        F.avg("total").alias("mean_total"))
    j = declared.join(expanded, [declared[k].eqNullSafe(expanded[k]) for k in X.SUMMARY_KEYS],
                      "left")
    exp = F.coalesce(expanded["expanded"], F.lit(0).cast("bigint"))
    return j.select(*[declared[k] for k in X.SUMMARY_KEYS], "declared",
                    exp.alias("expanded"), (F.col("declared") == exp).alias("matches"),
                    expanded["mean_total"])


def summary_expansion_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per group equal the declared counts; means stay near the average."""
    return expansion_reconciliation(read_branch_summaries(spark, folder))


def summary_store_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Product-line and store membership of the expanded summary, with row counts."""
    rows = X.expand_summary(read_branch_summaries(spark, folder))
    return rows.groupBy(*X.SUMMARY_KEYS).agg(
        F.count(F.lit(1)).cast("bigint").alias("transaction_count"))


def expected_revenue(raw: DataFrame) -> DataFrame:
    """Per store: declared transactions and count x mean ticket, without expanding."""
    lines = X.prepared_summary(raw)
    value = money(F.col("v"))
    g = lines.groupBy("city", "branch").agg(
        F.sum("n").cast("bigint").alias("transactions"),
        F.sum(F.when(value.isNotNull(), value * F.col("n"))).alias("_rev"),
        F.count(F.when(value.isNull(), F.lit(1))).cast("bigint").alias("lines_without_value"),
        F.count_distinct("product_line").cast("bigint").alias("product_lines"))
    return g.select("city", "branch", "transactions",
                    round_half_up(F.col("_rev")).alias("expected_revenue"),
                    "lines_without_value", "product_lines")


def summary_expected_revenue_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """Each store's revenue estimated as count times average ticket."""
    return expected_revenue(read_branch_summaries(spark, folder))


# Check SQL (DuckDB) --------------------------------------------------

def _n(table):
    return (f"SELECT product_line, city, branch, "
            f"greatest(CAST(trunc({decimal_sql('total_transactions')}) AS BIGINT), 0) AS n "
            f"FROM {table}")


SUMMARY_EXPAND_COUNTS_SQL = f"""
SELECT product_line, city, branch, CAST(s.seq AS BIGINT) AS seq
FROM ({_n('branch_summaries')}) l, LATERAL (SELECT unnest(range(1, l.n + 1)) AS seq) s"""

SUMMARY_INVOICE_IDS_SQL = f"""
SELECT product_line, city, branch, seq,
  printf('INV-%04d-%s-%s', seq, upper(substr(product_line, 1, 3)), branch) AS invoice_id
FROM ({SUMMARY_EXPAND_COUNTS_SQL})"""

SUMMARY_DEFAULT_TIMESTAMPS_SQL = f"""
SELECT product_line, city, branch, {decimal_sql('total_transactions')} AS total_transactions,
  {decimal_sql('avg_transaction_value')} AS avg_transaction_value,
  {decimal_sql('avg_customer_rating')} AS avg_customer_rating,
  DATE '2024-01-15' AS date, '12:00:00' AS time, TIMESTAMP '2024-01-15 12:00:00' AS datetime
FROM branch_summaries"""


def _anomalies(table):
    v = decimal_sql("total_transactions")
    return (f"SELECT '{table}' AS table_name, product_line, city, branch, "
            f"total_transactions AS raw_count, CASE WHEN {v} IS NULL THEN 'not_numeric' "
            f"WHEN {v} <= 0 THEN 'non_positive' "
            f"WHEN NOT regexp_full_match(total_transactions, '[+-]?[0-9]+(\\.0+)?') "
            f"THEN 'fractional' END AS issue, count(*) AS occurrences FROM {table} "
            f"GROUP BY ALL HAVING issue IS NOT NULL")


SUMMARY_COUNT_ANOMALIES_SQL = (_anomalies("branch_summaries") + " UNION ALL "
                               + _anomalies("store_line_counts"))

SUMMARY_STORE_DIMENSION_SQL = f"""
SELECT product_line, city, branch, CAST(sum(n) AS BIGINT) AS transaction_count
FROM ({_n('branch_summaries')}) GROUP BY ALL HAVING sum(n) > 0"""

SUMMARY_EXPECTED_REVENUE_BY_STORE_SQL = f"""
WITH l AS (SELECT city, branch, product_line,
    greatest(CAST(trunc({decimal_sql('total_transactions')}) AS BIGINT), 0) AS n,
    CAST({decimal_sql('avg_transaction_value')} AS DECIMAL(18,4)) AS v FROM branch_summaries)
SELECT city, branch, CAST(sum(n) AS BIGINT) AS transactions,
  CAST(round(sum(n * v) FILTER (WHERE v IS NOT NULL), 2) AS DOUBLE) AS expected_revenue,
  count(*) FILTER (WHERE v IS NULL) AS lines_without_value,
  count(DISTINCT product_line) AS product_lines
FROM l GROUP BY city, branch"""
