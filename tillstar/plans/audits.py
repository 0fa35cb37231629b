"""Audit and data-quality jobs over the raw extracts and the built star.

Each job takes ``(spark, folder)`` and returns a DataFrame. The quarantine job
also writes its result as a side table next to the warehouse.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.operators import quality as Q
from tillstar.operators.clean import parse_sales
from tillstar.operators.star import build_star
from tillstar.operators.views import star_view
from tillstar.plans import reports as R
from tillstar.plans.build import sales_rows
from tillstar.plans.loading import current_warehouse
from tillstar.plans.sql_text import (
    CLEAN_SQL,
    STAR_SQL_PREFIX,
    date_sql,
    half_up,
    decimal_sql,
    quantity_sql,
    time_sql,
    token_null_sql,
    parsed_sales_sql,
)
from tillstar.session import new_run_dir
from tillstar.sources import warehouse as W
from tillstar.sources.extracts import read_franchise, read_pos, read_table

EXTRACTS = ["pos_transactions", "franchise_sales_extract", "branch_summaries",
            "store_line_counts"]


def quarantine_unparseable(raw: DataFrame, side_table: str) -> DataFrame:
    """Write the unparseable raw values to ``side_table`` and return them from it."""
    bad = Q.unparseable_values(raw)
    bad.write.mode("overwrite").parquet(side_table)
    return raw.sparkSession.read.parquet(side_table)


def load_with_quarantine(raw: DataFrame, root: str) -> DataFrame:
    """Load the warehouse from ``raw`` and write its unparseable values beside it.

    The fact keeps every line, with NULL where a value did not parse; the side
    table ``unparseable_values`` lists those values as they arrived.
    """
    W.load_warehouse(build_star(parse_sales(raw)), f"{root}/warehouse")
    return quarantine_unparseable(raw, f"{root}/unparseable_values")


def unparseable_value_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Load the till export and quarantine its present-but-unparseable values."""
    return load_with_quarantine(read_pos(spark, folder), new_run_dir(spark, "quarantine"))


def duplicate_delivery_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed file of both sales exports: lines, distinct positions, repeats."""
    return (Q.delivery_audit(read_pos(spark, folder), "pos_transactions")
            .unionByName(Q.delivery_audit(read_franchise(spark, folder),
                                          "franchise_sales_extract")))


def repeated_invoice_report(spark: SparkSession, folder: str) -> DataFrame:
    """Invoice ids seen at several file positions, and whether totals disagree."""
    return Q.repeated_invoices(sales_rows(spark, folder))


def corrections_impact(sales: DataFrame) -> DataFrame:
    """Per sale day: re-sent receipts, and their revenue as first and last sent.

    Versions of a receipt are its distinct file positions. Those in correction
    files come after all others, as a late original can land after them.
    """
    from tillstar.functions.money import money, round_half_up
    correction = F.col("source_file").rlike(r"(^|/)corrections_[^/]*$")
    versions = sales.where(F.col("invoice_id").isNotNull()).groupBy(
        "invoice_id", "source_file", "source_line").agg(
            F.min(F.struct(correction.alias("corrected"), "landed_at", "source_file", "source_line", "date",
                           F.coalesce(money(F.col("total")), F.lit(0)).alias("total"))).alias("v"))
    receipts = versions.groupBy("invoice_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("v").alias("first"), F.max("v").alias("last"))
    first, last = F.sum("first.total"), F.sum("last.total")
    return receipts.where((F.col("n") > 1) & F.col("first.date").isNotNull()).groupBy(
        F.col("first.date").alias("date")).agg(
            F.count(F.lit(1)).alias("resent_invoices"), round_half_up(first).alias("first_revenue"),
            round_half_up(last).alias("latest_revenue"), round_half_up(last - first).alias("revenue_change"))


def corrections_impact_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue change per sale day caused by receipts that were sent again."""
    return corrections_impact(sales_rows(spark, folder))


# Each amount, as 100 times what the other values of its line make of it.
EXPECTED_CENTS = {
    "cogs": "unit_price * quantity * 100",
    "tax_5": "cogs * 5",
    "total": "(cogs + tax_5) * 100",
    "gross_income": "cogs * gross_margin_percentage",
}


def contradicting_amounts(sales: DataFrame) -> DataFrame:
    """Amounts that differ by more than 0.01 from what their line's other values give.

    One row per file position and amount; a check with a NULL among its values
    is skipped. Compared as decimals, so binary rounding plays no part.
    """
    exact = sales.select("source_file", "source_line", F.col("quantity").try_cast("decimal(12,0)").alias("quantity"), *[
        F.col(c).try_cast("decimal(17,6)").alias(c) for c in (
            "unit_price", "cogs", "tax_5", "total", "gross_margin_percentage", "gross_income")])
    checks = ", ".join(f"'{c}', {c}, CAST({e} AS DECIMAL(38,12))" for c, e in EXPECTED_CENTS.items())
    return (exact.selectExpr("source_file", "source_line",
                             f"stack({len(EXPECTED_CENTS)}, {checks}) AS (column_name, found, cents)")
            .where("abs(found * 100 - cents) > 1")
            .selectExpr("source_file", "source_line", "column_name", "CAST(found AS DOUBLE) AS found",
                        "CAST(cents / 100 AS DOUBLE) AS expected").distinct())


def sale_amount_check(spark: SparkSession, folder: str) -> DataFrame:
    """Till lines whose price, quantity, tax, total and income contradict each other."""
    return contradicting_amounts(sales_rows(spark, folder))


SALE_AMOUNT_CHECK_SQL = f"""
WITH t AS (SELECT source_file, source_line, CAST(quantity AS DECIMAL(12,0)) AS q,
  CAST(unit_price AS DECIMAL(12,4)) AS p, CAST(cogs AS DECIMAL(12,4)) AS c,
  CAST(tax_5 AS DECIMAL(12,4)) AS x, CAST(total AS DECIMAL(12,4)) AS t,
  CAST(gross_margin_percentage AS DECIMAL(12,6)) AS m, CAST(gross_income AS DECIMAL(12,4)) AS g
  FROM ({CLEAN_SQL})),
u AS (SELECT source_file, source_line, 'cogs' AS column_name, c AS found, p * q AS expected FROM t
  UNION ALL SELECT source_file, source_line, 'tax_5', x, c * 0.05 FROM t
  UNION ALL SELECT source_file, source_line, 'total', t, c + x FROM t
  UNION ALL SELECT source_file, source_line, 'gross_income', g, c * m * 0.01 FROM t)
SELECT DISTINCT source_file, source_line, column_name, CAST(found AS DOUBLE) AS found,
  CAST(expected AS DOUBLE) AS expected FROM u WHERE abs(found - expected) > 0.01"""


def late_rows_by_landing_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per landing day: lines dated more than 7 days before they landed."""
    return Q.late_arrivals(sales_rows(spark, folder))


def text_key_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Product lines and cities spelled in case or spacing variants."""
    return Q.text_variants([read_pos(spark, folder), read_franchise(spark, folder)],
                           ["product_line", "city"])


def invoice_grain_check(spark: SparkSession, folder: str) -> DataFrame:
    """Whether invoice ids are unique per line, before any keys are built."""
    return Q.invoice_grain(read_pos(spark, folder))


def extract_profile(spark: SparkSession, folder: str) -> DataFrame:
    """One-row profile of the till export."""
    raw = read_pos(spark, folder)
    return Q.extract_profile(sales_rows(spark, folder), len(raw.columns))


def grain_detection(spark: SparkSession, folder: str) -> DataFrame:
    """Transaction or aggregated grain of each raw extract, from its column names."""
    rows = []
    for table in EXTRACTS:
        columns = read_table(spark, folder, table).columns
        rows.append((table, Q.detect_grain(columns), len(columns)))
    return spark.createDataFrame(rows, "table_name string, grain string, column_count bigint")


def warehouse_constraint_check(spark: SparkSession, folder: str) -> DataFrame:
    """NOT NULL, primary-key and foreign-key violations of the stored warehouse."""
    star = W.read_warehouse(spark, current_warehouse(spark, folder))
    return Q.constraint_violations(star.dim_product, star.dim_store, star.fact)


def load_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Checks that the stored fact, dimensions and reports agree with the raw extract."""
    raw = read_pos(spark, folder)
    star = W.read_warehouse(spark, current_warehouse(spark, folder))
    fact = star.fact
    by_store = R.store_groups(star_view(star))
    product_report = R.sales_by_product_line(star)
    checks = [
        Q.check_row("fact_rows_equal_input_lines",
                    raw.agg(F.count(F.lit(1))).scalar(),
                    fact.agg(F.count(F.lit(1))).scalar(),
                    spark.range(1)),
        Q.dense_key_check("product_keys_dense", star.dim_product, "product_id"),
        Q.dense_key_check("store_keys_dense", star.dim_store, "store_id"),
        Q.dense_key_check("sales_keys_dense", fact, "sales_id"),
        Q.check_row("store_revenue_equals_fact_revenue",
                    fact.agg(F.sum(F.col("total").cast("decimal(18,4)"))).scalar(),
                    by_store.agg(F.sum("_rev")).scalar(),
                    spark.range(1)),
        Q.check_row("product_report_rows_equal_products",
                    star.dim_product.agg(F.count(F.lit(1))).scalar(),
                    product_report.agg(F.count(F.lit(1))).scalar(),
                    spark.range(1)),
    ]
    return reduce(DataFrame.unionByName, checks)


# Check SQL (DuckDB) --------------------------------------------------

_FIELDS = {"date": date_sql, "time": time_sql, "quantity": quantity_sql, "total": decimal_sql, "rating": decimal_sql}

UNPARSEABLE_VALUE_QUARANTINE_SQL = " UNION ".join(
    f"SELECT DISTINCT source_file, source_line, '{f}' AS field, {f} AS raw_value "
    f"FROM pos_transactions WHERE {token_null_sql(f)} IS NOT NULL AND {p(f)} IS NULL"
    for f, p in _FIELDS.items())


def _delivery_sql(table):
    return (f"SELECT '{table}' AS table_name, source_file, max(landed_at) AS landed_at, "
            f"count(*) AS line_count, count(DISTINCT source_line) AS distinct_lines, "
            f"count(*) - count(DISTINCT source_line) AS repeated_lines "
            f"FROM {table} GROUP BY source_file")


DUPLICATE_DELIVERY_AUDIT_SQL = (_delivery_sql("pos_transactions") + " UNION ALL "
                                + _delivery_sql("franchise_sales_extract"))

CORRECTIONS_IMPACT_BY_DAY_SQL = f"""
WITH clean AS ({CLEAN_SQL}),
versions AS (
  SELECT DISTINCT invoice_id, date, CAST(coalesce(total, 0) AS DECIMAL(18,4)) AS total,
    (starts_with(parse_filename(source_file), 'corrections_'), landed_at, source_file, source_line) AS place
  FROM clean JOIN (SELECT DISTINCT source_file, source_line, landed_at FROM pos_transactions)
    USING (source_file, source_line) WHERE invoice_id IS NOT NULL),
receipts AS (
  SELECT count(DISTINCT place) AS n, arg_min(total, place) AS first, arg_max(total, place) AS last, min(place) AS p, invoice_id
  FROM versions GROUP BY invoice_id)
SELECT v.date, count(*) AS resent_invoices, CAST(round(sum(r.first), 2) AS DOUBLE) AS first_revenue,
  CAST(round(sum(r.last), 2) AS DOUBLE) AS latest_revenue,
  CAST(round(sum(r.last) - sum(r.first), 2) AS DOUBLE) AS revenue_change
FROM receipts r JOIN versions v ON v.invoice_id = r.invoice_id AND v.place = r.p
WHERE r.n > 1 AND v.date IS NOT NULL GROUP BY v.date"""

REPEATED_INVOICE_REPORT_SQL = f"""
WITH clean AS ({CLEAN_SQL})
SELECT invoice_id, count(DISTINCT (source_file, source_line)) AS positions,
  count(DISTINCT total) AS distinct_totals, min(source_file) AS first_file,
  max(source_file) AS last_file, count(DISTINCT total) > 1 AS conflicting
FROM clean WHERE invoice_id IS NOT NULL GROUP BY invoice_id
HAVING count(DISTINCT (source_file, source_line)) >= 2"""

LATE_ROWS_BY_LANDING_DAY_SQL = f"""
WITH c AS ({parsed_sales_sql('pos_transactions', extra=', landed_at')}),
d AS (SELECT CAST(timezone('UTC', landed_at) AS DATE) AS landing_date, date FROM c)
SELECT landing_date, count(*) AS line_count, count(date) AS dated_lines,
  count(*) FILTER (WHERE landing_date - date > 7) AS late_lines,
  CAST(max(landing_date - date) AS INT) AS max_lag_days
FROM d GROUP BY landing_date"""

TEXT_KEY_VARIANTS_SQL = f"""
WITH v AS (
  SELECT 'product_line' AS field, {token_null_sql('product_line')} AS raw_value FROM pos_transactions
  UNION ALL SELECT 'city', {token_null_sql('city')} FROM pos_transactions
  UNION ALL SELECT 'product_line', {token_null_sql('product_line')} FROM franchise_sales_extract
  UNION ALL SELECT 'city', {token_null_sql('city')} FROM franchise_sales_extract),
c AS (SELECT field, raw_value, lower(regexp_replace(raw_value, '^\\s+|\\s+$', '', 'g')) AS canonical,
        count(*) AS line_count FROM v WHERE raw_value IS NOT NULL GROUP BY field, raw_value)
SELECT field, raw_value, canonical, line_count FROM c
WHERE (field, canonical) IN (SELECT (field, canonical) FROM c GROUP BY field, canonical
                             HAVING count(*) >= 2)"""

INVOICE_GRAIN_CHECK_SQL = """
WITH p AS (SELECT invoice_id, count(DISTINCT (source_file, source_line)) AS positions
           FROM pos_transactions WHERE invoice_id IS NOT NULL GROUP BY invoice_id)
SELECT (SELECT count(*) FROM pos_transactions) AS lines,
  (SELECT count(*) FROM (SELECT DISTINCT source_file, source_line FROM pos_transactions))
    AS distinct_positions,
  (SELECT count(*) FROM p) AS distinct_invoices,
  (SELECT count(*) FROM pos_transactions)
    - (SELECT count(*) FROM (SELECT DISTINCT source_file, source_line FROM pos_transactions))
    AS repeated_position_lines,
  (SELECT count(*) FROM p WHERE positions >= 2) AS invoices_at_several_positions"""

EXTRACT_PROFILE_SQL = f"""
WITH clean AS ({CLEAN_SQL})
SELECT count(*) AS row_count, 20 AS column_count, min(date) AS first_date, max(date) AS last_date,
  count(DISTINCT product_line) AS product_line_count, count(DISTINCT city) AS city_count,
  (SELECT string_agg(product_line, ', ' ORDER BY product_line)
     FROM (SELECT DISTINCT product_line FROM clean WHERE product_line IS NOT NULL)) AS product_lines
FROM clean"""

GRAIN_DETECTION_SQL = """
SELECT 'pos_transactions' AS table_name, 'transaction' AS grain, 20 AS column_count
UNION ALL SELECT 'franchise_sales_extract', 'transaction', 12
UNION ALL SELECT 'branch_summaries', 'aggregated', 6
UNION ALL SELECT 'store_line_counts', 'aggregated', 4"""

WAREHOUSE_CONSTRAINT_CHECK_SQL = STAR_SQL_PREFIX + """
SELECT 'dim_product' AS table_name, 'not_null' AS rule,
  count(*) FILTER (WHERE product_id IS NULL OR product_line IS NULL OR unit_price IS NULL
                   OR cogs IS NULL OR gross_margin_percentage IS NULL) AS violations FROM dim_product
UNION ALL SELECT 'dim_product', 'primary_key', COALESCE(sum(n) FILTER (WHERE n > 1), 0)
  FROM (SELECT count(*) AS n FROM dim_product GROUP BY product_id)
UNION ALL SELECT 'dim_store', 'not_null',
  count(*) FILTER (WHERE store_id IS NULL OR branch IS NULL OR city IS NULL) FROM dim_store
UNION ALL SELECT 'dim_store', 'primary_key', COALESCE(sum(n) FILTER (WHERE n > 1), 0)
  FROM (SELECT count(*) AS n FROM dim_store GROUP BY store_id)
UNION ALL SELECT 'fact_sales', 'primary_key', COALESCE(sum(n) FILTER (WHERE n > 1), 0)
  FROM (SELECT count(*) AS n FROM fact GROUP BY sales_id)
UNION ALL SELECT 'fact_sales', 'foreign_key_product',
  count(*) FILTER (WHERE product_id NOT IN (SELECT product_id FROM dim_product)) FROM fact
UNION ALL SELECT 'fact_sales', 'foreign_key_store',
  count(*) FILTER (WHERE store_id IS NULL OR store_id NOT IN (SELECT store_id FROM dim_store)) FROM fact"""


def late_revenue_share(sales: DataFrame, late_after_days: int = 7) -> DataFrame:
    """Per store: revenue of dated lines that landed more than ``late_after_days``
    after the sale, and its share of the store's dated revenue.

    Late revenue is what a report run on the landing day would have missed;
    a high share argues for a lateness allowance before closing a day.
    """
    from tillstar.functions.money import money, ratio, round_half_up
    dated = sales.where(F.col("date").isNotNull())
    lag = F.datediff(Q.utc_date(F.col("landed_at")), F.col("date"))
    total = F.coalesce(money(F.col("total")), F.lit(0).cast("decimal(18,4)"))
    late = lag > late_after_days
    g = dated.groupBy("city", "branch").agg(
        F.count(F.lit(1)).cast("bigint").alias("dated_lines"),
        F.count(F.when(late, F.lit(1))).cast("bigint").alias("late_lines"),
        F.sum(total).alias("_rev"),
        F.sum(F.when(late, total).otherwise(F.lit(0).cast("decimal(18,4)"))).alias("_late"))
    return g.select(
        "city", "branch", "dated_lines", "late_lines",
        round_half_up(F.col("_rev")).alias("dated_revenue"),
        round_half_up(F.col("_late")).alias("late_revenue"),
        ratio(F.col("_late"), F.col("_rev"))
        .alias("late_share"))


def late_revenue_share_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each store's dated revenue that landed more than 7 days late."""
    return late_revenue_share(sales_rows(spark, folder))


LATE_REVENUE_SHARE_BY_STORE_SQL = f"""
WITH c AS ({parsed_sales_sql('pos_transactions', extra=', landed_at')}),
d AS (SELECT city, branch, CAST(COALESCE(total, 0) AS DECIMAL(18,4)) AS t,
        CAST(timezone('UTC', landed_at) AS DATE) - date > 7 AS late
      FROM c WHERE date IS NOT NULL),
g AS (SELECT city, branch, count(*) AS dated_lines, count(*) FILTER (WHERE late) AS late_lines,
        CAST(sum(t) * 10000 AS HUGEINT) AS rev,
        CAST(COALESCE(sum(t) FILTER (WHERE late), 0) * 10000 AS HUGEINT) AS lrev
      FROM d GROUP BY city, branch)
SELECT city, branch, dated_lines, late_lines, {half_up('rev')} AS dated_revenue,
  {half_up('lrev')} AS late_revenue,
  CAST(CAST(lrev AS DECIMAL(38,4)) / NULLIF(CAST(rev AS DECIMAL(38,4)), 0) AS DOUBLE) AS late_share
FROM g"""
