"""Jobs on baskets and customers, from item-level till lines and card replacements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.functions.money import exact_mean, exact_sum, round_half_up
from tillstar.operators.baskets import card_customers, pairs_bought_together, parse_items, receipts
from tillstar.operators.star import materialize
from tillstar.plans.sql_text import date_sql, decimal_sql, mean_up, quantity_sql, sum_up, time_sql, token_null_sql
from tillstar.sources.extracts import read_table, spread

RECEIPT_COLUMNS = ["receipt_id", "branch", "city", "card_id", "date", "time", "line_count", "item_count",
                   "units", "total"]


def _items(spark: SparkSession, folder: str) -> DataFrame:
    return parse_items(spread(read_table(spark, folder, "basket_lines")))


def receipts_build(spark: SparkSession, folder: str) -> DataFrame:
    """Trusted receipts, the base for questions about baskets and customers."""
    return receipts(_items(spark, folder)).select(*RECEIPT_COLUMNS)


def basket_sizes(baskets: DataFrame) -> DataFrame:
    """Items, units and money per receipt, for each store and month."""
    cents = F.round(F.col("total") * 100).cast("bigint")  # whole numbers, so that the median is exact
    return baskets.where("date IS NOT NULL").groupBy(
        "city", "branch", F.trunc("date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("receipt_count"),
        *[round_half_up(exact_mean(F.col(c))).alias(f"avg_{name}") for c, name in (
            ("item_count", "items"), ("units", "units"), ("total", "total"))],
        round_half_up(F.median(cents).cast("decimal(20,1)") / 100).alias("median_total"),
        (F.count_if(F.col("item_count") == 1) / F.count(F.lit(1))).alias("single_item_share"),
        (F.count("card_id") / F.count(F.lit(1))).alias("card_share"))


def basket_size_by_store_month(spark: SparkSession, folder: str) -> DataFrame:
    """How large baskets are in each store and month."""
    return basket_sizes(receipts(_items(spark, folder)))


def customers_from_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Each loyalty card with its customer, so that a new card isn't taken for a new customer."""
    return card_customers(_items(spark, folder), read_table(spark, folder, "card_replacements"))


def cohort_retention(baskets: DataFrame, customers: DataFrame) -> DataFrame:
    """How many customers of each starting month come back in each later month, without gaps."""
    visits = baskets.where("card_id IS NOT NULL AND date IS NOT NULL").join(customers, "card_id").groupBy(
        "customer_id", F.trunc("date", "month").alias("month")).agg(exact_sum(F.col("total")).alias("revenue"))
    months = materialize(visits.withColumn(
        "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))).groupBy("cohort_month", "month").agg(
        F.count(F.lit(1)).alias("active"), F.sum("revenue").alias("revenue")))
    latest = F.lit(months.agg(F.max("month")).first()[0]).cast("date")
    sizes = months.where("month = cohort_month").select("cohort_month", F.col("active").alias("cohort_size"))
    every = sizes.withColumn("month", F.explode(F.sequence("cohort_month", latest, F.expr("INTERVAL 1 MONTH"))))
    active = F.coalesce("active", F.lit(0))
    return every.join(months, ["cohort_month", "month"], "left").select(
        "cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since"), "cohort_size",
        active.alias("active_customers"), (active / F.col("cohort_size")).alias("retention"),
        round_half_up(F.coalesce("revenue", F.lit(0))).alias("revenue"))


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Whether new customers stay, by the month of their first receipt."""
    return cohort_retention(receipts(_items(spark, folder)), customers_from_cards(spark, folder))


def items_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Items that stand on the same receipts more often than chance, for shelves and offers."""
    return pairs_bought_together(materialize(receipts(_items(spark, folder)).select("receipt_id", "items")))


# Check SQL (DuckDB).
_FIRST = ", ".join(f"arg_min({c}, (source_file, source_line)) FILTER ({c} IS NOT NULL) AS {c}"
                   for c in ("branch", "city", "card_id", "date", "time"))
_ITEMS = f"""items AS (
  SELECT DISTINCT ON (source_file, source_line) source_file, source_line,
    {', '.join(f'{token_null_sql(c)} AS {c}' for c in ('receipt_id', 'card_id', 'branch', 'city', 'item_code'))},
    {quantity_sql('quantity')} AS quantity, {decimal_sql('amount')} AS amount,
    {date_sql('date')} AS date, {time_sql('time')} AS time
  FROM basket_lines)"""
_RECEIPTS = f"""{_ITEMS}, receipts AS (
  SELECT receipt_id, {_FIRST}, count(*) AS line_count, count(DISTINCT item_code) AS item_count,
    CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units, {sum_up('coalesce(amount, 0)')} AS total
  FROM items WHERE receipt_id IS NOT NULL GROUP BY receipt_id)"""
RECEIPTS_SQL = f"WITH {_RECEIPTS} SELECT {', '.join(RECEIPT_COLUMNS)} FROM receipts"

BASKET_SIZES_SQL = f"""WITH {_RECEIPTS}
SELECT city, branch, CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS receipt_count,
  {mean_up('item_count')} AS avg_items, {mean_up('units')} AS avg_units, {mean_up('total')} AS avg_total,
  CAST(round(CAST(median(CAST(round(total * 100) AS BIGINT)) AS DECIMAL(20,1)) * 0.01, 2) AS DOUBLE) AS median_total,
  count(*) FILTER (item_count = 1) / count(*) AS single_item_share, count(card_id) / count(*) AS card_share
FROM receipts WHERE date IS NOT NULL GROUP BY ALL"""

_CUSTOMERS = f"""links AS (
  SELECT DISTINCT unnest([card, old]) AS a, unnest([old, card]) AS b FROM (
    SELECT {token_null_sql('card_id')} AS card, {token_null_sql('old_card_id')} AS old FROM card_replacements)),
cards AS (SELECT card_id AS card FROM items UNION SELECT a FROM links),
reached AS (
  SELECT card, card AS other FROM cards WHERE card IS NOT NULL
  UNION SELECT r.card, l.b FROM reached r JOIN links l ON r.other = l.a WHERE l.b IS NOT NULL),
customers AS (SELECT card AS card_id, min(other) AS customer_id, count(*) AS card_count FROM reached GROUP BY card)"""
CUSTOMERS_SQL = f"WITH RECURSIVE {_ITEMS}, {_CUSTOMERS} SELECT * FROM customers"

COHORT_RETENTION_SQL = f"""WITH RECURSIVE {_RECEIPTS}, {_CUSTOMERS},
visits AS (
  SELECT customer_id, CAST(date_trunc('month', date) AS DATE) AS month, total
  FROM receipts JOIN customers USING (card_id) WHERE date IS NOT NULL),
starts AS (SELECT customer_id, min(month) AS cohort_month FROM visits GROUP BY ALL),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM starts GROUP BY ALL),
every AS (SELECT *, CAST(unnest(generate_series(cohort_month, (SELECT max(month) FROM visits), INTERVAL 1 MONTH))
  AS DATE) AS month FROM sizes)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INT) AS months_since, cohort_size,
  count(DISTINCT customer_id) AS active_customers, count(DISTINCT customer_id) / cohort_size AS retention,
  {sum_up('coalesce(total, 0)')} AS revenue
FROM every LEFT JOIN (visits JOIN starts USING (customer_id)) USING (cohort_month, month)
GROUP BY cohort_month, month, cohort_size"""

ITEMS_TOGETHER_SQL = f"""WITH {_ITEMS},
bought AS (SELECT DISTINCT receipt_id, item_code AS item FROM items
  WHERE receipt_id IS NOT NULL AND item_code IS NOT NULL),
counts AS (SELECT item, count(*) AS n FROM bought GROUP BY item),
pairs AS (SELECT a.item AS item_a, b.item AS item_b, count(*) AS t
  FROM bought a JOIN bought b ON a.receipt_id = b.receipt_id AND a.item < b.item GROUP BY ALL HAVING count(*) >= 3)
SELECT item_a, item_b, t AS receipts_together, a.n AS receipts_a, b.n AS receipts_b, t / a.n AS confidence_a_to_b,
  t / b.n AS confidence_b_to_a, t * (SELECT count(DISTINCT receipt_id) FROM items) / (a.n * b.n) AS lift
FROM pairs JOIN counts a ON a.item = item_a JOIN counts b ON b.item = item_b"""
