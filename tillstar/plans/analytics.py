"""Sales analytics over the star schema.

Each analysis takes a sales view (see :mod:`tillstar.operators.views`: the
loaded fact with its dimension names, or typed raw rows) and returns a
DataFrame; the matching job of the same name takes ``(spark, folder)`` and
reads the till export in one pass. Views are grouped with map-side partial
aggregation, so hot stores or product lines never concentrate raw rows in one
task. Money is summed exactly and rounded once (half away from zero).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.functions.calendar import hour_of, in_hours, is_weekend, month_start, weekday_of
from tillstar.functions.money import exact_mean, exact_quotient, exact_sum, money, ratio
from tillstar.operators import measures as M
from tillstar.operators.views import known_products
from tillstar.plans import reports as R
from tillstar.plans.build import raw_sales_view, sales_rows
from tillstar.plans.sql_text import STAR_SQL_PREFIX, half_up, mean_up, sum_up, units, unrounded


def _count():
    return F.count(F.lit(1)).cast("bigint")


# Per-city totals -----------------------------------------------------------

def city_summary(view: DataFrame) -> DataFrame:
    """Per-city totals. Stores and days both come from one set of per
    (city, branch, date) partials, so the view is read once."""
    per_store_day = M.daily(view, ["city", "branch"])
    sums = [F.sum(c).alias(c) for c in ("n", "rev", "rev_n", "rating_sum", "rating_n")]
    per_city_day = per_store_day.groupBy("city", "date").agg(*sums)
    g = per_city_day.groupBy("city").agg(
        M.transaction_count().alias("transaction_count"),
        M.revenue().alias("_rev"),
        M.mean_ticket().alias("_avg"),
        M.mean_rating().alias("_rating"),
        F.min("date").alias("first_sale_date"),
        F.max("date").alias("last_sale_date"),
        M.active_days().alias("active_days"))
    stores = (per_store_day.groupBy("city", "branch").agg(F.count(F.lit(1)))
              .groupBy("city").agg(_count().alias("store_count")))
    j = g.join(stores, "city")
    return j.select(
        "city", "store_count", "transaction_count",
        M.rounded(F.col("_rev")).alias("total_revenue"),
        M.rounded(F.col("_avg")).alias("avg_transaction_value"),
        M.rounded(F.col("_rating")).alias("avg_rating"),
        "first_sale_date", "last_sale_date", "active_days",
        M.rounded(exact_quotient(F.col("_rev"), F.col("active_days"))).alias("avg_daily_revenue"))


def payment_mix(view: DataFrame) -> DataFrame:
    g = view.groupBy("city", "payment").agg(
        _count().alias("transaction_count"), exact_sum(F.col("total")).alias("_rev"))
    city = Window.partitionBy("city")
    return g.select(
        "city", "payment", "transaction_count",
        M.rounded(F.col("_rev")).alias("total_revenue"),
        ratio(F.col("_rev"), F.sum("_rev").over(city))
        .alias("revenue_share"))


def customer_segments(view: DataFrame) -> DataFrame:
    g = known_products(view).groupBy("product_line", "customer_type", "gender").agg(
        _count().alias("transaction_count"),
        exact_sum(F.col("total")).alias("_rev"),
        exact_mean(F.col("total")).alias("_avg"),
        exact_mean(F.col("rating")).alias("_rating"))
    return g.select("product_line", "customer_type", "gender", "transaction_count",
                    M.rounded(F.col("_rev")).alias("total_revenue"),
                    M.rounded(F.col("_avg")).alias("avg_transaction_value"),
                    M.rounded(F.col("_rating")).alias("avg_rating"))


def product_line_share(view: DataFrame) -> DataFrame:
    """Each product line's share of its city's revenue (unknown product included
    in the city total), ranked within the city."""
    g = view.groupBy("city", "product_line").agg(exact_sum(F.col("total")).alias("_rev"))
    city = Window.partitionBy("city")
    with_city = g.withColumn("_city_rev", F.sum("_rev").over(city))
    lines = with_city.where(F.col("product_line").isNotNull())
    rank = Window.partitionBy("city").orderBy(F.desc("_rev"))
    return lines.select(
        "city", "product_line",
        M.rounded(F.col("_rev")).alias("line_revenue"),
        ratio(F.col("_rev"), F.col("_city_rev")).alias("share"),
        F.rank().over(rank).cast("bigint").alias("share_rank"))


def store_city_rank(view: DataFrame) -> DataFrame:
    g = view.groupBy("city", "branch").agg(exact_sum(F.col("total")).alias("_rev"))
    rank = Window.partitionBy("city").orderBy(F.desc("_rev"))
    city = Window.partitionBy("city")
    return g.select(
        "city", "branch", M.rounded(F.col("_rev")).alias("total_revenue"),
        F.rank().over(rank).cast("bigint").alias("city_rank"),
        F.dense_rank().over(rank).cast("bigint").alias("city_dense_rank"),
        ratio(F.col("_rev"), F.sum("_rev").over(city))
        .alias("city_share"))


def top_stores(view: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` rows of the store report in its sort order."""
    rep = R.store_report(view)
    order = Window.orderBy(F.desc("total_revenue"), "city", "branch")
    ranked = rep.select(F.row_number().over(order).cast("bigint").alias("position"),
                        "city", "branch", "transaction_count", "total_revenue", "revenue_rank")
    return ranked.where(F.col("position") <= n).orderBy("position")


def top_product_stores(view: DataFrame, k: int = 3, min_count: int = 3) -> DataFrame:
    """City-report groups whose city rank is at most ``k`` (ties at the cut kept)."""
    rep = R.city_report(view, min_count)
    return (rep.where(F.col("city_rank") <= k)
               .select("city", "city_rank", "product_line", "branch", "total_revenue")
               .orderBy("city", "city_rank", "product_line", "branch"))


def running_city_revenue(view: DataFrame) -> DataFrame:
    g = (view.where(F.col("date").isNotNull())
         .groupBy("city", "date").agg(exact_sum(F.col("total")).alias("_rev")))
    upto = Window.partitionBy("city").orderBy("date")
    return g.select("city", "date", M.rounded(F.col("_rev")).alias("daily_revenue"),
                    M.rounded(F.sum("_rev").over(upto)).alias("running_revenue"))


def quantity_and_income(view: DataFrame) -> DataFrame:
    g = known_products(view).groupBy("product_line", "city", "branch").agg(
        _count().alias("transaction_count"),
        F.sum("quantity").cast("bigint").alias("units"),
        exact_sum(F.col("tax_5")).alias("_tax"),
        exact_sum(F.col("gross_income")).alias("_income"),
        exact_sum(F.col("total")).alias("_rev"))
    return g.select("product_line", "city", "branch", "transaction_count", "units",
                    M.rounded(F.col("_tax")).alias("tax_total"),
                    M.rounded(F.col("_income")).alias("gross_income_total"),
                    M.rounded(F.col("_rev")).alias("total_revenue"))


def store_ratings(sales: DataFrame) -> DataFrame:
    """Ratings per store: as reported (missing counted 0) and over given ones."""
    rating = money(F.col("rating"))
    g = sales.groupBy("city", "branch").agg(
        exact_quotient(F.sum(F.coalesce(rating, F.lit(0).cast("decimal(18,4)"))),
                     F.count(F.lit(1))).alias("_reported"),
        exact_quotient(F.sum(rating), F.count(rating)).alias("_given"),
        F.count(F.when(rating.isNull(), F.lit(1))).cast("bigint").alias("missing_ratings"))
    return g.select("city", "branch",
                    M.rounded(F.col("_reported")).alias("avg_rating_reported"),
                    M.rounded(F.col("_given")).alias("avg_rating_given"),
                    "missing_ratings")


def monthly_store_revenue(view: DataFrame) -> DataFrame:
    g = (view.where(F.col("date").isNotNull())
         .groupBy("city", "branch", month_start(F.col("date")).alias("month"))
         .agg(_count().alias("transaction_count"),
              exact_sum(F.col("total")).alias("_rev"),
              exact_mean(F.col("total")).alias("_avg")))
    return g.select("city", "branch", "month", "transaction_count",
                    M.rounded(F.col("_rev")).alias("total_revenue"),
                    M.rounded(F.col("_avg")).alias("avg_transaction_value"))


def daily_store_revenue(view: DataFrame) -> DataFrame:
    g = (view.where(F.col("date").isNotNull())
         .groupBy("city", "branch", "date")
         .agg(_count().alias("transaction_count"), exact_sum(F.col("total")).alias("_rev")))
    return g.select("city", "branch", "date", "transaction_count",
                    M.rounded(F.col("_rev")).alias("total_revenue"))


def store_dayparts(view: DataFrame) -> DataFrame:
    total = money(F.col("total"))
    aggs = [_count().alias("_rows")]
    for band, (lo, hi) in M.DAYPARTS.items():
        inside = in_hours(F.col("time"), lo, hi)
        aggs += [F.count(F.when(inside, F.lit(1))).cast("bigint").alias(f"{band}_count"),
                 exact_quotient(F.sum(F.when(inside, total)), F.count(F.when(inside, total)))
                 .alias(f"_{band}")]
    g = view.groupBy("city", "branch").agg(*aggs)
    cols = ["city", "branch"]
    for band in M.DAYPARTS:
        cols += [F.col(f"{band}_count"),
                 M.rounded(F.col(f"_{band}")).alias(f"{band}_avg_transaction")]
    out_of_band = F.col("_rows") - sum(F.col(f"{b}_count") for b in M.DAYPARTS)
    return g.select(*cols, out_of_band.cast("bigint").alias("out_of_band_count"))


def weekday_product_revenue(view: DataFrame) -> DataFrame:
    g = (known_products(view).where(F.col("date").isNotNull())
         .groupBy("product_line",
                  weekday_of(F.col("date")).cast("string").alias("day_of_week"))
         .agg(_count().alias("transaction_count"), exact_sum(F.col("total")).alias("_rev")))
    return g.select("product_line", "day_of_week", "transaction_count",
                    M.rounded(F.col("_rev")).alias("total_revenue"))


def store_best_weekday(view: DataFrame) -> DataFrame:
    d = M.daily(view, ["city", "branch"])
    j = d.groupBy("city", "branch").agg(M.best_weekday().alias("_best"),
                                        M.weekday_peak(0).alias("sunday_peak"),
                                        M.weekday_peak(6).alias("saturday_peak"))
    return j.select("city", "branch",
                    F.col("_best")["day"].alias("best_day_of_week"),
                    M.rounded(F.col("_best")["rev"]).alias("best_day_revenue"),
                    "sunday_peak", "saturday_peak")


def recent_product_revenue(view: DataFrame) -> DataFrame:
    anchor = M.latest_date(view)
    recent = F.col("date").between(F.date_sub(anchor, 6), anchor)
    g = known_products(view).groupBy("product_line").agg(
        F.count(F.when(recent, F.lit(1))).cast("bigint").alias("recent_transactions"),
        F.coalesce(F.sum(F.when(recent, money(F.col("total")))),
                   F.lit(0).cast("decimal(28,4)")).alias("_rev"))
    return g.select("product_line", anchor.alias("anchor_date"), "recent_transactions",
                    M.unrounded(F.col("_rev")).alias("recent_7day_revenue"))


def store_week_over_week(view: DataFrame) -> DataFrame:
    anchor = M.latest_date(view)
    zero = F.lit(0).cast("decimal(28,4)")
    recent = F.col("date").between(F.date_sub(anchor, 6), anchor)
    prior = F.col("date").between(F.date_sub(anchor, 13), F.date_sub(anchor, 7))
    g = view.groupBy("city", "branch").agg(
        F.coalesce(F.sum(F.when(recent, money(F.col("total")))), zero).alias("_recent"),
        F.coalesce(F.sum(F.when(prior, money(F.col("total")))), zero).alias("_prior"))
    return g.select(
        "city", "branch",
        M.rounded(F.col("_recent")).alias("recent_revenue"),
        M.rounded(F.col("_prior")).alias("prior_revenue"),
        (ratio(F.col("_recent"), F.col("_prior")) - 1).alias("change_ratio"))


def weekend_weekday_monthly(view: DataFrame) -> DataFrame:
    total = money(F.col("total"))
    weekend = is_weekend(F.col("date"))
    g = (view.where(F.col("date").isNotNull())
         .groupBy("city", "branch", month_start(F.col("date")).alias("month"))
         .agg(F.count(F.when(weekend, F.lit(1))).cast("bigint").alias("weekend_count"),
              exact_quotient(F.sum(F.when(weekend, total)), F.count(F.when(weekend, total)))
              .alias("_we"),
              F.count(F.when(~weekend, F.lit(1))).cast("bigint").alias("weekday_count"),
              exact_quotient(F.sum(F.when(~weekend, total)), F.count(F.when(~weekend, total)))
              .alias("_wd")))
    return g.select("city", "branch", "month", "weekend_count",
                    M.rounded(F.col("_we")).alias("weekend_avg_transaction"),
                    "weekday_count",
                    M.rounded(F.col("_wd")).alias("weekday_avg_transaction"))


def hourly_profile(view: DataFrame) -> DataFrame:
    g = (view.where(F.col("time").isNotNull())
         .groupBy(hour_of(F.col("time")).alias("hour"))
         .agg(_count().alias("transaction_count"),
              exact_mean(F.col("total")).alias("_avg"),
              exact_sum(F.col("total")).alias("_rev")))
    return g.select("hour", "transaction_count",
                    M.rounded(F.col("_avg")).alias("avg_transaction_value"),
                    M.rounded(F.col("_rev")).alias("total_revenue"))


def monthly_product_store_counts(view: DataFrame) -> DataFrame:
    return (known_products(view).where(F.col("date").isNotNull())
            .groupBy("product_line", "city", "branch",
                     F.year("date").alias("year"), F.month("date").alias("month"))
            .agg(_count().alias("transaction_count")))


def unknown_products(view: DataFrame) -> DataFrame:
    g = (view.where(F.col("product_line").isNull())
         .groupBy("city", "branch")
         .agg(_count().alias("transaction_count"), exact_sum(F.col("total")).alias("_rev")))
    return g.select("city", "branch", "transaction_count",
                    M.rounded(F.col("_rev")).alias("total_revenue"))


def low_support_groups(view: DataFrame, min_count: int = 3) -> DataFrame:
    """Product-and-store groups the city report drops for too few sales."""
    g = known_products(view).groupBy("product_line", "city", "branch").agg(
        _count().alias("transaction_count"), exact_sum(F.col("total")).alias("_rev"))
    return (g.where(F.col("transaction_count") < min_count)
             .select("product_line", "city", "branch", "transaction_count",
                     M.rounded(F.col("_rev")).alias("total_revenue")))


# Jobs over the till export in a folder -----------------------------------

def city_revenue_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per-city stores, sales, revenue, means, date range and daily revenue."""
    return city_summary(raw_sales_view(spark, folder))


def payment_mix_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Sales, revenue and revenue share per payment method in each city."""
    return payment_mix(raw_sales_view(spark, folder))


def customer_segment_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Sales and means by customer type and gender per product line."""
    return customer_segments(raw_sales_view(spark, folder))


def product_line_share_of_city(spark: SparkSession, folder: str) -> DataFrame:
    """Product lines' shares of their city's revenue, ranked in the city."""
    return product_line_share(raw_sales_view(spark, folder))


def store_rank_within_city(spark: SparkSession, folder: str) -> DataFrame:
    """Stores ranked by revenue within their city, with shares."""
    return store_city_rank(raw_sales_view(spark, folder))


def top_stores_by_revenue(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The ``n`` highest-revenue stores in report order."""
    return top_stores(raw_sales_view(spark, folder), n)


def top_product_stores_per_city(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """The top ``k`` product-and-store groups of each city."""
    return top_product_stores(raw_sales_view(spark, folder), k)


def running_revenue_by_city_date(spark: SparkSession, folder: str) -> DataFrame:
    """Daily city revenue with its running total."""
    return running_city_revenue(raw_sales_view(spark, folder))


def quantity_and_income_by_product_line(spark: SparkSession, folder: str) -> DataFrame:
    """Units, tax, gross income and revenue per product line and store."""
    return quantity_and_income(raw_sales_view(spark, folder))


def store_rating_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Reported and given-only mean ratings per store."""
    return store_ratings(sales_rows(spark, folder))


def monthly_revenue_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, sales and mean ticket per store and month."""
    return monthly_store_revenue(raw_sales_view(spark, folder))


def daily_revenue_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """Sales and revenue per store and sale date."""
    return daily_store_revenue(raw_sales_view(spark, folder))


def daypart_averages_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """Morning, afternoon and evening counts and means per store."""
    return store_dayparts(raw_sales_view(spark, folder))


def weekday_revenue_by_product_line(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and sales per product line and weekday."""
    return weekday_product_revenue(raw_sales_view(spark, folder))


def best_weekday_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """Each store's best weekday by revenue, with weekend peaks."""
    return store_best_weekday(raw_sales_view(spark, folder))


def recent_7day_revenue_by_product_line(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue of the latest 7 days of data per product line."""
    return recent_product_revenue(raw_sales_view(spark, folder))


def store_recent_vs_prior_week(spark: SparkSession, folder: str) -> DataFrame:
    """Latest 7 days against the 7 before, per store."""
    return store_week_over_week(raw_sales_view(spark, folder))


def weekend_weekday_by_store_month(spark: SparkSession, folder: str) -> DataFrame:
    """Weekend and weekday counts and means per store and month."""
    return weekend_weekday_monthly(raw_sales_view(spark, folder))


def hourly_transaction_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Sales and mean ticket per hour of day across the chain."""
    return hourly_profile(raw_sales_view(spark, folder))


def monthly_counts_by_product_city(spark: SparkSession, folder: str) -> DataFrame:
    """Sales counts per product line, store, year and month."""
    return monthly_product_store_counts(raw_sales_view(spark, folder))


def unknown_product_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Per store: sales without a product line and their revenue."""
    return unknown_products(raw_sales_view(spark, folder))


def low_support_product_stores(spark: SparkSession, folder: str, min_count: int = 3) -> DataFrame:
    """Groups below the city report's minimum support."""
    return low_support_groups(raw_sales_view(spark, folder), min_count)


# Check SQL (DuckDB) --------------------------------------------------

_E = STAR_SQL_PREFIX + """, e AS (
  SELECT f.*, s.city, s.branch, p.product_line FROM fact f
  JOIN dim_store s ON f.store_id = s.store_id
  LEFT JOIN dim_product p ON f.product_id = p.product_id)
"""
_T = "CAST(total AS DECIMAL(18,4))"
_SHARE = "CAST(CAST({a} AS DECIMAL(38,4)) / NULLIF(CAST({b} AS DECIMAL(38,4)), 0) AS DOUBLE)"

CITY_REVENUE_SUMMARY_SQL = _E + f"""
SELECT city, count(DISTINCT store_id) AS store_count, count(*) AS transaction_count,
  {sum_up('total')} AS total_revenue, {mean_up('total')} AS avg_transaction_value,
  {mean_up('rating')} AS avg_rating, min(date) AS first_sale_date, max(date) AS last_sale_date,
  count(DISTINCT date) AS active_days,
  {half_up(units('total'), 'count(DISTINCT date)')} AS avg_daily_revenue
FROM e GROUP BY city"""

PAYMENT_MIX_BY_CITY_SQL = _E + f"""
, g AS (SELECT city, payment, count(*) AS transaction_count, {units('total')} AS rev
        FROM e GROUP BY city, payment)
SELECT city, payment, transaction_count, {half_up('rev')} AS total_revenue,
  {_SHARE.format(a='rev', b='sum(rev) OVER (PARTITION BY city)')} AS revenue_share
FROM g"""

CUSTOMER_SEGMENT_SUMMARY_SQL = _E + f"""
SELECT product_line, customer_type, gender, count(*) AS transaction_count,
  {sum_up('total')} AS total_revenue, {mean_up('total')} AS avg_transaction_value,
  {mean_up('rating')} AS avg_rating
FROM e WHERE product_line IS NOT NULL GROUP BY ALL"""

PRODUCT_LINE_SHARE_OF_CITY_SQL = _E + f"""
, g AS (SELECT city, product_line, {units('total')} AS rev FROM e GROUP BY ALL),
c AS (SELECT city, product_line, rev, sum(rev) OVER (PARTITION BY city) AS city_rev FROM g)
SELECT city, product_line, {half_up('rev')} AS line_revenue,
  {_SHARE.format(a='rev', b='city_rev')} AS share,
  CAST(rank() OVER (PARTITION BY city ORDER BY rev DESC) AS BIGINT) AS share_rank
FROM c WHERE product_line IS NOT NULL"""

STORE_RANK_WITHIN_CITY_SQL = _E + f"""
, g AS (SELECT city, branch, {units('total')} AS rev FROM e GROUP BY ALL)
SELECT city, branch, {half_up('rev')} AS total_revenue,
  CAST(rank() OVER (PARTITION BY city ORDER BY rev DESC) AS BIGINT) AS city_rank,
  CAST(dense_rank() OVER (PARTITION BY city ORDER BY rev DESC) AS BIGINT) AS city_dense_rank,
  {_SHARE.format(a='rev', b='sum(rev) OVER (PARTITION BY city)')} AS city_share
FROM g"""

RUNNING_REVENUE_BY_CITY_DATE_SQL = _E + f"""
, g AS (SELECT city, date, {units('total')} AS rev FROM e WHERE date IS NOT NULL GROUP BY ALL)
SELECT city, date, {half_up('rev')} AS daily_revenue,
  {half_up('CAST(sum(rev) OVER (PARTITION BY city ORDER BY date) AS HUGEINT)')} AS running_revenue
FROM g"""

QUANTITY_AND_INCOME_BY_PRODUCT_LINE_SQL = _E + f"""
SELECT product_line, city, branch, count(*) AS transaction_count,
  CAST(sum(quantity) AS BIGINT) AS units, {sum_up('tax_5')} AS tax_total,
  {sum_up('gross_income')} AS gross_income_total, {sum_up('total')} AS total_revenue
FROM e WHERE product_line IS NOT NULL GROUP BY ALL"""

STORE_RATING_SUMMARY_SQL = STAR_SQL_PREFIX + f"""
SELECT city, branch,
  {half_up(units('COALESCE(rating, 0)'), 'count(*)')} AS avg_rating_reported,
  {mean_up('rating')} AS avg_rating_given,
  count(*) - count(rating) AS missing_ratings
FROM clean GROUP BY city, branch"""

MONTHLY_REVENUE_BY_STORE_SQL = _E + f"""
SELECT city, branch, CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS transaction_count,
  {sum_up('total')} AS total_revenue, {mean_up('total')} AS avg_transaction_value
FROM e WHERE date IS NOT NULL GROUP BY ALL"""

DAILY_REVENUE_BY_STORE_SQL = _E + f"""
SELECT city, branch, date, count(*) AS transaction_count, {sum_up('total')} AS total_revenue
FROM e WHERE date IS NOT NULL GROUP BY ALL"""

def _in(lo, hi):
    return f"CAST(substr(time, 1, 2) AS INT) BETWEEN {lo} AND {hi}"

DAYPART_AVERAGES_BY_STORE_SQL = _E + f"""
SELECT city, branch,
  count(*) FILTER (WHERE {_in(9, 12)}) AS morning_count,
  {mean_up(f"CASE WHEN {_in(9, 12)} THEN total END")} AS morning_avg_transaction,
  count(*) FILTER (WHERE {_in(13, 17)}) AS afternoon_count,
  {mean_up(f"CASE WHEN {_in(13, 17)} THEN total END")} AS afternoon_avg_transaction,
  count(*) FILTER (WHERE {_in(18, 21)}) AS evening_count,
  {mean_up(f"CASE WHEN {_in(18, 21)} THEN total END")} AS evening_avg_transaction,
  count(*) FILTER (WHERE time IS NULL OR NOT ({_in(9, 12)} OR {_in(13, 17)} OR {_in(18, 21)}))
    AS out_of_band_count
FROM e GROUP BY city, branch"""

WEEKDAY_REVENUE_BY_PRODUCT_LINE_SQL = _E + f"""
SELECT product_line, CAST(dayofweek(date) AS VARCHAR) AS day_of_week, count(*) AS transaction_count,
  {sum_up('total')} AS total_revenue
FROM e WHERE product_line IS NOT NULL AND date IS NOT NULL GROUP BY ALL"""

BEST_WEEKDAY_BY_STORE_SQL = _E + f"""
, wd AS (SELECT city, branch, dayofweek(date) AS dow, {units('total')} AS r
         FROM e WHERE date IS NOT NULL GROUP BY ALL),
best AS (SELECT city, branch, arg_max(dow, (r, -dow)) AS dow, max(r) AS r FROM wd GROUP BY ALL),
peaks AS (SELECT city, branch,
    max(CASE WHEN dayofweek(date) = 0 THEN total ELSE 0 END) AS sunday_peak,
    max(CASE WHEN dayofweek(date) = 6 THEN total ELSE 0 END) AS saturday_peak
  FROM e GROUP BY ALL)
SELECT p.city, p.branch, CAST(b.dow AS VARCHAR) AS best_day_of_week, {half_up('b.r')} AS best_day_revenue,
  p.sunday_peak, p.saturday_peak
FROM peaks p LEFT JOIN best b ON p.city = b.city AND p.branch = b.branch"""

RECENT_7DAY_REVENUE_BY_PRODUCT_LINE_SQL = _E + f"""
, a AS (SELECT max(date) AS anchor FROM fact)
SELECT product_line, a.anchor AS anchor_date,
  count(*) FILTER (WHERE date BETWEEN a.anchor - 6 AND a.anchor) AS recent_transactions,
  COALESCE({unrounded(units("CASE WHEN date BETWEEN a.anchor - 6 AND a.anchor THEN total END"))}, 0)
    AS recent_7day_revenue
FROM e, a WHERE product_line IS NOT NULL GROUP BY product_line, a.anchor"""

STORE_RECENT_VS_PRIOR_WEEK_SQL = _E + f"""
, a AS (SELECT max(date) AS anchor FROM fact),
g AS (SELECT city, branch,
    COALESCE({units("CASE WHEN date BETWEEN a.anchor - 6 AND a.anchor THEN total END")}, 0) AS rec,
    COALESCE({units("CASE WHEN date BETWEEN a.anchor - 13 AND a.anchor - 7 THEN total END")}, 0) AS pri
  FROM e, a GROUP BY city, branch)
SELECT city, branch, {half_up('rec')} AS recent_revenue, {half_up('pri')} AS prior_revenue,
  CAST(CAST(rec AS DECIMAL(38,4)) / NULLIF(CAST(pri AS DECIMAL(38,4)), 0) - 1 AS DOUBLE) AS change_ratio
FROM g"""

WEEKEND_WEEKDAY_BY_STORE_MONTH_SQL = _E + f"""
SELECT city, branch, CAST(date_trunc('month', date) AS DATE) AS month,
  count(*) FILTER (WHERE dayofweek(date) IN (0, 6)) AS weekend_count,
  {mean_up("CASE WHEN dayofweek(date) IN (0, 6) THEN total END")} AS weekend_avg_transaction,
  count(*) FILTER (WHERE dayofweek(date) NOT IN (0, 6)) AS weekday_count,
  {mean_up("CASE WHEN dayofweek(date) NOT IN (0, 6) THEN total END")} AS weekday_avg_transaction
FROM e WHERE date IS NOT NULL GROUP BY ALL"""

HOURLY_TRANSACTION_PROFILE_SQL = STAR_SQL_PREFIX + f"""
SELECT CAST(substr(time, 1, 2) AS INT) AS hour, count(*) AS transaction_count,
  {mean_up('total')} AS avg_transaction_value, {sum_up('total')} AS total_revenue
FROM fact WHERE time IS NOT NULL GROUP BY ALL"""

MONTHLY_COUNTS_BY_PRODUCT_CITY_SQL = _E + """
SELECT product_line, city, branch, CAST(year(date) AS INT) AS year, CAST(month(date) AS INT) AS month,
  count(*) AS transaction_count
FROM e WHERE product_line IS NOT NULL AND date IS NOT NULL GROUP BY ALL"""

UNKNOWN_PRODUCT_SALES_SQL = _E + f"""
SELECT city, branch, count(*) AS transaction_count, {sum_up('total')} AS total_revenue
FROM e WHERE product_id = 0 GROUP BY ALL"""

LOW_SUPPORT_PRODUCT_STORES_SQL = _E + f"""
SELECT product_line, city, branch, count(*) AS transaction_count, {sum_up('total')} AS total_revenue
FROM e WHERE product_line IS NOT NULL GROUP BY ALL HAVING count(*) < 3"""

TOP_STORES_BY_REVENUE_SQL = ("SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC, city, branch)"
                             " AS BIGINT) AS position, city, branch, transaction_count, total_revenue,"
                             " revenue_rank FROM (" + R.SALES_BY_STORE_SQL + ") ORDER BY position LIMIT 10")

TOP_PRODUCT_STORES_PER_CITY_SQL = ("SELECT city, city_rank, product_line, branch, total_revenue FROM ("
                                   + R.PRODUCT_PERFORMANCE_BY_CITY_SQL + ") WHERE city_rank <= 3")


def price_drift(sales: DataFrame) -> DataFrame:
    """Monthly mean price, cost and margin per product line (half-even rounding).

    Set beside the product dimension's all-time means, it shows how much
    drift those means hide.
    """
    from tillstar.functions.money import round_half_even
    g = (sales.where(F.col("product_line").isNotNull() & F.col("date").isNotNull())
         .groupBy("product_line", month_start(F.col("date")).alias("month"))
         .agg(_count().alias("transaction_count"),
              *[exact_mean(F.col(c)).alias(f"_{c}")
                for c in ("unit_price", "cogs", "gross_margin_percentage")]))
    return g.select("product_line", "month", "transaction_count",
                    *[round_half_even(F.col(f"_{c}")).alias(c)
                      for c in ("unit_price", "cogs", "gross_margin_percentage")])


def product_price_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly mean unit price, cost and margin per product line."""
    return price_drift(sales_rows(spark, folder))


def _drift_sql() -> str:
    from tillstar.plans.sql_text import CLEAN_SQL, half_even
    cols = ", ".join(f"{half_even(units(c), f'count({c})')} AS {c}"
                     for c in ("unit_price", "cogs", "gross_margin_percentage"))
    return (f"WITH clean AS ({CLEAN_SQL}) SELECT product_line, "
            f"CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS transaction_count, "
            f"{cols} FROM clean WHERE product_line IS NOT NULL AND date IS NOT NULL GROUP BY ALL")


PRODUCT_PRICE_DRIFT_SQL = _drift_sql()
