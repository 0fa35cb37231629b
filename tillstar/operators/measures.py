"""Sales measures as a two-level aggregation.

Fact rows are first reduced to one row per group and sale date (``daily``);
every report measure is then a plain aggregate over those daily rows. Exact
distinct-day counts, weekday sums, month counts and recent-window revenue all
depend only on the date, so one pass over the fact serves them all and no
distinct aggregation or row expansion is needed. The first level is combined
map-side and shuffled on (group, date), which spreads even a very hot group
over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.calendar import in_hours, is_weekend, weekday_of
from tillstar.functions.money import as_double, exact_quotient, money, round_half_up

# Time-of-day bands, hours inclusive.
DAYPARTS = {"morning": (9, 12), "afternoon": (13, 17), "evening": (18, 21)}


def daily(fact: DataFrame, keys: list[str]) -> DataFrame:
    """Per (keys, date) partial sums of the fact, or of finer such sums."""
    if DAILY_SUMS <= set(fact.columns):
        return merged_daily(fact, keys)
    total = money(F.col("total"))
    parts = [
        F.count(F.lit(1)).alias("n"),
        F.sum(total).alias("rev"),
        F.count(total).alias("rev_n"),
        F.sum(money(F.col("rating"))).alias("rating_sum"),
        F.count(F.col("rating")).alias("rating_n"),
        F.max(F.col("total")).alias("max_total"),
    ]
    for band, (lo, hi) in DAYPARTS.items():
        inside = in_hours(F.col("time"), lo, hi)
        parts += [F.sum(F.when(inside, total)).alias(f"{band}_sum"),
                  F.count(F.when(inside, total)).alias(f"{band}_n"),
                  F.count(F.when(inside, F.lit(1))).alias(f"{band}_rows")]
    return fact.groupBy(*keys, "date").agg(*parts)


#: The partial sums that :func:`daily` gives, besides the largest total.
DAILY_SUMS = {"n", "rev", "rev_n", "rating_sum", "rating_n",
              *[f"{band}_{part}" for band in DAYPARTS for part in ("sum", "n", "rows")]}


def merged_daily(parts: DataFrame, keys: list[str]) -> DataFrame:
    """Partial sums per (keys, date) added up from finer ones."""
    return parts.groupBy(*keys, "date").agg(
        *[F.sum(c).alias(c) for c in parts.columns if c in DAILY_SUMS], F.max("max_total").alias("max_total"))


def _ratio(num: Column, den: Column) -> Column:
    return exact_quotient(num, den)


def transaction_count() -> Column:
    return F.sum("n").cast("bigint")


def revenue() -> Column:
    """Exact (decimal) revenue."""
    return F.sum("rev")


def mean_ticket() -> Column:
    return _ratio(F.sum("rev"), F.sum("rev_n"))


def mean_rating() -> Column:
    return _ratio(F.sum("rating_sum"), F.sum("rating_n"))


def active_days() -> Column:
    return F.count("date").cast("bigint")


def band_mean(band: str) -> Column:
    return _ratio(F.sum(f"{band}_sum"), F.sum(f"{band}_n"))


def band_rows(band: str) -> Column:
    return F.coalesce(F.sum(f"{band}_rows"), F.lit(0)).cast("bigint")


def weekend_mean(weekend: bool) -> Column:
    dated = F.col("date").isNotNull()
    cond = dated & (is_weekend(F.col("date")) if weekend else ~is_weekend(F.col("date")))
    return _ratio(F.sum(F.when(cond, F.col("rev"))), F.sum(F.when(cond, F.col("rev_n"))))


def recent_revenue(cutoff: Column) -> Column:
    """Unrounded revenue of days on or after ``cutoff``; 0 when none."""
    return F.coalesce(F.sum(F.when(F.col("date") >= cutoff, F.col("rev"))),
                      F.lit(0).cast("decimal(28,4)"))


def month_count(month: int) -> Column:
    return F.coalesce(F.sum(F.when(F.month("date") == month, F.col("n"))),
                      F.lit(0)).cast("bigint")


def weekday_peak(weekday: int) -> Column:
    """Largest single total on ``weekday``; other days count 0."""
    return F.max(F.when(weekday_of(F.col("date")) == weekday, F.col("max_total"))
                 .otherwise(F.lit(0.0)))


def best_weekday() -> Column:
    """(weekday text, exact revenue) of the weekday with the highest summed total.

    The lowest weekday number wins a tie; NULL when no row is dated.
    """
    sums = [F.struct(F.sum(F.when(weekday_of(F.col("date")) == d, F.col("rev"))).alias("r"),
                     F.lit(-d).alias("neg")) for d in range(7)]
    best = F.array_max(F.filter(F.array(*sums), lambda s: s["r"].isNotNull()))
    return F.struct((-best["neg"]).cast("string").alias("day"), best["r"].alias("rev"))


def latest_date(fact: DataFrame) -> Column:
    """The latest sale date of the whole fact, as a literal.

    One small aggregation (a single column, combined map-side) is run when the
    report is defined; only one date reaches the driver.
    """
    return F.lit(fact.agg(F.max("date")).first()[0]).cast("date")


def rounded(c: Column) -> Column:
    return round_half_up(c)


def unrounded(c: Column) -> Column:
    return as_double(c)
