"""Daily revenue forecasts per store, tested on the last weeks that are known."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.functions.money import exact_sum, round_half_up
from tillstar.operators.receipts import current_sales
from tillstar.operators.star import materialize
from tillstar.plans.build import sales_rows

STORE = ["city", "branch", "backtest"]
#: Sums of this type don't depend on the order of rows, so a second run gives the same forecasts.
EXACT = "decimal(24,8)"


def _ratio(total: Column, expected: Column) -> Column:
    """A quotient of two exact sums; 1 where nothing was expected."""
    return F.coalesce(F.try_divide(total.cast("double"), expected.cast("double")), F.lit(1.0))


def _in_season(days: DataFrame, name: str) -> DataFrame:
    """``days`` with the usual revenue scaled by what the whole chain takes on that weekday or month."""
    factors = days.where("known").groupBy("backtest", name).agg(_ratio(
        F.sum(F.col("revenue").cast(EXACT)), F.sum(F.col("usual").cast(EXACT))).alias("factor"))
    return days.join(F.broadcast(factors), ["backtest", name], "left").withColumn(  # at most 24 rows
        "usual", F.col("usual") * F.coalesce("factor", F.lit(1.0))).drop("factor")


def forecast_revenue(sales: DataFrame, horizon: int = 28, half_life: int = 182) -> DataFrame:
    """Revenue of each store and day, ``horizon`` days back and ahead of the latest sale.

    A forecast is the store's mean day, times the chain's factors for the weekday
    and the month, times how the store has done against that: there, a day counts
    half as much as one ``half_life`` days later. Past days are forecast from what was known ``horizon`` days before
    the latest sale, so their error is an honest measure. Stores without a sale by
    then are left out.
    """
    daily = materialize(sales.where("date IS NOT NULL AND branch IS NOT NULL AND city IS NOT NULL").groupBy(
        "city", "branch", "date").agg(F.coalesce(exact_sum(F.col("total")), F.lit(0)).alias("revenue")))
    latest = F.lit(daily.agg(F.max("date")).first()[0]).cast("date")
    start = F.date_sub(latest, horizon)
    stores = daily.groupBy("city", "branch").agg(F.min("date").alias("opened")).where(F.col("opened") <= start)
    days = stores.select("city", "branch", "opened", F.explode(F.array(F.lit(True), F.lit(False))).alias("backtest"))
    days = days.withColumn("as_of", F.when(F.col("backtest"), start).otherwise(latest)).withColumn(
        "date", F.explode(F.sequence("opened", F.date_add("as_of", horizon)))).join(
        daily, ["city", "branch", "date"], "left").select(
        *STORE, "date", F.coalesce("revenue", F.lit(0)).alias("revenue"),
        (F.col("date") <= F.col("as_of")).alias("known"), F.weekday("date").alias("weekday"),
        F.month("date").alias("month"), F.pow(0.5, F.datediff("as_of", "date") / half_life).alias("weight"))
    days = materialize(days.withColumn("usual", F.avg(F.when(F.col("known"), F.col("revenue"))).over(
        Window.partitionBy(*STORE))))
    days = _in_season(_in_season(days, "weekday"), "month")
    level = _ratio(*[F.sum(F.when(F.col("known"), F.col(c) * F.col("weight")).cast(EXACT)).over(
        Window.partitionBy(*STORE)) for c in ("revenue", "usual")])
    return days.withColumn("forecast", level * F.col("usual")).where("NOT known").select(
        "city", "branch", "date", "backtest",
        F.when(F.col("backtest"), round_half_up(F.col("revenue"))).alias("actual_revenue"),
        F.greatest(F.round("forecast", 2), F.lit(0.0)).alias("forecast_revenue"))


def store_revenue_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Four weeks of daily revenue per store, for staffing and orders, beside a backtest."""
    return forecast_revenue(current_sales(sales_rows(spark, folder), ["city", "branch", "date", "total"]))
