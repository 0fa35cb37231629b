import datetime as dt

from rows import raw_frame

from tillstar.operators.clean import parse_sales
from tillstar.plans.forecasts import forecast_revenue


def _sales(spark, last_weeks_total=None):
    """A year of sales that are three times as high on Saturdays, and a store that opened last week."""
    rows = []
    for i in range(365):
        day = dt.date(2023, 1, 1) + dt.timedelta(i)
        total = "300" if day.weekday() == 5 else "100"
        if i >= 365 - 28 and last_weeks_total:
            total = last_weeks_total
        if i != 360:
            rows.append(dict(branch="A", date=f"{day:%m/%d/%Y}", total=total))
        if i >= 358:
            rows.append(dict(branch="B", date=f"{day:%m/%d/%Y}", total="50"))
    return parse_sales(raw_frame(spark, rows))


def test_forecasts_follow_the_week_and_cover_both_sides_of_the_latest_day(spark):
    found = forecast_revenue(_sales(spark)).orderBy("date").collect()
    assert {r.branch for r in found} == {"A"} and len(found) == 56
    assert [r.date for r in found] == [dt.date(2023, 12, 4) + dt.timedelta(i) for i in range(56)]
    assert [r.backtest for r in found] == [True] * 28 + [False] * 28
    assert found[23].actual_revenue == 0 and found[22].actual_revenue == 100 and found[28].actual_revenue is None
    for r in found:
        usual = 300 if r.date.weekday() == 5 else 100
        assert abs(r.forecast_revenue - usual) < 0.1 * usual


def test_a_backtest_does_not_see_the_days_it_is_tested_on(spark):
    def both(total):
        rows = forecast_revenue(_sales(spark, total)).collect()
        return [{r.date: r.forecast_revenue for r in rows if r.backtest == side} for side in (True, False)]

    (past, ahead), (other_past, other_ahead) = both(None), both("9000")
    assert past == other_past and all(other_ahead[day] != ahead[day] for day in ahead)


def test_no_sales_and_refunds(spark):
    sales = _sales(spark)
    assert forecast_revenue(sales.where("false")).count() == 0
    refunds = forecast_revenue(sales.withColumn("total", -sales.total)).collect()
    assert len(refunds) == 56 and {r.forecast_revenue for r in refunds} == {0.0}
