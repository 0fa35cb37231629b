import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F
from rows import raw_frame

from tillstar.operators.clean import parse_sales
from tillstar.operators.star import build_star
from tillstar.plans.incremental import (
    IncrementalWarehouse,
    landing_day,
    with_landing_day,
)
from tillstar.sources.change_log import ChangeLog
from tillstar.sources.warehouse import LoadRefused


def _day(spark, day, records):
    landed = dt.datetime.combine(day, dt.time(3), tzinfo=dt.timezone.utc)
    return raw_frame(spark, records, source_file=f"pos/landed={day}/t.csv").withColumn(
        "landed_at", F.lit(landed))


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_each_day_equals_a_full_refresh(spark):
    d1, d2, d3 = dt.date(2024, 4, 1), dt.date(2024, 4, 2), dt.date(2024, 4, 3)
    raw = (_day(spark, d1, [dict(product_line="Toys", branch="B"),
                            dict(product_line="Toys", branch="B"),
                            dict(product_line="Toys", branch="A", unit_price="7")])
           # Day 2 brings a product line that sorts first, shifting existing keys.
           .unionByName(_day(spark, d2, [dict(product_line="Bakery", branch="C"),
                                         dict(product_line=None, branch="A")]))
           .unionByName(_day(spark, d3, [dict(product_line="Toys", branch="D",
                                              date="3/1/2024")])))
    sales = parse_sales(raw)
    root = tempfile.mkdtemp(prefix="tillstar-inc-")
    wh = IncrementalWarehouse(spark, f"{root}/warehouse")
    days = wh.land(with_landing_day(sales))
    assert days == [d1, d2, d3]
    for day in days + [d2]:
        wh.commit(day)
        landed = sales.where(landing_day(F.col("source_file"), F.col("landed_at"))
                             <= max(wh.landed))
        full = build_star(landed)
        got = wh.star()
        assert _same(full.dim_product, got.dim_product)
        assert _same(full.dim_store, got.dim_store)
        assert _same(full.fact, got.fact)
    assert wh.star().fact.count() == 6


def test_days_may_arrive_out_of_order(spark):
    days = [dt.date(2024, 4, d) for d in (1, 3, 2, 4)]
    raw = None
    for n, day in enumerate(days, 1):
        part = _day(spark, day, [dict(product_line="Toys", branch="ABCD"[n - 1])] * n)
        raw = part if raw is None else raw.unionByName(part)
    sales = parse_sales(raw)
    root = tempfile.mkdtemp(prefix="tillstar-inc-")
    for n in range(1, 5):
        # A day committed before is given again and must change nothing.
        for day in {days[0], days[n - 1]}:
            wh = IncrementalWarehouse(spark, root)
            wh.land(with_landing_day(sales).where(F.col("landing_date") == day))
            wh.commit(day)
        landed = sales.where(landing_day(F.col("source_file"), F.col("landed_at")).isin(days[:n]))
        full, got = build_star(landed), IncrementalWarehouse(spark, root).star()
        assert _same(full.dim_product, got.dim_product)
        assert _same(full.dim_store, got.dim_store)
        assert _same(full.fact, got.fact)


def test_a_refused_day_changes_nothing(spark):
    good, bad = dt.date(2024, 4, 1), dt.date(2024, 4, 2)
    root = tempfile.mkdtemp(prefix="tillstar-inc-")
    wh = IncrementalWarehouse(spark, root)
    wh.land(with_landing_day(parse_sales(_day(spark, good, [dict(branch="A")]))))
    wh.commit(good)
    wh.land(with_landing_day(parse_sales(_day(spark, bad, [dict(branch=None)]))))
    with pytest.raises(LoadRefused, match="2024-04-02"):
        wh.commit(bad)
    again = IncrementalWarehouse(spark, root)
    assert again.landed == {good} and again.star().fact.count() == 1


def test_a_product_line_without_prices_is_refused_unless_earlier_days_have_some(spark):
    d1, d2, d3 = (dt.date(2024, 4, d) for d in (1, 2, 3))
    wh = IncrementalWarehouse(spark, tempfile.mkdtemp(prefix="tillstar-inc-"))
    sales = parse_sales(_day(spark, d1, [dict()]).unionByName(_day(spark, d2, [dict(unit_price="NA")])).unionByName(
        _day(spark, d3, [dict(product_line="Garden", unit_price="NA")])))
    assert wh.land(with_landing_day(sales)) == [d1, d2, d3]
    with pytest.raises(LoadRefused):
        wh.commit(d3)
    wh.commit(d1)
    wh.commit(d2)
    assert wh.star().fact.count() == 2


def test_folded_days_count_once_also_after_reopening(spark):
    root, schema = tempfile.mkdtemp(prefix="tillstar-log-"), "k string, n long"

    def log():
        return ChangeLog(spark, root, schema, lambda rows: rows.groupBy("k").agg(F.sum("n").alias("n")), fold_every=2)

    days = [dt.date(2024, 5, d) for d in range(1, 6)]
    assert log().land(spark.createDataFrame(
        [(k, 10 ** i, day) for i, day in enumerate(days) for k in "ab"], "k string, n long, landing_date date")) == days
    for i, day in enumerate(days, 1):
        reopened = log()
        reopened.commit(day)
        assert sorted(map(tuple, reopened.state().collect())) == [("a", int("1" * i)), ("b", int("1" * i))]
    assert log().folded == 4
    log().commit(days[0])
    assert log().days == days
