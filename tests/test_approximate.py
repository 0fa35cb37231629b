"""Sketch-based jobs checked against exact answers over the same tables."""

from compare import data_dir
from pyspark.sql import functions as F

from tillstar.operators.views import known_products
from tillstar.plans import approximate as P
from tillstar.plans.build import raw_sales_view, sales_rows


def _within(approx, exact, tight=0.05, loose=0.15):
    errors = [abs(a - e) / e for a, e in zip(approx, exact) if e]
    assert all(err <= loose for err in errors)
    assert sum(err <= tight for err in errors) >= 0.95 * len(errors)


def test_active_days_estimate(spark):
    folder = data_dir("sf0.01")
    got = {(r["city"], r["branch"]): r for r in P.approx_active_days_by_store(spark, folder)
           .collect()}
    exact = {(r["city"], r["branch"]): r for r in raw_sales_view(spark, folder)
             .groupBy("city", "branch").agg(F.count("*").alias("n"),
                                            F.count_distinct("date").alias("d")).collect()}
    assert got.keys() == exact.keys()
    assert all(got[k]["transaction_count"] == exact[k]["n"] for k in got)
    _within([got[k]["approx_active_days"] for k in got], [exact[k]["d"] for k in got])


def test_distinct_invoice_estimate(spark):
    folder = data_dir("sf0.01")
    got = {r["city"]: r for r in P.approx_distinct_invoices_by_city(spark, folder).collect()}
    exact = {r["city"]: r for r in sales_rows(spark, folder).groupBy("city").agg(
        F.count("*").alias("n"), F.count_distinct("invoice_id").alias("d")).collect()}
    assert got.keys() == exact.keys()
    assert all(got[k]["line_count"] == exact[k]["n"] for k in got)
    _within([got[k]["approx_invoices"] for k in got], [exact[k]["d"] for k in got])


def test_ticket_quantiles_by_rank(spark):
    folder = data_dir("sf0.01")
    got = {r["product_line"]: r for r in
           P.approx_ticket_quantiles_by_product_line(spark, folder).collect()}
    totals = {}
    for r in known_products(raw_sales_view(spark, folder)).select("product_line", "total") \
            .collect():
        totals.setdefault(r[0], []).append(r[1])
    assert got.keys() == totals.keys()
    for line, values in totals.items():
        values.sort()
        n = len(values)
        assert got[line]["transaction_count"] == n
        for q, col in ((0.5, "median_total"), (0.9, "p90_total")):
            v = got[line][col]
            assert v in values
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            # Some rank held by the value lies within 0.01 n of q n.
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n, (line, col)
