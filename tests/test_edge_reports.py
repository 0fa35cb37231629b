import datetime as dt
from rows import EDGE_SALES, raw_frame

from tillstar.operators.clean import parse_sales
from tillstar.operators.star import build_star
from tillstar.operators.views import star_view
from tillstar.plans import analytics as A

D = dt.date


def _star(spark):
    return build_star(parse_sales(raw_frame(spark, EDGE_SALES)))


def test_keys(spark):
    star = _star(spark)
    assert [tuple(r) for r in star.dim_product.select("product_id", "product_line")
            .orderBy("product_id").collect()] == [(1, "Food"), (2, "Toys")]
    assert [tuple(r) for r in star.dim_store.orderBy("store_id").collect()] == [
        (1, "B", "Northport"), (2, "A", "Northport"), (3, "C", "Southvale")]
    fact = star.fact.orderBy("sales_id").collect()
    assert [r["sales_id"] for r in fact] == list(range(1, 9))
    assert fact[7]["product_id"] == 0
    assert fact[2]["rating"] == 0.0


def test_unknown_product_counts_in_store_report_only(spark):
    star = _star(spark)
    rows = [tuple(r) for r in A.unknown_products(star_view(star)).collect()]
    assert rows == [("Southvale", "C", 1, 5.0)]


def test_recent_windows(spark):
    star = _star(spark)
    rec = {r["product_line"]: tuple(r) for r in A.recent_product_revenue(star_view(star)).collect()}
    assert rec["Food"] == ("Food", D(2024, 3, 31), 2, 70.0)
    assert rec["Toys"] == ("Toys", D(2024, 3, 31), 0, 0.0)
    wow = {(r["city"], r["branch"]): r for r in A.store_week_over_week(star_view(star)).collect()}
    assert wow[("Northport", "B")]["recent_revenue"] == 0.0
    assert wow[("Northport", "B")]["prior_revenue"] == 30.0
    assert wow[("Northport", "B")]["change_ratio"] == -1.0
    assert wow[("Northport", "A")]["prior_revenue"] == 0.0
    assert wow[("Northport", "A")]["change_ratio"] is None


def test_top_n_jobs_at_their_edges(spark):
    view = star_view(_star(spark))
    top = [tuple(r) for r in A.top_stores(view, 10).collect()]
    assert [t[0] for t in top] == [1, 2, 3]
    assert [t[1:3] for t in top] == [("Northport", "A"), ("Northport", "B"), ("Southvale", "C")]
    assert [tuple(r) for r in A.top_stores(view, 1).collect()] == [
        (1, "Northport", "A", 3, 150.0, 1)]
    # Both Northport groups tie for rank 1, so k=1 keeps both.
    tied = [tuple(r) for r in A.top_product_stores(view, 1).collect()]
    assert tied == [("Northport", 1, "Food", "A", 150.0), ("Northport", 1, "Toys", "B", 150.0)]
