import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F
from rows import EDGE_SALES, raw_frame

from tillstar.operators.clean import parse_sales
from tillstar.operators.star import Star, build_star
from tillstar.sources import warehouse as W


def _root():
    return tempfile.mkdtemp(prefix="tillstar-wh-")


def _star(spark, records=EDGE_SALES):
    return build_star(parse_sales(raw_frame(spark, records)))


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_load_twice_equals_once(spark):
    root = _root()
    star = _star(spark)
    W.load_warehouse(star, root)
    first = [_rows(t) for t in W.read_warehouse(spark, root).__dict__.values()]
    W.load_warehouse(_star(spark), root)
    second = [_rows(t) for t in W.read_warehouse(spark, root).__dict__.values()]
    assert first == second
    counts = {r["table_name"]: (r["row_count"], r["column_count"])
              for r in W.table_counts(spark, root).collect()}
    assert counts == {"dim_product": (2, 5), "dim_store": (3, 3), "fact_sales": (8, 15)}


def test_refused_load_keeps_previous_warehouse(spark):
    root = _root()
    W.load_warehouse(_star(spark), root)
    before = _rows(W.read_warehouse(spark, root).fact)
    # A product line whose prices are all missing gives a NULL dimension mean.
    bad = _star(spark, EDGE_SALES + [dict(product_line="Garden", unit_price="NA")])
    with pytest.raises(W.LoadRefused):
        W.load_warehouse(bad, root)
    assert _rows(W.read_warehouse(spark, root).fact) == before


def test_published_versions_stay_readable(spark):
    root = _root()
    W.load_warehouse(_star(spark, EDGE_SALES[:3]), root, source="first")
    W.load_warehouse(_star(spark), root, source="second")
    assert [(v.number, v.source) for v in W.published_versions(spark, root)] == [(1, "first"), (2, "second")]
    assert W.read_warehouse(spark, root, 1).fact.count() == 3
    assert W.read_warehouse(spark, root).fact.count() == 8


def test_an_unpublished_version_is_not_read(spark):
    root = _root()
    with pytest.raises(FileNotFoundError):
        W.read_warehouse(spark, root)
    W.load_warehouse(_star(spark), root)
    W.write_tables(_star(spark, EDGE_SALES[:2]), f"{root}/versions/stopped")
    assert W.read_warehouse(spark, root).fact.count() == 8


def test_duplicate_keys_refuse_the_load(spark):
    root = _root()
    star = _star(spark)
    doubled = Star(star.dim_product.unionByName(star.dim_product), star.dim_store, star.fact)
    with pytest.raises(W.LoadRefused):
        W.load_warehouse(doubled, root)


def test_month_partitions_round_trip(spark):
    path = _root() + "/fact"
    fact = _star(spark, EDGE_SALES + [dict(date="unknown")]).fact
    W.write_fact_by_month(fact, path)
    counts = {r["month"]: r["row_count"] for r in W.month_partition_counts(spark, path).collect()}
    assert sum(counts.values()) == 9 and counts[None] == 1
    back = spark.read.parquet(path).drop("month").select(*fact.columns)
    assert _rows(back) == _rows(fact)
    W.write_fact_by_month(fact.where(F.col("sales_id") <= 2), path)
    assert spark.read.parquet(path).count() == 2


def test_load_reconciliation_passes_on_the_given_tables(spark, data_root):
    from tillstar.plans.audits import load_reconciliation
    rows = load_reconciliation(spark, f"{data_root}/odd").collect()
    assert {r["check_name"] for r in rows} == {
        "fact_rows_equal_input_lines", "product_keys_dense", "store_keys_dense",
        "sales_keys_dense", "store_revenue_equals_fact_revenue",
        "product_report_rows_equal_products"}
    assert all(r["passed"] for r in rows), [tuple(r) for r in rows if not r["passed"]]
