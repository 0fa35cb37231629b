from rows import EDGE_SALES, raw_frame

from tillstar.operators.clean import parse_sales
from tillstar.operators.star import build_star, dimension_groups


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_dimensions_need_no_sort_of_all_sales(spark):
    groups = dimension_groups(parse_sales(raw_frame(spark, EDGE_SALES)))
    assert "HashAggregate" in plan(groups) and "SortAggregate" not in plan(groups)


def test_names_are_not_shuffled_with_the_fact(spark):
    fact = build_star(parse_sales(raw_frame(spark, EDGE_SALES))).fact
    shuffled = [c.split("#")[0].strip() for part in plan(fact).split("Window [")[1].split("Exchange ")[1:2]
                for c in part.split("Project [")[1].split("]")[0].replace(" AS ", ",").split(",")]
    assert "source_line" in shuffled and not {"source_file", "city", "branch", "product_line"} & {*shuffled}
    assert [r.sales_id for r in fact.orderBy("sales_id").collect()] == list(range(1, len(EDGE_SALES) + 1))
