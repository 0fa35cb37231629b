import random

from tillstar.operators.baskets import card_customers, pairs_bought_together, parse_items, receipts
from tillstar.plans.baskets import cohort_retention

COLUMNS = ["receipt_id", "card_id", "branch", "city", "item_code", "quantity", "amount", "date", "time"]
SCHEMA = ", ".join(f"{c} string" for c in COLUMNS) + ", source_file string, source_line long"


def _receipts(spark, *lines):
    """Receipts of (receipt_id, card_id, item_code, amount, date) lines."""
    rows = [(r, card, "A", "Oslo", item, "1", amount, date, None, "f", i)
            for i, (r, card, item, amount, date) in enumerate(lines)]
    return receipts(parse_items(spark.createDataFrame(rows + rows[:1], SCHEMA)))  # the first line lands twice


def test_receipts_count_lines_once_and_fill_gaps_from_later_lines(spark):
    found = _receipts(spark, ("R", "NA", "i", "1.10", "bad"), ("R", "C", "i", "2.20", "2024-05-01"),
                      ("R", "D", None, "x", "2024-05-02"), (None, "C", "i", "9", "2024-05-01")).collect()
    assert len(found) == 1
    r = found[0]
    assert (r.card_id, str(r.date), r.line_count, r.item_count, r.units, r.total) == ("C", "2024-05-01", 3, 1, 3, 3.3)


def test_a_customer_keeps_its_name_over_a_hundred_cards(spark):
    cards = [f"c{i:03}" for i in range(100)]
    random.Random(1).shuffle(cards)
    links = [*zip(cards, cards[1:]), ("x", "y"), ("y", "z"), ("z", "x"), ("solo", None), ("self", "self"), ("x", "y")]
    replaced = spark.createDataFrame(links, "card_id string, old_card_id string")
    seen = spark.createDataFrame([("seen",), ("c007",), (None,)], "card_id string")
    found = {r.card_id: (r.customer_id, r.card_count) for r in card_customers(seen, replaced).collect()}
    assert found == {**{c: ("c000", 100) for c in cards}, **{c: ("x", 3) for c in "xyz"},
                     **{c: (c, 1) for c in ("solo", "self", "seen")}}
    assert card_customers(seen, replaced.where("false")).count() == 2


def test_pairs_count_receipts_not_lines(spark):
    lines = [(f"R{i}", None, item, "1", None) for i in range(3) for item in ("b", "a", "b", f"once{i}")]
    found = pairs_bought_together(_receipts(spark, *lines, ("R9", None, None, "1", None))).collect()
    assert [tuple(r) for r in found] == [("a", "b", 3, 3, 3, 1.0, 1.0, 4 / 3)]


def test_cohorts_have_no_gaps_and_follow_replaced_cards(spark):
    baskets = _receipts(spark, ("1", "old", "i", "5", "2024-01-31"), ("2", "new", "i", "7", "2024-03-01"),
                        ("3", "other", "i", "1", "2024-03-09"))
    customers = card_customers(baskets, spark.createDataFrame([("new", "old")], "card_id string, old_card_id string"))
    found = cohort_retention(baskets, customers).orderBy("cohort_month", "months_since").collect()
    assert [(r.cohort_month.month, *r[1:]) for r in found] == [
        (1, 0, 1, 1, 1.0, 5.0), (1, 1, 1, 0, 0.0, 0.0), (1, 2, 1, 1, 1.0, 7.0), (3, 0, 1, 1, 1.0, 1.0)]
