"""Receipts from item-level till lines, and the customers behind loyalty cards."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.headers import normalize_headers
from tillstar.functions.money import exact_sum, round_half_up
from tillstar.functions.parsing import missing_to_null, parse_date, parse_decimal, parse_quantity, parse_time
from tillstar.operators.star import materialize

PARSERS = {"quantity": parse_quantity, "amount": parse_decimal, "date": parse_date, "time": parse_time}
TEXTS = ["receipt_id", "card_id", "branch", "city", "item_code"]
SHARED = ["branch", "city", "card_id", "date", "time"]


def parse_items(raw: DataFrame) -> DataFrame:
    """Typed item lines; missing-value tokens and text that can't be parsed become NULL."""
    texts = normalize_headers(raw).select(
        *[missing_to_null(F.col(c)).alias(c) for c in [*TEXTS, *PARSERS]], "source_file", "source_line")
    return texts.withColumns({name: parse(F.col(name)) for name, parse in PARSERS.items()})


def receipts(items: DataFrame) -> DataFrame:
    """One row per receipt, with the set of its ``items`` beside the totals.

    A line that landed twice counts once. What the lines of a receipt share (store,
    card, date and time) is taken from the first line that has it. All steps work
    on rows placed by receipt, so the lines are shuffled once.
    """
    by_receipt = items.where("receipt_id IS NOT NULL").repartition("receipt_id")
    lines = by_receipt.dropDuplicates(["receipt_id", "source_file", "source_line"])

    def first(name: str):
        found = F.min(F.when(F.col(name).isNotNull(), F.struct("source_file", "source_line", name)))
        return found[name].alias(name)

    return lines.groupBy("receipt_id").agg(
        *map(first, SHARED), F.count(F.lit(1)).alias("line_count"), F.collect_set("item_code").alias("items"),
        F.coalesce(F.sum("quantity"), F.lit(0)).alias("units"),
        round_half_up(F.coalesce(exact_sum(F.col("amount")), F.lit(0))).alias("total")).withColumn(
        "item_count", F.size("items").cast("bigint"))


def card_customers(cards: DataFrame, replacements: DataFrame) -> DataFrame:
    """card_id, customer_id and card_count for every card of either table.

    Cards that replaced each other, directly or through others, belong to one
    customer, named by the least of them. Each round gives every name way to its
    least neighbour's least neighbour and draws the links between the new names,
    of which at most about half are left. Only cards with links take part.
    """
    pairs = replacements.select(*[missing_to_null(F.col(c)).alias(c) for c in ("card_id", "old_card_id")])
    links = materialize(pairs.where("card_id != old_card_id").select(F.inline(F.array(
        F.struct(F.col("card_id").alias("a"), F.col("old_card_id").alias("b")),
        F.struct(F.col("old_card_id").alias("a"), F.col("card_id").alias("b"))))).distinct())
    names = links.select(F.col("a").alias("card_id"), F.col("a").alias("customer_id")).distinct()
    while not links.isEmpty():
        least = materialize(links.groupBy("a").agg(F.least("a", F.min("b")).alias("low")))
        lower = materialize(least.join(least.toDF("low", "lowest"), "low").select("a", "lowest"))
        names = materialize(names.join(lower.toDF("customer_id", "lowest"), "customer_id", "left").select(
            "card_id", F.coalesce("lowest", "customer_id").alias("customer_id")))
        links = materialize(links.join(lower.toDF("a", "new_a"), "a").join(lower.toDF("b", "new_b"), "b").where(
            "new_a != new_b").select(F.col("new_a").alias("a"), F.col("new_b").alias("b")).distinct())
    known = cards.select("card_id").unionByName(pairs.select("card_id")).unionByName(
        pairs.select(F.col("old_card_id").alias("card_id"))).where("card_id IS NOT NULL").distinct()
    return known.join(names, "card_id", "left").select(
        "card_id", F.coalesce("customer_id", "card_id").alias("customer_id")).withColumn(
        "card_count", F.count(F.lit(1)).over(Window.partitionBy("customer_id")))


def pairs_bought_together(baskets: DataFrame, min_receipts: int = 3) -> DataFrame:
    """Pairs of items that stand together on ``min_receipts`` receipts or more.

    A pair can't be more frequent than its items, so items on fewer receipts are
    left out before pairs are formed. That keeps receipts with very many items
    small without leaving out any of them.
    """
    bought = materialize(baskets.select("receipt_id", F.explode("items").alias("item")))
    counts = materialize(bought.groupBy("item").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_receipts))
    kept = bought.join(counts, "item").groupBy("receipt_id").agg(F.sort_array(F.collect_list("item")).alias("items"))
    pairs = kept.select("items", F.posexplode("items").alias("at", "item_a")).select(
        "item_a", F.explode(F.slice("items", F.col("at") + 2, F.size("items"))).alias("item_b")).groupBy(
        "item_a", "item_b").agg(F.count(F.lit(1)).alias("receipts_together")).where(
        F.col("receipts_together") >= min_receipts)
    together, n = F.col("receipts_together"), F.lit(baskets.count())
    return pairs.join(counts.toDF("item_a", "receipts_a"), "item_a").join(
        counts.toDF("item_b", "receipts_b"), "item_b").select(
        "item_a", "item_b", "receipts_together", "receipts_a", "receipts_b",
        (together / F.col("receipts_a")).alias("confidence_a_to_b"),
        (together / F.col("receipts_b")).alias("confidence_b_to_a"),
        (together * n / (F.col("receipts_a").cast("double") * F.col("receipts_b"))).alias("lift"))
