"""Connected components of a large graph, held as stars of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """node and component (its smallest reachable node) for all linked nodes.

    ``links`` has two bigint columns. Each round moves every node's larger
    neighbours, then its smaller ones, under its smallest neighbour. Rounds end
    when no link changes, after a number of them that grows with the logarithm
    of the longest path. Each round's links are checkpointed.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    edges = _stored(links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low")))
    before = _summary(edges)
    while before[0]:
        both = edges.unionByName(edges.select(F.col("low").alias("node"), F.col("node").alias("low")))
        least = both.groupBy("node").agg(F.least(F.min("low"), F.col("node")).alias("least"))
        larger = both.join(least, "node").where("low > node").select(
            F.col("low").alias("node"), F.col("least").alias("low"))
        under = larger.groupBy("node").agg(F.min("low").alias("least"))
        smaller = larger.join(under, "node").select(
            F.explode(F.array(F.col("node"), F.col("low"))).alias("node"), F.col("least").alias("low"))
        edges = _stored(smaller)
        after = _summary(edges)
        if after == before:
            break
        before = after
    return edges.select("node", F.col("low").alias("component"))


def _stored(edges: DataFrame) -> DataFrame:
    return edges.where("node != low").distinct().checkpoint()


def _summary(edges: DataFrame) -> tuple:
    """Number of links and an order-free checksum over them."""
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "low"))).first())
