"""URL rules: the longest host and path rule that fits decides.

Each URL is expanded into its host suffixes and those beginnings of its path
that have the length of some rule's path. The expansions meet the rules in an
equi-join on the first 32 bits of their SHA-256 digest; the full digest confirms
the match. URLs are judged once per distinct host and path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rule tables up to this many rows are broadcast; larger ones are joined by shuffle.
BROADCAST_RULES = 200_000


def host_of(url: Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?`` or ``#``, with A-Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(F.coalesce(host, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """page_id, host, path, rule and verdict for every row of ``pages``.

    ``rules`` has host, path (empty or from ``/`` on) and verdict (``allow`` or
    ``block``). A rule fits its host and all subdomains where the URL's path
    starts with its own. The longest rule wins; of equally long ones that with
    the longer host, and ``block`` before ``allow``. URLs without a rule, among
    them null URLs and those without ``://``, get the ``default`` verdict and a
    null rule. Each row gets its own result, repeated or null ids included.
    """
    known = rules.where(F.col("host").isNotNull()).select(
        F.concat("host", F.coalesce("path", F.lit(""))).alias("rule"),
        F.length("host").alias("host_length"), F.length(F.coalesce("path", F.lit(""))).alias("path_length"),
        "verdict").groupBy("rule", "host_length", "path_length").agg(F.max("verdict").alias("verdict"))
    # The path lengths of rules: at most as many as the longest path has characters.
    lengths = [r[0] for r in known.select("path_length").distinct().collect()]
    keyed = known.select(*_digests(F.col("rule")), "rule", "host_length", F.col("verdict").alias("rule_verdict"))
    if known.count() <= BROADCAST_RULES:
        keyed = F.broadcast(keyed)

    rows = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    places = rows.select("host", "path").distinct()
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(
        F.slice(labels, i, F.size(labels)), "."))
    starts = F.filter(F.array(*[F.lit(n) for n in lengths]).cast("array<int>"),
                      lambda n: n <= F.length("path"))
    expanded = places.select("host", "path", F.explode(suffixes).alias("suffix")).select(
        "host", "path", "suffix", F.explode(starts).alias("n")).select(
            "host", "path", *_digests(F.concat(
                "suffix", F.substring(F.col("path"), F.lit(1), F.col("n")))))
    matched = expanded.join(keyed, ["short", "digest"]).groupBy("host", "path").agg(F.max_by(
        F.struct("rule", "rule_verdict"),
        F.struct(F.length("rule"), F.col("host_length"), F.col("rule_verdict"))).alias("best"))
    return rows.join(matched, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.rule_verdict", F.lit(default)).alias("verdict"))


def _digests(expression: Column) -> list[Column]:
    """The short prefix that is joined on, and the full digest that confirms it."""
    digest = F.sha2(expression, 256)
    return [F.conv(F.substring(digest, 1, 8), 16, 10).cast("long").alias("short"), digest.alias("digest")]
