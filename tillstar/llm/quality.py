"""Quality rules whose cutoffs are certified on labelled documents.

A rule rejects a document when one of its scores passes a cutoff. Cutoffs are
not chosen by eye: for every stratum (by default the language), every rule and
every cutoff of a fixed grid, the labelled good documents show how many would
be rejected wrongly, and an exact binomial test says whether the true share can
exceed the allowed risk. Only cutoffs that pass this test, corrected for the
number of tests made, may be used. A stratum with too few labels gets no cutoff
and keeps all its documents.

Everything here is built-in Spark functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillstar.llm.documents import without_documents

SPACE = r"[\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"

#: Cutoffs tried for each score, from lenient to strict; a document is rejected
#: when its score is above the cutoff.
GRID = {
    "symbols_per_word": (2.0, 1.0, 0.5, 0.3, 0.2, 0.1, 0.05),
    "repeated_lines": (0.9, 0.7, 0.5, 0.3, 0.2, 0.1),
    "repeated_words": (0.45, 0.4, 0.3, 0.2, 0.15, 0.1),
    "word_length": (40.0, 25.0, 15.0, 12.0, 10.0, 9.0),
    "short_words": (0.6, 0.5, 0.45, 0.4, 0.35, 0.3),
}

#: Strata tables up to this many rows are broadcast.
BROADCAST_STRATA = 10_000


def measured(rows: DataFrame, text: str = "text") -> DataFrame:
    """Add the column ``measures`` (a struct of counts) to every row.

    n_words, word_chars, n_symbols, n_lines (lines with a word), n_dup_lines
    (those equal to an earlier one) and n_repeat_words (words inside three-word
    windows that occur twice or more). A null or empty text has zeros.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    rest = [F.col(f"`{c}`") for c in rows.columns]
    split = rows.select(
        *rest, whole.alias("_text"),
        F.array_remove(F.split(whole, SPACE + "+"), "").alias("_words"),
        F.filter(F.split(whole, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("_lines"))
    windows = split.select(
        "*", F.when(F.size("_words") >= 3, F.transform(
            F.sequence(F.lit(0), F.greatest(F.size("_words") - 3, F.lit(0))),
            lambda i: F.xxhash64(F.get("_words", i), F.get("_words", i + 1),
                                 F.get("_words", i + 2)))).alias("_windows"))
    # Windows next to an equal one once sorted by content; texts whose windows all differ skip the sort.
    ordered = windows.select("*", F.when(
        F.size("_windows") > F.size(F.array_distinct("_windows")),
        F.sort_array(F.arrays_zip(
            F.col("_windows").alias("h"),
            F.sequence(F.lit(0), F.size("_windows") - 1).alias("i")))).alias("_sorted"))
    again = ordered.select("*", F.transform(F.filter("_sorted", lambda x, i: (
        F.coalesce(F.get("_sorted", i + 1)["h"] == x["h"], F.lit(False))
        | F.coalesce(F.get("_sorted", i - 1)["h"] == x["h"], F.lit(False)))),
        lambda x: x["i"]).alias("_again"))
    covered = F.size(F.array_distinct(F.concat(
        F.col("_again"), F.transform("_again", lambda i: i + 1),
        F.transform("_again", lambda i: i + 2))))
    return again.select(*rest, F.struct(
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.regexp_count("_text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.col("_again").isNull(), 0).otherwise(covered).cast("long").alias("n_repeat_words"),
    ).alias("measures"))


def base_failed(m: Column, min_words: int = 50, repeated_pct: int = 50) -> Column:
    """Too short, or more than ``repeated_pct`` percent of its words repeated."""
    return (m["n_words"] < min_words) | (100 * m["n_repeat_words"] > repeated_pct * m["n_words"])


def scores(m: Column) -> dict[str, Column]:
    """The scores that cutoffs apply to, by the names used in ``GRID``."""
    words = F.greatest(m["n_words"], F.lit(1))
    return {
        "symbols_per_word": m["n_symbols"] / words,
        "repeated_lines": m["n_dup_lines"] / F.greatest(m["n_lines"], F.lit(1)),
        "repeated_words": m["n_repeat_words"] / words,
        "word_length": m["word_chars"] / words,
        "short_words": words / F.greatest(m["word_chars"], F.lit(1)),
    }


def log_gamma(x: Column) -> Column:
    """ln Gamma(x) for x >= 1, by Stirling's series at x + 8."""
    z = x + 8.0
    product = x
    for i in range(1, 8):
        product = product * (x + float(i))
    series = 1 / (12 * z) - 1 / (360 * z * z * z) + 1 / (1260 * z * z * z * z * z)
    return (z - 0.5) * F.log(z) - z + 0.5 * math.log(2 * math.pi) + series - F.log(product)


def binomial_cdf(k: Column, n: Column, p: float) -> Column:
    """P(X <= k) for X ~ Binomial(n, p) where k < n * p; 1 for larger k.

    The largest term is taken from ``log_gamma`` and the terms below it follow
    by their exact ratios, as far as they count in double precision.
    """
    k, n = k.cast("double"), n.cast("double")
    top = F.exp(log_gamma(n + 1) - log_gamma(k + 1) - log_gamma(n - k + 1)
                + k * math.log(p) + (n - k) * math.log1p(-p))
    terms = F.least(k, F.ceil(12 * F.sqrt(n * p)) + 60).cast("long")
    total = F.aggregate(
        F.sequence(F.lit(0).cast("long"), terms),
        F.struct(F.lit(1.0).alias("term"), F.lit(0.0).alias("sum")),
        lambda acc, j: F.struct(
            (acc["term"] * (k - j) * (1 - p) / ((n - k + j + 1) * p)).alias("term"),
            (acc["sum"] + acc["term"]).alias("sum")),
        lambda acc: acc["sum"])
    return F.when(k < n * p, F.least(top * total, F.lit(1.0))).otherwise(1.0)


def certified_cutoffs(labelled: DataFrame, risk: float = 0.05, error: float = 0.05) -> DataFrame:
    """One row per stratum with a cutoff per score (null: none may be used).

    ``labelled`` has ``stratum``, ``measures`` and ``good`` (boolean). With
    probability 1 - ``error``, in every stratum at once, at most a share
    ``risk`` of good documents is rejected: the risk is divided among the
    rules, the error among all tests. Of the cutoffs that pass, the one with
    the largest surplus of bad over good rejections is used, the more lenient
    on a tie, and none where there is no surplus.
    """
    score = scores(F.col("measures"))
    counts = labelled.where(F.col("good").isNotNull()).groupBy("stratum").agg(
        F.count_if("good").alias("n"),
        *[F.count_if(F.col("good") == good if cut is None else
                     (F.col("good") == good) & (score[name] > cut)).alias(f"{name}_{i}_{good}")
          for name, grid in GRID.items() for i, cut in enumerate(grid) for good in (True, False)])
    trials = counts.select("stratum", "n", F.explode(F.array(*[
        F.struct(F.lit(name).alias("rule"), F.lit(cut).alias("cutoff"),
                 F.col(f"{name}_{i}_True").alias("wrong"), F.col(f"{name}_{i}_False").alias("right"))
        for name, grid in GRID.items() for i, cut in enumerate(grid)])).alias("t")).select(
            "stratum", "n", "t.*", F.count(F.lit(1)).over(Window.partitionBy()).alias("tests"))
    passed = trials.where(
        (F.col("right") > F.col("wrong"))
        & (binomial_cdf(F.col("wrong"), F.col("n"), risk / len(GRID)) <= error / F.col("tests")))
    best = passed.groupBy("stratum", "rule").agg(
        F.max_by("cutoff", F.struct(F.col("right") - F.col("wrong"), F.col("cutoff"))).alias("cutoff"))
    return best.groupBy("stratum").agg(
        *[F.max(F.when(F.col("rule") == name, F.col("cutoff"))).alias(name) for name in GRID])


def judged(rows: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to rows with ``stratum`` and ``measures``."""
    cutoffs = cutoffs.checkpoint().select(F.col("stratum").alias("_stratum"), F.struct(*GRID).alias("_cut"))
    if cutoffs.count() <= BROADCAST_STRATA:
        cutoffs = F.broadcast(cutoffs)
    rejected = F.lit(False)
    for name, score in scores(F.col("measures")).items():
        rejected = rejected | F.coalesce(score > F.col(f"_cut.{name}"), F.lit(False))
    failed = base_failed(F.col("measures"))
    joined = rows.join(cutoffs, F.col("stratum").eqNullSafe(F.col("_stratum")), "left")
    return joined.select(*[F.col(f"`{c}`") for c in rows.columns],
                         failed.alias("base_failed"), (~failed & ~rejected).alias("kept"))


def labelled_measures(measures: DataFrame, labels: DataFrame) -> DataFrame:
    """Join (doc_id, stratum, measures) with labels (doc_id, quality).

    Only documents that pass the base rules say something about the cutoffs.
    An id labelled both ways counts as good; ids or labels that are null, or
    without a partner, are left out.
    """
    good = labels.where(F.col("quality").isNotNull()).groupBy("doc_id").agg(
        (F.max("quality") > 0).alias("good"))
    return measures.where(~base_failed(F.col("measures"))).join(good, "doc_id").select(
        "stratum", "measures", "good")


def document_verdicts(docs: DataFrame, labels: DataFrame, stratum: str = "lang",
                      risk: float = 0.05, error: float = 0.05) -> DataFrame:
    """doc_id, text_key, measures, base_failed and kept for every row of ``docs``.

    Rows are judged one by one, so repeated rows get equal verdicts, null texts
    fail the base rules, and a null stratum is a stratum of its own. An empty
    ``labels`` table leaves only the base rules. ``text_key`` is a hash of the
    text that tells apart texts under one id.
    """
    measures = measured(docs.select("doc_id", F.col(stratum).alias("stratum"),
                                    F.xxhash64("text").alias("text_key"), "text")).drop("text").checkpoint()
    return judged(measures, certified_cutoffs(labelled_measures(measures, labels), risk, error)) \
        .drop("stratum")


def keep_good_documents(docs: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` that ``document_verdicts`` keeps, with their own columns."""
    return without_documents(docs, document_verdicts(docs, labels, **options).where(~F.col("kept")))
