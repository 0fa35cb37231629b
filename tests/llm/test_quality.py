import math
import re
from collections import Counter

from pyspark.sql import functions as F

from tillstar.llm import quality

TEXTS = [
    None, "", " \n\t", "one", "a b c a b c", "a b a b a b a b", "x# $y\n\nx# $y\n x# $y\nx# $y",
    "lé   café |<>&%*", "w " * 300, " ".join(f"w{i}" for i in range(3000)),
]


def counted(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    groups = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i in range(len(words) - 2) if groups[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines),
            len(lines) - len(set(lines)), len(covered))


def test_measures_match_a_plain_count(spark):
    rows = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    found = {r.doc_id: tuple(r.measures) for r in quality.measured(rows).collect()}
    assert found == {i: counted(t) for i, t in enumerate(TEXTS)}


def test_binomial_cdf_is_exact(spark):
    cases = [(k, n) for n in (1, 7, 50, 900, 4000) for k in (0, 1, 3, 20, 39) if k < n * 0.01]
    rows = spark.createDataFrame(cases, "k long, n long").select(
        "k", "n", quality.binomial_cdf(F.col("k"), F.col("n"), 0.01).alias("p")).collect()
    for r in rows:
        exact = sum(math.comb(r.n, i) * 0.01**i * 0.99**(r.n - i) for i in range(r.k + 1))
        assert math.isclose(r.p, exact, rel_tol=1e-8)


def corpus(spark, good, bad):
    """Documents made up for the test: plain words, and words among symbols."""
    plain = " ".join(f"word{i}" for i in range(60))
    rows = [(i, plain if i < good else "## " + " ## ".join(f"w{j}" for j in range(60)), "en", "x")
            for i in range(good + bad)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, kept string")
    return docs, spark.createDataFrame([(i, int(i < good)) for i in range(good + bad)], "doc_id long, quality int")


def test_a_cutoff_needs_enough_labels(spark):
    for good, rejected in ((2000, 50), (100, 0)):
        docs, labels = corpus(spark, good, 50)
        kept = quality.keep_good_documents(docs, labels)
        assert kept.columns == docs.columns
        assert kept.count() == good + 50 - rejected


def test_empty_labels_and_null_columns(spark):
    docs = spark.createDataFrame([(None, None, None), (1, "a " * 60, None), (2, TEXTS[-1], None),
                                  (2, TEXTS[-1], None)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    found = quality.document_verdicts(docs, labels).collect()
    assert sorted((r.doc_id or 0, r.kept) for r in found) == [(0, False), (1, False), (2, True), (2, True)]
