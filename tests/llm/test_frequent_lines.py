import random
import re
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tillstar.llm.lines import LineIndex, drop_frequent_lines

SPACE = " \t\n\x0b\x0c\r"


def plain(texts, least):
    """(lines, dropped, kept text) of each text, line by line."""
    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(SPACE))

    split = [(t or "").split("\n") for t in texts]
    count = Counter(k for lines in split for k in {key(line) for line in lines} if k)
    kept = [[line for line in lines if count[key(line)] < least] for lines in split]
    return [(len(a), len(a) - len(b), "\n".join(b)) for a, b in zip(split, kept)]


@pytest.mark.parametrize("batches", [1, 7])
def test_frequent_lines_against_a_plain_version(spark, batches):
    rng = random.Random(batches)
    some = ["Menu", " menu\t", "MENU\r", "É", "é", "", "  ", " menu", "a  b", "a b", *map(str, range(40))]
    texts = ["\n".join(rng.choices(some, k=rng.randrange(0, 9))) for _ in range(150)]
    texts += [None, "", "\n\n", "menu\n" * 3_000 + "end", "menu", *["same\nrow"] * 4]
    rows = [(i if i % 50 else None, t, 1, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_lines int, place string").repartition(3)
    found = drop_frequent_lines(docs, least=5, batches=batches).collect()
    assert Counter((r.doc_id, r.text, r.n_lines, r.n_dropped, r.kept_text) for r in found) == Counter(
        (i, t, *more) for (i, t, *_), more in zip(rows, plain(texts, 5)))


def test_runs_are_merged_and_known_lines_left_out(spark):
    index = LineIndex(spark, f"{tempfile.mkdtemp(prefix='tillstar-runs-')}/runs", least=4, fan_in=2)
    for batch in range(7):
        index.add(spark.createDataFrame([(1, 1, 3), (batch % 3 + 10, 1, 1)], "line long, check int, documents long"))
    assert [len(level) for level in index.levels] == [1, 1, 1]
    runs = spark.read.parquet(*[run for level in index.levels for run in level])
    # Two batches made the line frequent; the later ones did not count it again.
    assert runs.where("line = 1").agg(F.sum("documents")).first()[0] == 6
    assert [tuple(r) for r in index.frequent_lines().collect()] == [(1, 1)]


def test_no_documents(spark):
    assert drop_frequent_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0
