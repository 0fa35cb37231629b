import random

import numpy as np
from pyspark.sql import functions as F

from tillstar.llm import simhash
from tillstar.llm.components import connected_components


def groups_by_force(values, bits):
    root = {v: v for v in values}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v
    for i, a in enumerate(values):
        for b in values[:i]:
            if (a ^ b).bit_count() <= bits:
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {v: find(v) for v in values}


def near_values(count, seed):
    rng = random.Random(seed)
    centres = [rng.getrandbits(64) for _ in range(count // 8)]
    flipped = [c ^ sum(1 << rng.randrange(64) for _ in range(rng.randrange(5))) for c in centres for _ in range(8)]
    return sorted({v % 2**64 for v in flipped})


def test_links_join_all_close_fingerprints(spark):
    values = near_values(1200, 3)
    rows = spark.createDataFrame([(v - 2**64 if v >> 63 else v,) for v in values], "fingerprint long")
    for bits in (0, 2, 3):
        found = connected_components(simhash.fingerprint_links(rows, bits)).collect()
        by_root = {}
        for r in found:
            by_root.setdefault(r.component, {r.component}).add(r.node)
        expected = {}
        for v, root in groups_by_force(values, bits).items():
            expected.setdefault(root, set()).add(v - 2**64 if v >> 63 else v)
        assert sorted(map(sorted, by_root.values())) == sorted(sorted(g) for g in expected.values() if len(g) > 1)


def test_large_buckets_are_divided_without_loss():
    rng = random.Random(5)
    values = np.array(sorted({rng.getrandbits(26) for _ in range(3000)}), np.uint64)
    links = list(simhash.bucket_links(values, 2**26 - 1, 2))
    root = {int(v): int(v) for v in values}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v
    for a, b in links:
        assert a in root and b in root
        x, y = find(a), find(b)
        root[max(x, y)] = min(x, y)
    assert {v: find(v) for v in root} == groups_by_force([int(v) for v in values], 2)


def test_odd_rows_and_the_one_that_stays(spark):
    long = " ".join(f"w{i}" for i in range(20000))
    docs = spark.createDataFrame(
        [(5, None, 1), (3, "", 1), (9, " \n", 1), (7, long, 1), (8, long, 2), (8, long, 2), (None, long, 3),
         (1, "alone here", 4)], "doc_id long, text string, component_id long")
    found = {(r.doc_id, r.component_id) for r in simhash.near_duplicate_groups(docs).collect()}
    assert found == {(5, 3), (3, 3), (9, 3), (7, 7), (8, 7), (None, 7), (1, 1)}
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 3, 7]
    assert simhash.near_duplicate_groups(docs.where(F.lit(False))).count() == 0
