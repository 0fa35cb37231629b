import random

from pyspark.sql import functions as F

from tillstar.llm import passages


def text(seed, words):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(10**6)}" for _ in range(words))


def test_repeated_passages_are_found_and_cut(spark):
    shared, changed = text(1, 60), text(2, 120).split()
    edited = changed[:60] + ["other"] + changed[61:]
    docs = spark.createDataFrame([
        (1, f"{text(10, 80)} {shared}\n{text(11, 30)}", "a", 1),
        (2, f"{text(12, 5)} {shared.upper()} {text(13, 300)}", "b", 2),
        (3, " ".join(changed), "c", 3), (4, f"{text(14, 40)} {' '.join(edited)}", "d", 4),
        (5, text(15, 500), "e", 5), (6, None, "f", 6), (7, "", "g", 7), (None, shared, "h", 8),
        (8, shared, "i", 9), (8, shared, "i", 9)], "doc_id long, text string, start string, n_chars long")
    found = {(r.doc_id, r.source_id, r.start, r.end) for r in passages.repeated_passages(docs).collect()}
    assert {(2, 1, 5, 65), (8, 1, 0, 60), (4, 3, 40, 160)} == found
    cut = {r.doc_id: r for r in passages.cut_repeated_passages(docs).collect()}
    assert sorted(x or 0 for x in cut) == [0, 1, 2, 3, 4, 5, 6, 7]
    assert cut[2].text == f"{text(12, 5)}  {text(13, 300)}" and cut[2].n_chars == len(cut[2].text)
    assert cut[4].text == f"{text(14, 40)} " and cut[1].text.endswith(text(11, 30))
    assert passages.repeated_passages(docs.where(F.lit(False))).count() == 0


def test_a_passage_in_many_documents_keeps_its_first_place(spark):
    shared = text(3, 70)
    rows = [(i, f"{text(100 + i, 20)} {shared} {text(900 + i, 20)}") for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(7)
    found = passages.repeated_passages(docs)
    assert {(r.doc_id, r.start, r.end) for r in found.collect()} == {(i, 20, 90) for i in range(1, 300)}


def test_compact_windows_cover_every_stretch():
    import numpy as np
    values = np.array(random.Random(4).sample(range(1000), 60), np.uint64)
    windows = list(passages.compact_windows(values, 10))
    for a in range(50):
        for b in range(a + 10, 61):
            centre = a + int(values[a:b].argmin())
            assert sum(w[0] <= a and b <= w[2] and w[1] == centre for w in windows) == 1


def test_changed_passages_beside_repeated_lines(spark):
    line, middle, edge = text(20, 12), text(21, 48).split(), text(22, 52).split()
    passage = f"{line} {' '.join(middle)}"
    changed = f"{line} {' '.join([*middle[:18], 'other', *middle[19:]])}"
    docs = spark.createDataFrame([
        (1, f"{text(23, 70)} {line} {text(31, 20)} {passage} {text(24, 70)}"), (2, f"{text(25, 70)} {changed} {text(26, 70)}"),
        (3, f"{text(27, 30)} {' '.join(edge)} {text(28, 30)}"),
        (4, f"{text(29, 30)} {' '.join([*edge[:2], 'other', *edge[3:]])} {text(30, 30)}")],
        "doc_id long, text string")
    found = {(r.doc_id, r.source_id, r.start, r.end, r.source_start, r.source_end)
             for r in passages.repeated_passages(docs).collect()}
    assert found == {(2, 1, 70, 130, 102, 162), (4, 3, 30, 82, 30, 82)}


def test_copies_are_found_behind_stock_text_of_other_documents(spark):
    stock, alone = text(40, 40), text(41, 60)
    rows = [(i, f"{text(200 + i, 40)} {stock} {text(300 + i, 40)}") for i in range(20)]
    rows += [(100 + i, f"{text(400 + i, 40)} {stock} {text(500 + i % 20, 14)} {text(600 + i, 40)}") for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    found = {(r.doc_id, r.source_id, r.start, r.end) for r in passages.repeated_passages(docs).collect()}
    assert found == {(120 + i, 100 + i, 40, 94) for i in range(20)}
    twice = spark.createDataFrame([(1, alone), (2, f"{alone} {text(42, 200)} {alone}")], "doc_id long, text string")
    spans = passages.repeated_passages(twice.repartition(2, "doc_id")).collect()
    assert {(r.doc_id, r.start, r.end) for r in spans} == {(2, 0, 60), (2, 260, 320)}


def test_a_stretch_is_compared_once_however_many_distances_join_it(monkeypatch):
    rng, compared, shared_part = random.Random(1), [], passages.shared_part
    line = text(40, 12).encode().split()
    # Two made-up texts that repeat a line, with one to three other words between.
    one, two = ([word for i in range(20) for word in [*line, *[b"%s%d" % (name, i)] * rng.randint(1, 3)]]
                for name in (b"a", b"b"))

    def counted(*stretches):
        compared.append(tuple(x.tobytes() for x in stretches))
        return shared_part(*stretches)

    monkeypatch.setattr(passages, "shared_part", counted)
    list(passages.matching_spans(one, two, 5, 46, 0.8))
    assert 0 < len(compared) == len(set(compared))
