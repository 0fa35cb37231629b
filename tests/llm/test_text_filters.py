import random

import numpy as np
from pyspark.sql import functions as F

from tillstar.llm import contamination, language, licenses, urls


def distance(a, b):
    """Smallest edit distance of ``a`` to any part of ``b``."""
    row = [0] * (len(b) + 1)
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(before + (x != y), row[j] + 1, row[j - 1] + 1)
    return min(row)


def test_bit_parallel_distance():
    rng = random.Random(1)
    for _ in range(300):
        a, b = ([rng.choice("abc") for _ in range(rng.randrange(1, 12))] for _ in range(2))
        assert contamination.best_match(a, b)[0] == distance(a, b)


def test_leaks_with_changed_words(spark):
    item = [f"q{i}" for i in range(20)]
    changed = [*item[:3], "new", *item[3:9], *item[10:15], "swap", *item[16:]]
    docs = spark.createDataFrame([
        (1, "before " + ", ".join(item).upper() + ". after", 0), (2, "x " * 500 + " ".join(changed), 0),
        (3, " ".join(item[:12]), 0), (4, None, 0), (5, "", 0), (None, " ".join(item), 0)],
        "doc_id long, text string, item_id int")
    bench = spark.createDataFrame([(7, " ".join(item)), (7, " ".join(item)), (8, None), (9, "too short")],
                                  "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.start, r.end, r.distance)
             for r in contamination.benchmark_matches(docs, bench).collect()}
    assert found == {(1, 7, 1, 21, 0), (2, 7, 500, 520, 3), (None, 7, 0, 20, 0)}
    kept = contamination.drop_contaminated(docs, bench)
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 3, 4, 5] and kept.columns == docs.columns
    assert contamination.benchmark_matches(docs, bench.limit(0)).count() == 0


def test_leaks_behind_nested_common_phrases(spark):
    phrase = "which of the following is"
    leak, inner, outer = ([f"{c}{i}" for i in range(n)] for c, n in (("q", 20), ("a", 7), ("b", 4)))
    bench = spark.createDataFrame([(1, " ".join(leak)), (2, f"of the following {' '.join(inner)}"),
                                   (3, f"{' '.join(outer)} {phrase}")], "item_id long, text string")
    docs = spark.createDataFrame([(1, f"{phrase} " * 40 + " ".join(leak + outer) + f" {phrase}")],
                                 "doc_id long, text string")
    found = contamination.benchmark_matches(docs, bench).collect()
    assert {(r.item_id, r.start, r.end, r.distance) for r in found} == {(1, 200, 220, 0), (3, 220, 229, 0)}


def test_longest_url_rule_wins(spark):
    rules = spark.createDataFrame([("org", "/", "allow"), ("a.org", "/x", "block"), ("a.org", "/x/y", "allow"),
                                   ("b.com", "", "block"), (None, "/", "block")],
                                  "host string, path string, verdict string")
    cases = {"http://A.org/x1?q": ("a.org/x", "block"), "https://www.a.org/x/yz#f": ("a.org/x/y", "allow"),
             "http://a.org": (None, "allow"), "http://ba.org/x": ("org/", "allow"), "//a.org/x": (None, "allow"),
             "ftp://b.com": ("b.com", "block"), "": (None, "allow"), None: (None, "allow")}
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(cases)], "page_id long, url string, host string")
    found = {r.page_id: (r.rule, r.verdict) for r in urls.judge_urls(pages, rules).collect()}
    assert found == dict(enumerate(cases.values()))
    assert urls.judge_urls(pages, rules.limit(0)).where("verdict = 'allow'").count() == len(cases)


def test_mixed_languages_are_split(spark):
    # Sentences written for the test.
    english = "the cat sat on the warm mat and then the dog went with the others to that house "
    german = "die Katze schlief auf der Matte und dann ging der Hund mit den anderen nach Hause "
    russian = "кошка спала на коврике и потом собака пошла домой "
    docs = spark.createDataFrame([("en", english * 9), ("de", german * 9), ("ru", russian * 9), (None, english),
                                  ("en", None)], "lang string, text string")
    model = language.train(docs)
    text = english * 3 + german * 2 + russian
    spans = language.language_spans(text, model)
    assert [s[2] for s in spans] == ["en", "de", "ru"]
    assert abs(spans[1][0] - 3 * len(english)) < 12
    rows = spark.createDataFrame([(1, text), (2, None), (3, "12 !"), (None, german)], "doc_id long, text string")
    found = {r.doc_id: (r.lang_pred, r.score) for r in language.label_languages(rows, model, spans=True).collect()}
    assert found[1][0] == "en" and found[2] == found[3] == ("und", 0.0) and found[None] == ("de", 1.0)
    assert language.train(docs.limit(0)).languages == []


def test_the_short_cut_gives_a_best_path():
    rng = np.random.default_rng(2)
    for _ in range(200):
        scores, switch = rng.normal(size=(rng.integers(1, 9), 3)) * 3, 4.0
        value = lambda path: scores[range(len(path)), path].sum() - switch * np.count_nonzero(np.diff(path))
        best = max(value(np.array(np.unravel_index(i, (3,) * len(scores)))) for i in range(3 ** len(scores)))
        assert np.isclose(value(language.best_labels(scores, switch)), best)


def test_license_wordings_must_be_complete(spark):
    # Lines written for the test.
    text = ("Some words.\nReleased under the Apache License,\nVersion 2.0.\nAll about a driving licence.\n"
            "Licensed under CC BY-NC 4.0.")
    docs = spark.createDataFrame([(1, text), (2, None), (3, ""), (4, "nothing here")], "doc_id long, text string")
    found = sorted(licenses.license_notices(docs).collect(), key=lambda r: r.start)
    assert [(r.doc_id, r.license) for r in found] == [(1, "Apache-2.0"), (1, None), (1, "CC-BY-NC-4.0")]
    assert found[0].added_words == ["released", "under"]
    assert licenses.license_notices(docs.where(F.lit(False))).count() == 0


def test_wrapped_and_unnamed_licenses(spark):
    # Lines written for the test.
    texts = ["it under the terms of the GNU General Public License as published by\n"
             "the Free Software Foundation, either version 3 of the License, or\n(at your option) any later version.",
             "Available under CC BY 4.0", "Use it under the MIT\nLicense.", "Please put me in cc.",
             "Under the MIT License\nLicensed under the Apache License, Version 2.0"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = sorted((r.doc_id, r.start, r.license) for r in licenses.license_notices(docs).collect())
    assert found == [(0, 0, "GPL-3.0"), (1, 0, "CC-BY-4.0"), (2, 0, "MIT"), (4, 0, "MIT"), (4, 22, "Apache-2.0")]


def test_two_stretches_together_can_pay_for_a_switch():
    # Each half gains less than a switch over the third language, both together more.
    scores = np.array([[10.8, -20, 0], [-20, 10.8, 0]])
    assert language.best_labels(scores, 12).tolist() == [0, 1]
