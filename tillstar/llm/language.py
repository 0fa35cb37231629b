"""Language of documents, with spans of mixed-language text.

A model of hashed three-letter groups is counted on labelled documents. Each
word of a text gets a score per language; languages that are not written in the
word's script are ruled out. The most likely sequence of languages then labels
the words, where every switch costs a fixed penalty (Viterbi).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: First code points of script ranges; characters from one start to the next share a number.
SCRIPT_STARTS = {
    0x0000: "latin", 0x0370: "greek", 0x0400: "cyrillic", 0x0530: "armenian", 0x0590: "hebrew",
    0x0600: "arabic", 0x0900: "indic", 0x0E00: "thai", 0x0E80: "other", 0x10A0: "georgian",
    0x1100: "hangul", 0x1200: "ethiopic", 0x1380: "other", 0x1E00: "latin", 0x1F00: "greek",
    0x2000: "other", 0x3040: "kana", 0x3100: "other", 0x3400: "han", 0xA000: "other",
    0xAC00: "hangul", 0xD7B0: "other", 0xF900: "han", 0xFB00: "other", 0x20000: "han",
    0x323B0: "other"}
SCRIPTS = list(dict.fromkeys(SCRIPT_STARTS.values()))
_STARTS = np.array(list(SCRIPT_STARTS), np.uint32)
_SCRIPT_OF = np.array([SCRIPTS.index(s) for s in SCRIPT_STARTS.values()], np.int8)

BUCKETS = 1 << 16
#: Letters of the first plane; others are looked up one by one.
_LETTER = np.array([chr(i).isalpha() for i in range(0x10000)])


class Words(NamedTuple):
    """Runs of letters in a text: where they start and end, their groups of
    three letters (with the spaces around them), and the script of the first."""

    starts: np.ndarray
    ends: np.ndarray
    groups: np.ndarray
    firsts: np.ndarray
    scripts: np.ndarray


class Model(NamedTuple):
    languages: list[str]
    scores: np.ndarray  # bucket x language, log-probabilities
    scripts: np.ndarray  # script x language, 0 or the cost of a foreign script
    switch: float


def letter_words(text: str) -> Words:
    """The words of a text; case is ignored and all that isn't a letter separates."""
    codes = np.frombuffer(text.lower().encode("utf-32-le"), np.uint32)
    letter = _LETTER[np.minimum(codes, 0xFFFF)]
    for i in np.flatnonzero(codes > 0xFFFF):
        letter[i] = chr(codes[i]).isalpha()
    edges = np.flatnonzero(np.diff(np.r_[False, letter, False]))
    starts, ends = edges[::2], edges[1::2]
    codes = np.where(letter, codes, 32).astype(np.uint32)
    padded = np.r_[np.uint32(32), codes, np.uint32(32)]
    mixed = (padded[:-2] * np.uint32(0x9E3779B1)) ^ (padded[1:-1] * np.uint32(0x85EBCA77)) \
        ^ (padded[2:] * np.uint32(0xC2B2AE3D))
    mixed = (mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x27D4EB2F)
    groups = (mixed >> np.uint32(16))[letter]
    firsts = np.r_[0, np.cumsum(ends - starts)[:-1]] if len(starts) else starts
    scripts = _SCRIPT_OF[np.searchsorted(_STARTS, codes[starts], side="right") - 1]
    return Words(starts, ends, groups, firsts, scripts)


def count_groups(docs: DataFrame) -> DataFrame:
    """lang, bucket (script numbers follow the groups) and count over all rows
    of ``docs`` (lang, text); nulls are left out."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch.column("lang"), batch.column("text")):
                found = letter_words(text.as_py())
                total = totals.setdefault(lang.as_py(), np.zeros(BUCKETS + len(SCRIPTS), np.int64))
                total += np.bincount(np.r_[found.groups, BUCKETS + found.scripts.astype(np.int64)],
                                     minlength=len(total)).astype(np.int64)
        for lang, total in totals.items():
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(at), pa.string()), pa.array(at.astype(np.int32)), pa.array(total[at])],
                ["lang", "bucket", "n"])

    rows = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("lang", "text")
    return rows.mapInArrow(run, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(
        F.sum("n").alias("n"))


def train(docs: DataFrame, switch: float = 12.0, foreign: float = 20.0) -> Model:
    """A model from all labelled rows of ``docs`` (lang, text).

    What comes to the driver is the model itself: at most 65,536 groups and a
    few scripts per language. ``foreign`` is the cost of a word in a script in
    which under 1 % of a language's training words are written.
    """
    table = count_groups(docs).toPandas()
    languages = sorted(table["lang"].unique())
    counts = np.zeros((BUCKETS + len(SCRIPTS), len(languages)))
    counts[table["bucket"].astype(int), np.searchsorted(np.array(languages, object), table["lang"])] = table["n"]
    groups, scripts = counts[:BUCKETS] + 0.1, counts[BUCKETS:]
    rare = scripts < 0.01 * np.maximum(scripts.sum(axis=0), 1)
    return Model(languages, np.log(groups / groups.sum(axis=0)).astype(np.float32),
                 np.where(rare, -foreign, 0.0), switch)


def best_labels(scores: np.ndarray, switch: float) -> np.ndarray:
    """The best language number per word, for word scores (word x language).

    If no stretch of words gains more than half a switch costs over the language
    that is best for the whole text, that language is the best for every word:
    a path with n switches has at most n + 1 such stretches. Only other texts take
    the word by word search.
    """
    best = int(scores.sum(axis=0).argmax())
    gain = np.cumsum(scores - scores[:, [best]], axis=0)
    low = np.minimum.accumulate(np.vstack([np.zeros(gain.shape[1]), gain[:-1]]), axis=0)
    if (gain - low).max() <= switch / 2:
        return np.full(len(scores), best)
    value, back = scores[0].tolist(), []
    for row in scores[1:].tolist():
        top = max(value)
        source = value.index(top)
        back.append([i if v >= top - switch else source for i, v in enumerate(value)])
        value = [max(v, top - switch) + s for v, s in zip(value, row)]
    labels = [value.index(max(value))]
    for step in reversed(back):
        labels.append(step[labels[-1]])
    return np.array(labels[::-1])


def language_spans(text: str, model: Model) -> list[tuple[int, int, str]]:
    """(start, end, language) in characters; a span reaches from its first to its last word."""
    found = letter_words(text)
    if not len(found.starts) or not model.languages:
        return []
    labels = _labels(found, model)
    cuts = np.r_[0, np.flatnonzero(np.diff(labels)) + 1, len(labels)]
    return [(int(found.starts[a]), int(found.ends[b - 1]), model.languages[labels[a]])
            for a, b in zip(cuts[:-1], cuts[1:])]


def _labels(found: Words, model: Model) -> np.ndarray:
    scores = np.add.reduceat(model.scores[found.groups], found.firsts, axis=0, dtype=np.float64)
    return best_labels(scores + model.scripts[found.scripts], model.switch)


def main_language(text: str | None, model: Model) -> tuple[str, float]:
    """The language of most letters and its share of them; ``und`` and 0 without letters."""
    found = letter_words(text or "")
    if not len(found.starts) or not model.languages:
        return "und", 0.0
    letters = np.bincount(_labels(found, model), found.ends - found.starts, len(model.languages))
    return model.languages[int(letters.argmax())], float(letters.max() / letters.sum())


def label_languages(docs: DataFrame, model: Model, spans: bool = False) -> DataFrame:
    """doc_id, lang_pred, score and, if wanted, the spans of every row of ``docs``.

    Rows are labelled one by one, so null ids and repeated rows are no matter.
    Null and empty texts, and those without a letter, are ``und`` with score 0;
    so are all texts if the model was trained on no labelled row.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("lang", pa.string())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.as_py() for t in batch.column("text")]
            found = [main_language(t, shared.value) for t in texts]
            columns = [batch.column("doc_id"), pa.array([f[0] for f in found], pa.string()),
                       pa.array([f[1] for f in found], pa.float64())]
            if spans:
                columns.append(pa.array([
                    [dict(zip(("start", "end", "lang"), s)) for s in language_spans(t or "", shared.value)]
                    for t in texts], kind))
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang_pred", "score", "spans"][:len(columns)])

    more = ", spans array<struct<start int, end int, lang string>>" if spans else ""
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, f"doc_id long, lang_pred string, score double{more}")
