"""Benchmark items that occur in documents, exactly or with a few words changed.

An item of m words may differ in up to ``error_rate * m`` words (inserted, left
out or replaced). Split into one piece more than that, at least one piece must
occur unchanged, so exact hits of the pieces find all places worth a look, and
Myers' bit-parallel edit distance decides them.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.documents import without_documents

#: ASCII characters other than letters and digits separate words.
_PLAIN = bytes(i if i > 127 or chr(i).isalnum() else 32 for i in range(256))
#: Items are searched in groups of about so many characters, one scan each.
GROUP_CHARS = 8_000_000


def plain_words(text: str | None) -> list[str]:
    """Words in lower case, without ASCII punctuation."""
    return (text or "").lower().encode().translate(_PLAIN).decode().split()


def pieces(item: list[str], errors: int) -> list[tuple[int, str]]:
    """(first word, text) of ``errors + 1`` pieces of about equal length."""
    edges = [len(item) * i // (errors + 1) for i in range(errors + 2)]
    return [(a, f" {' '.join(item[a:b])} ") for a, b in zip(edges, edges[1:])]


def best_match(item: list[str], text: list[str]) -> tuple[int, int]:
    """(distance, end) of the part of ``text`` nearest to ``item``; the first on a tie."""
    masks: dict[str, int] = defaultdict(int)
    for i, word in enumerate(item):
        masks[word] |= 1 << i
    full, last = (1 << len(item)) - 1, 1 << (len(item) - 1)
    plus, minus, distance = full, 0, len(item)
    best = (distance, 0)
    for end, word in enumerate(text, 1):
        equal = masks.get(word, 0)
        diagonal = (((equal & plus) + plus) ^ plus) | equal | minus
        up, down = minus | (full & ~(diagonal | plus)), plus & diagonal
        distance += bool(up & last) - bool(down & last)
        up, down = up << 1 & full, down << 1 & full
        plus, minus = down | (full & ~(diagonal | up)), up & diagonal
        if distance < best[0]:
            best = (distance, end)
    return best


def _groups(benchmark: DataFrame, item_column: str) -> Iterator[list[tuple[int, list[str]]]]:
    """Items in groups of bounded size, read one by one; items without words are left out."""
    group, size = [], 0
    for item, text in benchmark.select(item_column, "text").distinct().toLocalIterator():
        if found := plain_words(text):
            group.append((item, found))
            size += len(text)
        if size >= GROUP_CHARS:
            yield group
            group, size = [], 0
    yield group


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, error_rate: float = 0.2,
                      min_words: int = 8) -> DataFrame:
    """doc_id, text_key, item_id, start, end (words) and distance of every match.

    ``benchmark`` is the stated query set (item_id, text): it is taken in groups
    of bounded size, each compared with all documents in one pass. Items under
    ``min_words`` words say too little to tell a leak from chance and match
    nothing. Null and empty texts match nothing; repeated rows each get their
    matches; an item that occurs several times in a text is listed once, at its
    closest match.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text")
    found = [rows.mapInArrow(_search(group, error_rate, min_words), _MATCH)
             for group in _groups(benchmark, "item_id")]
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    return result


_MATCH = "doc_id long, text_key long, item_id long, start int, end int, distance int"


def _search(items: list[tuple[int, list[str]]], error_rate: float, min_words: int):
    """The task that compares documents with one group of items."""
    budget = {i: int(error_rate * len(words)) for i, (_, words) in enumerate(items)}

    def automaton() -> ahocorasick.Automaton:
        places: dict[str, list[tuple[int, int]]] = defaultdict(list)
        for i, (_, words) in enumerate(items):
            for first, piece in pieces(words, budget[i]) if len(words) >= min_words else ():
                places[piece].append((i, first))
        built = ahocorasick.Automaton()
        for piece, where in places.items():
            built.add_word(piece, (len(piece), where))
        built.make_automaton()
        return built

    def matches(text: str, built: ahocorasick.Automaton) -> dict[int, tuple[int, int, int]]:
        found = plain_words(text)
        line = f" {' '.join(found)} "
        edges = list(accumulate((len(word) + 1 for word in found), initial=0))
        starts: dict[int, set[int]] = defaultdict(set)
        # Hits come in the order of their ends, so their beginnings can go back.
        for end, (length, where) in built.iter(line):
            word = bisect_left(edges, end - length + 1)
            for i, first in where:
                starts[i].add(word - first)
        windows: dict[int, list[list[int]]] = defaultdict(list)
        for i, begins in starts.items():
            k, size = budget[i], len(items[i][1])
            for begin in sorted(begins):
                low, high = max(0, begin - k), begin + size + k
                if windows[i] and low <= windows[i][-1][1] - size:
                    windows[i][-1][1] = high
                else:
                    windows[i].append([low, high])
        best: dict[int, tuple[int, int, int]] = {}
        for i, ranges in windows.items():
            item = items[i][1]
            for low, high in ranges:
                distance, end = best_match(item, found[low:high])
                if distance <= budget[i] and distance < best.get(i, (len(item),))[0]:
                    back = best_match(item[::-1], found[low:low + end][::-1])[1]
                    best[i] = (distance, low + end - back, low + end)
        return best

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        built = automaton()
        for batch in batches:
            out = [[] for _ in range(6)]
            texts = batch.column("text") if len(built) else ()
            for row, text in enumerate(texts):
                for i, (distance, start, end) in matches(text.as_py(), built).items():
                    values = (batch.column("doc_id")[row].as_py(), batch.column("text_key")[row].as_py(),
                              items[i][0], start, end, distance)
                    for column, value in zip(out, values):
                        column.append(value)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(out, [pa.int64()] * 3 + [pa.int32()] * 3)],
                ["doc_id", "text_key", "item_id", "start", "end", "distance"])

    return run


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """``docs`` without the documents in which a benchmark item occurs.

    Rows without an id are kept, as a match can't name them.
    """
    return without_documents(docs, benchmark_matches(docs, benchmark, **options).where("doc_id IS NOT NULL"))
