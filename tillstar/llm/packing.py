"""Documents packed into token sequences of a fixed length, with little waste.

Only the lengths of pieces matter for packing, and there are at most as many
different lengths as a sequence has tokens. So the plan is made for a histogram
of lengths, whatever the size of the corpus, and says how often each filling is
used; the pieces then take their places in parallel.

The plan is bin completion: around the largest piece left, the undominated
fillings of the remaining space are tried, tightest first. The best-fit plan is
the one to beat, and a branch is left once its waste rules out fewer sequences.
"""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

Filling = tuple[int, ...]


def byte_alphabet() -> dict[str, int]:
    """The printable characters that byte-level vocabularies use for bytes."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@lru_cache
def load_encoder(path: str) -> Callable[[str], list[int]]:
    """The encoder of a ``tokenizers`` file, without added special tokens.

    Byte-level BPE files whose ids follow the order of their merges are run by
    tiktoken, which gives the same ids several times faster.
    """
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    vocab = spec["model"].get("vocab", {})
    merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"].get("merges", [])]
    plain = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
    if not (spec["model"]["type"] == "BPE" and spec["normalizer"] is None
            and plain.items() <= (spec["pre_tokenizer"] or {}).items()
            and all(vocab.get(a + b) == 256 + i for i, (a, b) in enumerate(merges))):
        own = Tokenizer.from_file(path)
        return lambda text: own.encode(text, add_special_tokens=False).ids
    letters, special = byte_alphabet(), [t["content"] for t in spec["added_tokens"]]
    quick = tiktoken.Encoding(
        "own", special_tokens={}, mergeable_ranks={
            bytes(letters[c] for c in token): i for token, i in vocab.items() if token not in special},
        pat_str=r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s")

    def encode(text: str) -> list[int]:
        if any(s in text for s in special):  # too rare to keep a second vocabulary in memory
            return Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
        return quick.encode_ordinary(text)
    return encode


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """doc_id, piece, start, length and ids (32-bit little-endian) of all pieces.

    A document is its ids and ``end_id``; a null text is empty. Documents longer
    than ``capacity`` are cut so that all pieces but the first are full.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_encoder(tokenizer)
        for batch in batches:
            rows: list[tuple[int, int, int, int, bytes]] = []
            for doc, text in zip(batch.column("doc_id"), batch.column("text")):
                ids = np.array([*encode(text.as_py() or ""), end_id], "<u4")
                first = len(ids) % capacity or capacity
                edges = [0, *range(first, len(ids) + 1, capacity)]
                rows += [(doc.as_py(), i, a, b - a, ids[a:b].tobytes())
                         for i, (a, b) in enumerate(zip(edges, edges[1:]))]
                if len(rows) > 2_000:
                    yield table(rows)
                    rows = []
            yield table(rows)

    def table(rows: list) -> pa.RecordBatch:
        columns = list(zip(*rows)) or [()] * 5
        types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                          ["doc_id", "piece", "start", "length", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids binary")


def fillings(counts: dict[int, int], space: int, most: int, width: int = 3) -> list[Filling]:
    """Undominated fillings of ``space``: tightest first, at most ``width``.

    ``counts`` has what is left of each length. A filling is dominated if a
    longer piece could take the place of one of its pieces; such fillings are
    never built, as each place takes the longest piece that fits, or the next
    shorter ones in turn. Up to ``most`` of them are looked at.
    """
    lengths = sorted((n for n, c in counts.items() if c > 0 and n <= space), reverse=True)
    found: list[tuple[int, Filling]] = []
    seen = 0
    todo: list[tuple[int, int, Filling]] = [(0, space, ())]
    while todo and seen < most:
        i, left, chosen = todo.pop()
        while i < len(lengths) and (lengths[i] > left or chosen.count(lengths[i]) >= counts[lengths[i]]):
            i += 1
        if i == len(lengths):
            seen += 1
            found.append((left, chosen))
            if left == 0 and sum(1 for waste, _ in found if waste == 0) >= width:
                break
            continue
        todo.append((i + 1, left, chosen))  # without this length, after all with it
        todo.append((i, left - lengths[i], (*chosen, lengths[i])))
    found = sorted(found, key=lambda x: (x[0], len(x[1])))[:4 * width]
    tight = [x for x in found if not any(_dominates(y[1], x[1]) for y in found if y[0] < x[0])]
    return [chosen for _, chosen in tight[:width]]


def _dominates(one: Filling, other: Filling) -> bool:
    """Whether ``one`` has for each piece of ``other`` one as long or longer."""
    a, b = sorted(one, reverse=True), sorted(other, reverse=True)
    return len(a) >= len(b) and all(x >= y for x, y in zip(a, b))


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, Filling]]:
    """(times, filling) of best-fit decreasing: the longest pieces first, each where it fits tightest.

    Sequences with the same pieces are handled together, whatever their number.
    """
    plan: dict[int, Counter[Filling]] = defaultdict(Counter)  # by the space left
    for length in sorted(counts, reverse=True):
        left = counts[length]

        def fill(space: int, filling: Filling, times: int, each: int) -> int:
            """Put ``each`` pieces in so many sequences; returns how many pieces that were."""
            if filling:
                plan[space][filling] -= times
                if not plan[space][filling]:
                    del plan[space][filling]
            plan[space - each * length][filling + (length,) * each] += times
            return times * each

        for space in sorted(s for s in plan if s >= length) + [capacity]:
            # With a piece in it, a sequence is the tightest for the next one too.
            each = space // length
            if not left:
                break
            for filling, times in list(plan[space].items()) if space < capacity else [((), left)]:
                full = min(times, left // each)
                if full:
                    left -= fill(space, filling, full, each)
                if left and full < times:  # the last pieces fill one more sequence in part
                    left -= fill(space, filling, 1, left)
    return [(times, filling) for same in plan.values() for filling, times in same.items()]


def pack_lengths(counts: dict[int, int], capacity: int, nodes: int = 4_000,
                 most: int = 400) -> list[tuple[int, Filling]]:
    """(times, filling) such that every length is used as often as counted.

    The search starts from the best-fit plan and only replaces it by a better one.
    A filling is used as often as the counts allow before the next is chosen,
    so the plan stays short for any counts. The search ends at the lower bound
    (all tokens, rounded up to whole sequences) or after ``nodes`` steps.
    """
    total = sum(n * c for n, c in counts.items())
    bound = -(-total // capacity)
    best = best_fit(counts, capacity)
    fewest = sum(times for times, _ in best)
    # Each entry: what is left, sequences used, space wasted, the plan so far.
    todo = [({n: c for n, c in counts.items() if c > 0}, 0, 0, ())]
    while todo and fewest > bound and nodes > 0:
        nodes -= 1
        left, used, waste, plan = todo.pop()
        if -(-(total + waste) // capacity) >= fewest:
            continue
        if not left:
            best, fewest = _unrolled(plan), used
            continue
        largest = max(left)
        rest = left | {largest: left[largest] - 1}
        branches = []
        for more in fillings(rest, capacity - largest, most):
            chosen = (largest, *more)
            times = min(left[n] // chosen.count(n) for n in set(chosen))
            after = {n: c - times * chosen.count(n) for n, c in left.items() if c > times * chosen.count(n)}
            branches.append((after, used + times, waste + times * (capacity - sum(chosen)),
                             (plan, times, chosen)))
        todo += branches[::-1]
    return best


def _unrolled(plan: tuple) -> list[tuple[int, Filling]]:
    steps = []
    while plan:
        plan, times, chosen = plan
        steps.append((times, chosen))
    return steps[::-1]


def places(plan: list[tuple[int, Filling]]) -> list[tuple[int, int, int, int, int, int]]:
    """(length, from, to, each, first_sequence, first_offset) for ranges of pieces.

    The pieces of one length, numbered from 0, take these ranges in turn, with
    ``each`` of them side by side in every sequence.
    """
    taken: dict[int, int] = {}
    rows, sequence = [], 0
    for times, filling in plan:
        offset = 0
        for length in sorted(set(filling), reverse=True):
            each = filling.count(length)
            begin = taken.get(length, 0)
            taken[length] = begin + each * times
            rows.append((length, begin, taken[length], each, sequence, offset))
            offset += each * length
        sequence += times
    return rows


def pack(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Add sequence_id and offset to pieces (doc_id, piece, length, ...).

    The pieces of one length are numbered in blocks, so that a frequent length
    is spread over many tasks. ``pieces`` is read twice and should be stored.
    An empty table stays empty; repeated rows are packed like any others.
    """
    spark = pieces.sparkSession
    parts = max(64, int(spark.conf.get("spark.sql.shuffle.partitions")))
    numbered = pieces.withColumn("_block", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(parts)))
    blocks = numbered.groupBy("length", "_block").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    counts = {r["length"]: r["n"] for r in blocks.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    before = blocks.select("length", "_block", (F.sum("n").over(
        Window.partitionBy("length").orderBy("_block")) - F.col("n")).alias("_before"))
    ranked = numbered.join(before, ["length", "_block"]).withColumn(
        "_rank", F.col("_before") - 1 + F.row_number().over(
            Window.partitionBy("length", "_block").orderBy("doc_id", "piece")))
    # A few ranges per length, whatever the number of pieces.
    table = spark.createDataFrame(
        places(pack_lengths(counts, capacity)),
        "length long, _low long, _high long, _each long, _sequence long, _offset long")
    inside = F.col("_rank") - F.col("_low")
    return ranked.join(F.broadcast(table), "length").where("_rank >= _low and _rank < _high").select(
        *pieces.columns, (F.col("_sequence") + F.floor(inside / F.col("_each"))).alias("sequence_id"),
        (F.col("_offset") + inside % F.col("_each") * F.col("length")).alias("offset"))
