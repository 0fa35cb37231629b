"""Near-duplicate documents by SimHash, compared in bit slices.

Equal fingerprints are collapsed first. Two fingerprints that differ in at most
``max_bits`` bits agree in all but ``max_bits`` of ``max_bits + 3`` bit ranges,
so each fingerprint is sent to one bucket for every choice of three ranges.
Inside a bucket the fingerprints are stored as vertical bit planes; one pass
over the planes updates the distances to a whole block at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.components import connected_components
from tillstar.llm.documents import without_documents
from tillstar.llm.hashing import joined_shingle_hashes, words

ALL_BITS = 2**64 - 1
#: Buckets up to this size are compared as one block; larger ones are divided.
BLOCK_ROWS = 1024


def fingerprint(text: bytes | None, shingle_words: int = 3) -> int:
    """The 64-bit SimHash of a text; a bit is set if set in over half the shingles."""
    hashes = joined_shingle_hashes(words(text), shingle_words, 42)
    if not len(hashes):
        return 0
    set_bits = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 4096):
        part = hashes[i:i + 4096].astype(">u8").view(np.uint8).reshape(-1, 8)
        set_bits += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * set_bits > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """doc_id, text_key (tells apart texts under one id) and fingerprint (long)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(x.as_py(), shingle_words) for x in batch.column("text")],
                              np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), pa.array(prints, pa.int64())],
                ["doc_id", "text_key", "fingerprint"])

    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"),
                       F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(run, "doc_id long, text_key long, fingerprint long")


def bit_masks(max_bits: int) -> list[int]:
    """Masks such that any two values within ``max_bits`` agree under one of them."""
    n = max_bits + 3
    edges = [64 * i // n for i in range(n + 1)]
    ranges = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(ranges, 3)]


def block_links(values: np.ndarray, max_bits: int) -> Iterator[tuple[int, int]]:
    """(value, root) for the values of a block that are linked to another one.

    Rows are bits of Python integers, one integer per bit plane. Each distance
    lives in a binary counter spread over a few integers; it starts so high
    that passing ``max_bits`` overflows it. A block is left as soon as every
    counter has overflowed.
    """
    n, width = len(values), max(1, max_bits.bit_length())
    table = np.unpackbits(values.astype("<u8").view(np.uint8).reshape(n, 8), axis=1, bitorder="little")
    planes = [int.from_bytes(np.packbits(table[:, j], bitorder="little").tobytes(), "little")
              for j in range(64)]
    everyone = waiting = (1 << n) - 1
    start = 2**width - 1 - max_bits

    def near(value: int) -> int:
        counters = [everyone if start >> i & 1 else 0 for i in range(width)]
        alive = waiting
        for j, plane in enumerate(planes):
            carry = plane ^ everyone if value >> j & 1 else plane
            for i in range(width):
                counters[i], carry = counters[i] ^ carry, counters[i] & carry
            if carry:
                alive &= ~carry
                if not alive:
                    return 0
        return alive

    while waiting:
        root = (waiting & -waiting).bit_length() - 1
        waiting ^= 1 << root
        todo = [root]
        while todo and waiting:
            found = near(int(values[todo.pop()]))
            waiting ^= found
            while found:
                row = (found & -found).bit_length() - 1
                found &= found - 1
                todo.append(row)
                yield int(values[row]), int(values[root])


def bucket_links(values: np.ndarray, free: int, max_bits: int) -> Iterator[tuple[int, int]]:
    """Links within one bucket, whose values agree outside the bits of ``free``.

    A bucket larger than a block is divided by parts of its free bits, again so
    that every close pair shares a part, until blocks are small.
    """
    todo = [(values, free)]
    while todo:
        values, free = todo.pop()
        bits = [i for i in range(64) if free >> i & 1]
        if len(values) <= BLOCK_ROWS or len(bits) <= 2 * max_bits + 1:
            yield from block_links(values, max_bits)
            continue
        for k in range(max_bits + 1):
            part = sum(1 << i for i in bits[k::max_bits + 1])
            key = values & np.uint64(part)
            order = np.argsort(key, kind="stable")
            cuts = np.flatnonzero(np.diff(key[order])) + 1
            todo += [(x, free & ~part) for x in np.split(values[order], cuts) if len(x) > 1]


def fingerprint_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that join all of the distinct ``fingerprint`` values within
    ``max_bits`` of each other, directly or through others."""
    masks = bit_masks(max_bits)
    signed = [m - 2**64 if m >> 63 else m for m in masks]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []  # the bucket that may go on in the next batch
        at: tuple[int, int] | None = None
        for batch in batches:
            if not batch.num_rows:
                continue
            mask, key, value = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(3))
            cuts = np.flatnonzero((np.diff(mask) != 0) | (np.diff(key) != 0)) + 1
            found: list[tuple[int, int]] = []
            small: list[np.ndarray] = []  # buckets of two or more, compared together
            edges = [0, *cuts.tolist(), len(key)]
            many = np.flatnonzero(np.diff(edges) > 1).tolist()
            for i in sorted({0, len(edges) - 2, *many}):
                a, b = edges[i], edges[i + 1]
                name, part = (int(mask[a]), int(key[a])), value[a:b].view(np.uint64)
                if name != at:
                    found += closed(held, at, small)
                    held, at = [], name
                held.append(part)
            if small:
                found += block_links(np.unique(np.concatenate(small)), max_bits)
            yield pairs(found)
        small = []
        found = closed(held, at, small)
        if small:
            found += block_links(np.unique(np.concatenate(small)), max_bits)
        yield pairs(found)

    def closed(held: list[np.ndarray], at: tuple[int, int] | None,
               small: list[np.ndarray]) -> list[tuple[int, int]]:
        """Links of a bucket that has ended; small ones wait to fill a block."""
        found: list[tuple[int, int]] = []
        if sum(map(len, held)) < 2:
            return found
        values = np.concatenate(held)
        if len(values) > BLOCK_ROWS:
            return list(bucket_links(values, ALL_BITS & ~masks[at[0]], max_bits))
        small.append(values)
        if sum(map(len, small)) >= BLOCK_ROWS:
            found += block_links(np.unique(np.concatenate(small)), max_bits)
            small.clear()
        return found

    def pairs(found: list[tuple[int, int]]) -> pa.RecordBatch:
        table = np.array(found, np.uint64).reshape(-1, 2).view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(table[:, 0]), pa.array(table[:, 1])], ["a", "b"])

    keyed = prints.select(F.posexplode(F.array(*[
        F.col("fingerprint").bitwiseAND(F.lit(m)) for m in signed])).alias("mask", "key"),
        F.col("fingerprint").alias("value"))
    return keyed.repartition("mask", "key").sortWithinPartitions("mask", "key") \
        .mapInArrow(run, "a long, b long")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """doc_id, text_key, fingerprint (long) and component_id for every row.

    component_id is the smallest doc_id among the documents that can be reached
    by steps of at most ``max_bits`` differing bits. Texts without a word, null
    ones included, have fingerprint zero and link like any other. Rows with a
    null doc_id belong to groups but never name them; a group of only such rows
    has a null component_id. Repeated rows share their group.
    """
    prints = fingerprints(docs, shingle_words).checkpoint()
    known = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("smallest"))
    root = connected_components(fingerprint_links(known, max_bits))
    rooted = known.join(root, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "smallest", F.coalesce("component", "fingerprint").alias("root"))
    named = rooted.groupBy("root").agg(F.min("smallest").alias("component_id"))
    names = rooted.join(named, "root").select("fingerprint", "component_id")
    return prints.join(names, "fingerprint").select(
        "doc_id", "text_key", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with one document of each group: the one that names it.

    Rows that repeat the kept document's id and text stay with it; rows without
    an id stay too, as nothing tells them apart.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_bits)
    return without_documents(docs, groups.where(F.col("doc_id") != F.col("component_id")))
