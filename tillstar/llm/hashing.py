"""Words and shingle hashes of whole texts, for use inside tasks."""

from __future__ import annotations

from itertools import repeat

import numpy as np
import xxhash

#: Odd multipliers that mix positions of a shingle and permute hash values.
_MIX = np.uint64(0x9E3779B97F4A7C15)


def words(text: bytes | None) -> list[bytes]:
    """Runs of bytes other than space, tab, line and page breaks; A-Z lower-cased."""
    return (text or b"").lower().split()


def joined_shingle_hashes(tokens: list[bytes], size: int, seed: int) -> np.ndarray:
    """XXH64 of every run of ``size`` words joined by spaces.

    Fewer words give one hash of them all; no words give none.
    """
    if not tokens:
        return np.empty(0, np.uint64)
    runs = zip(*(tokens[i:] for i in range(size))) if len(tokens) >= size else [tokens]
    return np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, runs), repeat(seed)), np.uint64)


def shingle_hashes(tokens: list[bytes], size: int) -> np.ndarray:
    """A 64-bit hash of every run of ``size`` words, combined from word hashes."""
    if len(tokens) < size:
        return np.empty(0, np.uint64)
    single = np.fromiter(map(xxhash.xxh64_intdigest, tokens), np.uint64, len(tokens))
    n = len(tokens) - size + 1
    total = single[:n].copy()
    for i in range(1, size):
        total = total * _MIX + single[i:i + n]
    return permuted(total, 0)


def permuted(hashes: np.ndarray, number: int) -> np.ndarray:
    """The values under the ``number``-th of a family of bijections."""
    x = (hashes ^ np.uint64((number * 0xD1342543DE82EF95 + 0x2545F4914F6CDD1D) % 2**64)) * _MIX
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))
