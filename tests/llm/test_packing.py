import os
import random
import zlib
from collections import Counter, defaultdict

import pytest
from tokenizers import Tokenizer

from tillstar.llm import packing


@pytest.mark.parametrize("seed", range(6))
def test_plans_use_every_piece_once(seed):
    rng = random.Random(seed)
    counts = dict(Counter(rng.randrange(1, 101) for _ in range(rng.choice([5, 60, 3000]))))
    plan = packing.pack_lengths(counts, 100)
    used = Counter()
    for times, filling in plan:
        assert sum(filling) <= 100
        for length in filling:
            used[length] += times
    assert used == counts
    bound = -(-sum(n * c for n, c in counts.items()) // 100)
    assert sum(t for t, _ in plan) <= 1.05 * bound + 2


def plain_best_fit(pieces, capacity):
    """Sequences used if each piece, longest first, goes where it fits tightest."""
    left = []
    for piece in sorted(pieces, reverse=True):
        space = min((s for s in left if s >= piece), default=capacity)
        if space in left and space >= piece and any(s >= piece for s in left):
            left.remove(space)
        left.append(space - piece)
    return len(left)


@pytest.mark.parametrize("seed", range(30))
def test_never_more_sequences_than_plain_best_fit(seed):
    rng = random.Random(seed)
    pieces = [min(100, int(rng.paretovariate(0.7)) * rng.randrange(1, 9)) for _ in range(rng.choice([9, 80, 900]))]
    plain, counts = plain_best_fit(pieces, 100), Counter(pieces)
    assert sum(times for times, _ in packing.best_fit(counts, 100)) == plain
    assert sum(times for times, _ in packing.pack_lengths(counts, 100)) <= plain


def test_a_perfect_plan_is_found():
    # Best fit alone needs three sequences here.
    assert sum(t for t, _ in packing.pack_lengths({6: 1, 5: 1, 4: 1, 3: 1, 2: 1}, 10)) == 2


def test_packed_tokens_are_those_of_the_documents(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [None, "", "short one", "It's <|endoftext|> café\n\n  x", "many words here " * 900] + ["abc def"] * 40
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, length int")
    pieces = packing.token_pieces(docs, path, 128).checkpoint()
    ids, sequences = defaultdict(bytes), defaultdict(list)
    for r in sorted(packing.pack(pieces, 128).collect(), key=lambda r: (r.doc_id, r.piece)):
        assert r.start * 4 == len(ids[r.doc_id]) and r.length * 4 == len(r.ids)
        ids[r.doc_id] += bytes(r.ids)
        sequences[r.sequence_id].append((r.offset, r.length))
    own = Tokenizer.from_file(path)
    for i, t in enumerate(texts):
        plain = [*own.encode(t or "", add_special_tokens=False).ids, 2]
        assert zlib.crc32(ids[i]) == zlib.crc32(b"".join(x.to_bytes(4, "little") for x in plain))
    for parts in sequences.values():
        ends = 0
        for offset, length in sorted(parts):
            assert offset == ends
            ends += length
        assert ends <= 128
    assert packing.pack(pieces.limit(0), 128).count() == 0
