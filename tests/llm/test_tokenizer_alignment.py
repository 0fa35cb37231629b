import hashlib
import os
import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
import sentencepiece
from tokenizers import Tokenizer

from tillstar.llm import alignment


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def spans(tokens):
    """Token number for every byte."""
    return [i for i, token in enumerate(tokens) for _ in token]


def plain_links(a, b, bytes_a, bytes_b):
    """Every pair of tokens that shares a byte, found byte by byte."""
    pairs = dict.fromkeys(zip(spans([bytes_a[i] for i in a]), spans([bytes_b[i] for i in b])))
    return [(a[i], b[j]) for i, j in pairs]


def plain_groups(a, b, bytes_a, bytes_b):
    """Number of groups and the digest of their ids, from the bytes at which tokens end."""
    ends = [{i: len(b"".join(names[t] for t in ids[:i + 1])) for i in range(len(ids))}
            for ids, names in ((a, bytes_a), (b, bytes_b))]
    groups, last = [], 0
    for end in sorted(set(ends[0].values()) & set(ends[1].values())):
        groups.append("|".join(",".join(str(ids[i]) for i, e in side.items() if last < e <= end)
                               for ids, side in zip((a, b), ends)))
        last = end
    return len(groups), hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""


def test_all_counts_against_a_byte_by_byte_version(spark, files):
    rng = random.Random(5)
    parts = ["über", "the", "naïve", "  ", "\n", "\t x", "don't", "<|endoftext|>", "日本語の文", "1234567", "🙂", "a b",
             "internationalization", "\r\n", "...", " ", "\x1c", " ", "é"]
    texts = [" ".join(rng.choices(parts, k=rng.randrange(1, 60))) for _ in range(60)]
    texts += ["".join(rng.choices(parts, k=9)) for _ in range(60)] + [" ", "\n", "no" * 500, "end "]
    texts += [None, "", "a ▁ b"] + ["the same text"] * 7
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_a string").repartition(4)
    found = {r.doc_id: r for r in alignment.align_tokenizers(docs, *files).collect()}

    a_side, b_side = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    a_side.encode_special_tokens = True
    bytes_a, bytes_b = alignment.byte_level_tokens(files[0])[1], alignment.piece_tokens(files[1])[1]
    linked, tokens = {}, {}
    for i, text, _ in rows:
        a = a_side.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = b_side.encode(text) if text else []
        if b"".join(bytes_b[t] for t in b) != f" {text}".encode():
            a = b = []
        tokens[i], linked[i] = (a, b), plain_links(a, b, bytes_a, bytes_b)
    count = Counter(pair for pairs in linked.values() for pair in pairs)
    highest = Counter()
    for (_, b), n in count.items():
        highest[b] = max(highest[b], n)
    assert len(found) == len(rows)
    for i, (a, b) in tokens.items():
        r = found[i]
        assert (r.n_a, r.n_b, r.n_links) == (len(a), len(b), len(linked[i])), texts[i]
        assert r.count_sum == sum(count[p] for p in linked[i])
        assert r.n_best == sum(count[p] == highest[p[1]] for p in linked[i])
        assert (r.n_groups, r.groups_sha256) == plain_groups(a, b, bytes_a, bytes_b)


def test_groups_are_cut_at_common_ends():
    sizes = [1, 2, 3]  # bytes of the ids 0, 1 and 2
    assert alignment.aligned_groups([0, 2, 1, 0], [1, 1, 0, 1], sizes, sizes) == [
        (4, [0, 2], [1, 1]), (7, [1, 0], [0, 1])]
    assert alignment.linked_ids([0, 2], [1, 1], sizes, sizes) == [(0, 1), (2, 1), (2, 1)]


def test_no_documents(spark, files):
    assert alignment.align_tokenizers(spark.createDataFrame([], "doc_id long, text string"), *files).count() == 0


def test_a_task_holds_one_stored_chunk_at_a_time(spark, files, tmp_path, monkeypatch):
    monkeypatch.setattr(alignment, "new_run_dir", lambda *_: str(tmp_path))
    text = "ab " * (alignment.CHUNK_LETTERS // 3 + 1)
    docs = spark.range(0, 3, 1, 1).selectExpr("id AS doc_id", f"'{text}' AS text")
    found = alignment.align_tokenizers(docs, *files).collect()
    assert len(found) == 3 and len({tuple(r)[1:] for r in found}) == 1
    stored = [pq.ParquetFile(f).metadata for f in tmp_path.glob("chunks/*.parquet")]
    assert [(m.num_rows, m.num_row_groups) for m in stored] == [(3, 3)]
