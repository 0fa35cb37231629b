"""Tokens of two tokenizers aligned by the bytes they stand for.

Where tokens of both end at the same byte, the two token lists are cut, which
gives the smallest groups that stand for the same bytes. Inside a group, tokens
are linked if they overlap. How often two ids are linked in the whole corpus then
tells how good each link is.

No token reaches from a word into the space after it. So texts are aligned word
by word, and a task aligns a frequent word once.

The counts of id pairs are too many to send to every task, and links are too
many to send one by one. So documents are aligned in chunks that list each pair
once: chunks send their pairs, and get the pairs' counts back.
"""

from __future__ import annotations

import hashlib
import json
import re
import uuid
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import accumulate, chain, count

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillstar.llm.packing import byte_alphabet, load_encoder
from tillstar.session import new_run_dir

#: Letters after which a chunk of documents is closed.
CHUNK_LETTERS = 4_000_000
#: Letters of aligned words that a task keeps at most, besides those of its chunk.
KEPT_LETTERS = 4_000_000
#: White space at the end of a text stays with its last word.
WORD_START = re.compile(r"(?<=\S)(?= +\S)")
#: A group of both ids and the byte at which it ends.
Group = tuple[int, list[int], list[int]]
#: Numbers of tokens (A and B), groups and links, the groups as text (None if a
#: tokenizer changes the word), and each link as a number made of both ids.
Word = tuple[int, int, int, int, str | None, tuple[int, ...]]

DOCUMENT = pa.struct([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_a", pa.int64()),
                      ("n_b", pa.int64()), ("n_groups", pa.int64()), ("n_links", pa.int64()),
                      ("groups_sha256", pa.string())])
CHUNK = pa.schema([("chunk", pa.string()), ("documents", pa.list_(DOCUMENT)),
                   ("pairs", pa.list_(pa.int64())), ("times", pa.list_(pa.int64())),
                   # Places in pairs of each word's links, words by number, and links per word.
                   ("links", pa.binary()), ("words", pa.binary()), ("sizes", pa.binary())])
CHUNK_SCHEMA = ("chunk string, documents array<struct<doc_id: long, n_words: long, n_a: long, n_b: long, "
                "n_groups: long, n_links: long, groups_sha256: string>>, pairs array<long>, times array<long>, "
                "links binary, words binary, sizes binary")
SCHEMA = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
          "groups_sha256 string")


@lru_cache
def byte_level_tokens(path: str) -> tuple[Callable[[str], list[int]], list[bytes]]:
    """The encoder of a byte-level ``tokenizers`` file, and the bytes of each id.

    The strings of special tokens are encoded like any other text.
    """
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    letters, special = byte_alphabet(), [t["content"] for t in spec["added_tokens"]]
    tokens = [b""] * (1 + max(spec["model"]["vocab"].values()))
    for token, i in spec["model"]["vocab"].items():
        tokens[i] = token.encode() if token in special else bytes(letters[c] for c in token)
    encode = load_encoder(path)

    def plain(text: str) -> list[int]:
        if not any(s in text for s in special):
            return encode(text)
        own = Tokenizer.from_file(path)  # too rare to keep a second vocabulary in memory
        own.encode_special_tokens = True
        return own.encode(text, add_special_tokens=False).ids
    return plain, tokens


@lru_cache
def piece_tokens(path: str) -> tuple[Callable[[str], list[int]], list[bytes]]:
    """The encoder of a SentencePiece model, and the bytes of each id.

    Raises ValueError if a piece goes on after a word's end, as word by word the
    model would then encode a text differently.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    if any(re.search("[^▁]▁", model.id_to_piece(i)) for i in range(model.get_piece_size())):
        raise ValueError(f"{path} has pieces of several words")
    tokens = [bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()
              for i in range(model.get_piece_size()) for piece in [model.id_to_piece(i)]]
    return model.encode, tokens


def aligned_groups(a: list[int], b: list[int], sizes_a: list[int], sizes_b: list[int]) -> list[Group]:
    """Both id lists, cut wherever a token of each ends at the same byte.

    ``sizes_a`` and ``sizes_b`` have the bytes of each id; both lists must stand
    for the same bytes.
    """
    ends_a = dict(zip(accumulate(map(sizes_a.__getitem__, a)), count(1)))
    ends_b = dict(zip(accumulate(map(sizes_b.__getitem__, b)), count(1)))
    groups, i, j = [], 0, 0
    for end in sorted(ends_a.keys() & ends_b.keys()):
        to_i, to_j = ends_a[end], ends_b[end]
        groups.append((end, a[i:to_i], b[j:to_j]))
        i, j = to_i, to_j
    return groups


def linked_ids(a: list[int], b: list[int], sizes_a: list[int], sizes_b: list[int]) -> list[tuple[int, int]]:
    """The ids of every two tokens of a group that share a byte."""
    if len(a) == 1 or len(b) == 1:  # a token that spans the group meets all others
        return [(x, y) for x in a for y in b]
    links, i, j = [(a[0], b[0])], 0, 0
    end_a, end_b = sizes_a[a[0]], sizes_b[b[0]]
    while end_a != end_b:  # only the last tokens of a group end together
        if end_a < end_b:
            i += 1
            end_a += sizes_a[a[i]]
        else:
            j += 1
            end_b += sizes_b[b[j]]
        links.append((a[i], b[j]))
    return links


def align_tokenizers(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """Per document (doc_id, text): tokens, groups, links and how good the links are.

    ``byte_level`` names a ``tokenizers`` file (A), ``pieces`` a SentencePiece model
    (B). Both encode the text with a space before it. ``n_best`` counts the links
    whose id pair is linked most often among the pairs of its B id, ties included;
    ``count_sum`` adds up how often the pair of each link is linked. Texts that are
    null or empty, or that a tokenizer changes, have no tokens: zeros and an empty
    digest. An empty table gives no rows; repeated rows count each time.
    """
    spark = docs.sparkSession
    path = f"{new_run_dir(spark, 'alignment')}/chunks"
    docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        _chunks(byte_level, pieces), CHUNK_SCHEMA).write.option(
        # A chunk has several MB, so a task must not hold as many as it does of ordinary rows.
        "parquet.block.row.count.limit", 1).parquet(path)
    chunks = spark.read.parquet(path)

    totals = chunks.select(F.explode(F.arrays_zip("pairs", "times")).alias("p")).groupBy(
        F.col("p.pairs").alias("pair")).agg(F.sum("p.times").alias("count"))
    # One B id meets at most as many others as the other vocabulary has.
    same_b = Window.partitionBy(F.expr("pair & 4294967295"))
    rated = totals.withColumn("best", F.col("count") == F.max("count").over(same_b))
    answers = chunks.select("chunk", F.posexplode("pairs").alias("place", "pair")).join(rated, "pair").select(
        "chunk", "place", "count", "best")
    documents = spark.read.parquet(path).drop("pairs", "times")
    return documents.groupBy("chunk").cogroup(
        answers.groupBy("chunk")).applyInArrow(_scored, SCHEMA)


def word_aligner(byte_level: str, pieces: str) -> Callable[[list[str]], list[Word]]:
    """Aligns words with the white space before them, which may follow each other in a text."""
    encode_a, tokens_a = byte_level_tokens(byte_level)
    encode_b, tokens_b = piece_tokens(pieces)
    sizes_a, sizes_b = list(map(len, tokens_a)), list(map(len, tokens_b))

    def align(words: list[str]) -> list[Word]:
        text = "".join(words)
        a, b = encode_a(text), encode_b(text[1:])  # the model puts a space before it
        if not b"".join(map(tokens_a.__getitem__, a)) == b"".join(map(tokens_b.__getitem__, b)) == text.encode():
            return [w for word in words for w in align([word])] if words[1:] else [(0, 0, 0, 0, None, ())]
        found, written, links, n_a, n_b = [], [], [], 0, 0
        ends = accumulate(len(word.encode()) for word in words)
        word_end = next(ends)
        for end, x, y in aligned_groups(a, b, sizes_a, sizes_b):
            n_a += len(x)
            n_b += len(y)
            if len(x) == len(y) == 1:  # most groups; written out, since this is the bulk of the work
                written.append(f"{x[0]}|{y[0]}")
                links.append(x[0] << 32 | y[0])
            else:
                written.append(f"{','.join(map(str, x))}|{','.join(map(str, y))}")
                links += [i << 32 | j for i, j in linked_ids(x, y, sizes_a, sizes_b)]
            if end == word_end:
                found.append((n_a, n_b, len(written), len(links), ";".join(written), tuple(links)))
                written, links, n_a, n_b, word_end = [], [], 0, 0, next(ends, 0)
        return found

    return align


def _chunks(byte_level: str, pieces: str) -> Callable:
    """Aligns documents and gathers them in rows of CHUNK."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        align = word_aligner(byte_level, pieces)
        known: dict[str, Word] = {}
        kept = letters = 0
        # Of the chunk: words by number, the words of all documents, and the documents.
        numbers: dict[str, int] = {}
        words: list[Word] = []
        used: list[int] = []
        rows: list[tuple[int, int, str]] = []
        for batch in batches:
            for doc, value in zip(batch.column(0), batch.column(1)):
                text = value.as_py()
                parts = WORD_START.split(f" {text}") if text else []
                new = [word for word in dict.fromkeys(parts) if word not in numbers]
                unknown = [word for word in new if word not in known]
                if unknown:
                    known.update(zip(unknown, align(unknown)))
                    kept += sum(map(len, unknown))
                for word in new:
                    numbers[word] = len(words)
                    words.append(known[word])
                if kept > KEPT_LETTERS:
                    known, kept = {}, 0
                found = list(map(numbers.__getitem__, parts))
                written = [words[i][4] for i in found]
                if None in written:
                    found = []
                used += found
                rows.append((doc.as_py(), len(found), hashlib.sha256(
                    ";".join(written).encode()).hexdigest() if found else ""))
                letters += len(text or "")
                if letters > CHUNK_LETTERS:
                    yield _chunk(words, rows, used)
                    numbers, words, used, rows, letters = {}, [], [], [], 0
        if rows:
            yield _chunk(words, rows, used)
    return run


def _chunk(words: list[Word], rows: list[tuple[int, int, str]], numbers: list[int]) -> pa.RecordBatch:
    """A row of CHUNK for documents (doc_id, n_words, digest) and the numbers of their words."""
    used = np.array(numbers, np.int32)
    counts = np.array([word[:4] for word in words], np.int64).reshape(-1, 4)
    linked = np.fromiter(chain.from_iterable(word[5] for word in words), np.int64)
    pairs, links = np.unique(linked, return_inverse=True)
    times = np.zeros(len(pairs), np.int64)
    np.add.at(times, links, np.repeat(np.bincount(used, minlength=len(counts)), counts[:, 3]))
    sums = _summed(counts[used], np.array([row[1] for row in rows]))
    documents = [dict(zip(DOCUMENT.names, (doc, n_words, *map(int, n), digest)))
                 for (doc, n_words, digest), n in zip(rows, sums)]
    return pa.RecordBatch.from_pylist([{
        "chunk": uuid.uuid4().hex, "documents": documents, "pairs": pairs, "times": times,
        "links": links.astype("<i4").tobytes(), "words": used.tobytes(),
        "sizes": counts[:, 3].astype("<i4").tobytes()}], CHUNK)


def _summed(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sums of consecutive stretches of ``values``, which have these sizes."""
    running = np.concatenate([np.zeros((1, *values.shape[1:]), np.int64), np.cumsum(values, 0)])
    ends = np.cumsum(sizes)
    return running[ends] - running[ends - sizes]


def _scored(chunk: pa.Table, answers: pa.Table) -> pa.Table:
    """The documents of a chunk with the counts of their links."""
    scores = np.zeros((len(answers), 2), np.int64)
    scores[answers["place"].to_numpy()] = np.column_stack(
        [answers["best"].to_numpy(), answers["count"].to_numpy()])
    links, words, sizes = (np.frombuffer(chunk[c][0].as_buffer(), "<i4") for c in ("links", "words", "sizes"))
    documents = pa.Table.from_pylist(chunk["documents"][0].as_py(), pa.schema(DOCUMENT))
    found = _summed(_summed(scores[links], sizes)[words], documents["n_words"].to_numpy())
    return documents.append_column("n_best", pa.array(found[:, 0])).append_column(
        "count_sum", pa.array(found[:, 1])).select(
        ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])
