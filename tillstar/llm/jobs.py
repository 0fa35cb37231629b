"""Jobs over a folder of tables: documents, labels, pages, benchmark and conversations."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm import (
    alignment,
    chat,
    contamination,
    language,
    licenses,
    lines,
    packing,
    passages,
    quality,
    simhash,
    urls,
    warc,
    whitening,
)
from tillstar.session import ensure_checkpoint_dir, new_run_dir

#: Rules of the URL job: host, path and verdict.
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
SEQUENCE_TOKENS = 1024


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def piece_model() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages as WARC, then read the archives back: one row per page
    with the size and digest of its payload and whether it revisits another."""
    path = new_run_dir(spark, "web-archive")
    warc.write_archives(_table(spark, folder, "pages"), path)
    found = warc.read_archives(spark, path)
    return found.select(
        "page_id", F.coalesce(F.length("payload"), F.col("stated_bytes")).cast("long").alias("payload_bytes"),
        F.coalesce(F.sha1("payload"), F.col("stated_digest")).alias("payload_digest"),
        "record_type", "refers_to")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text measures of all documents, and which of them the quality rules keep."""
    found = quality.document_verdicts(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
    return found.select("doc_id", *[f"measures.{c}" for c in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")], "base_failed", "kept")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document's tokens in sequences of 1024, with a checksum of the ids."""
    pieces = packing.token_pieces(_table(spark, folder, "documents"), tokenizer_file(), SEQUENCE_TOKENS)
    stored = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")).checkpoint()
    return packing.pack(stored, SEQUENCE_TOKENS)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by a model of two thirds of the labelled ones."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = language.train(docs.where(~held_out))
    return language.label_languages(docs, model).withColumn("held_out", F.coalesce(held_out, F.lit(False)))


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed, and by which rule."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return urls.judge_urls(_table(spark, folder, "pages"), rules)


def passages_in_earlier_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that an earlier document has too."""
    return passages.repeated_passages(_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents in which a benchmark item occurs, with the place and the words that differ."""
    return contamination.benchmark_matches(
        _table(spark, folder, "documents"), _table(spark, folder, "benchmark")).drop("text_key")


def license_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in documents, with the license whose wording they have."""
    return licenses.license_notices(_table(spark, folder, "documents"))


def chat_transcripts(spark: SparkSession, folder: str) -> DataFrame:
    """All conversations, repaired to a legal order of turns and rendered."""
    return chat.repaired_conversations(_table(spark, folder, "conversations"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_groups(_table(spark, folder, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings on their four leading components, each with unit variance."""
    return whitening.whiten(_table(spark, folder, "embeddings"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies match in every document."""
    return alignment.align_tokenizers(_table(spark, folder, "documents"), tokenizer_file(), piece_model())


def documents_without_frequent_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, dropped lines and a digest of the rest, without lines that ten documents have."""
    found = lines.drop_frequent_lines(_table(spark, folder, "documents"))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))
