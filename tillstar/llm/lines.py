"""Lines that stand in many documents, found by an index of line hashes and dropped.

The index takes documents batch by batch and consists of runs: tables of line
hashes in sorted order, each with the number of documents that have the line. A
new batch is merged against the runs first, which takes out lines already known
to be frequent. What is left becomes a run of the lowest level, and when a level
is full, its runs are merged into one of the next.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.session import new_run_dir

WHITE_SPACE = " \t\n\x0b\x0c\r"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: A line's hash: two independent ones, as 64 bits alone could meet by chance.
HASH = ["line", "check"]


def text_lines(text: Column) -> Column:
    """The lines of a text; a null one is a single empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_hashes(text: Column) -> Column:
    """For each line the hash of its key; null for blank lines.

    The key leaves out white space at both ends and has A-Z in lower case.
    """
    def key(line: Column) -> Column:
        # lower() changes other letters too, so it serves lines without them.
        return F.when(F.octet_length(line) == F.char_length(line), F.lower(line)).otherwise(
            F.translate(line, CAPITALS, SMALL))

    def hashed(line: Column) -> Column:
        return F.when(line != "", F.struct(F.xxhash64(line).alias("line"), F.hash(line).alias("check")))

    stripped = F.transform(text_lines(text), lambda line: F.btrim(line, F.lit(WHITE_SPACE)))
    return F.transform(F.transform(stripped, key), hashed)


class LineIndex:
    """Line hashes with their numbers of documents, in a folder of sorted runs."""

    def __init__(self, spark: SparkSession, folder: str, least: int = 10, fan_in: int = 4):
        self.spark, self.folder, self.least, self.fan_in = spark, folder, least, fan_in
        self.levels: list[list[str]] = [[]]
        self._written = 0

    def add(self, counts: DataFrame) -> None:
        """Add a batch: its line hashes with their numbers of documents.

        Lines known to be frequent are left out; no line is lost, as they stay so.
        """
        runs = self._runs()
        if runs:
            counts = counts.join(self._frequent(runs).hint("merge"), HASH, "left_anti")
        self.levels[0].append(self._write(counts))
        for level, full in enumerate(self.levels):
            if len(full) < self.fan_in:
                break
            if level + 1 == len(self.levels):
                self.levels.append([])
            self.levels[level] = []
            self.levels[level + 1].append(self._merged(full))

    def frequent_lines(self) -> DataFrame:
        """Hashes of the lines that ``least`` documents or more have."""
        runs = self._runs()
        if len(runs) > 1:
            runs = [self._merged(runs)]
            self.levels = [[] for _ in self.levels[1:]] + [runs]
        return self._frequent(runs)

    def _runs(self) -> list[str]:
        return [run for level in self.levels for run in level]

    def _frequent(self, runs: list[str]) -> DataFrame:
        return self.spark.read.parquet(*runs).where(F.col("documents") >= self.least).select(*HASH)

    def _merged(self, runs: list[str]) -> str:
        return self._write(self.spark.read.parquet(*runs).groupBy(*HASH).agg(
            F.sum("documents").alias("documents")))

    def _write(self, counts: DataFrame) -> str:
        self._written += 1
        path = f"{self.folder}/run-{self._written}"
        counts.select(*HASH, "documents").sortWithinPartitions(*HASH).write.parquet(path)
        return path


def drop_frequent_lines(docs: DataFrame, least: int = 10, batches: int = 8) -> DataFrame:
    """Documents (doc_id, text) without the lines that ``least`` rows or more have.

    Adds n_lines, n_dropped and kept_text to the columns doc_id and text. Lines are
    equal if only white space at their ends or the case of A-Z differs; blank ones
    stay. Every row counts as a document of its own, also a repeated one. A null or
    empty text has one empty line; an empty table gives no rows.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "line-runs")
    docs = docs.select("doc_id", "text")
    # Counted per task before the shuffle, so a line in every document is no hot key.
    docs.select(F.pmod(F.xxhash64("doc_id"), F.lit(batches)).alias("batch"),
                F.explode(F.array_distinct(line_hashes(F.col("text")))).alias("hash")).where(
        "hash IS NOT NULL").groupBy("batch", "hash.line", "hash.check").agg(
        F.count(F.lit(1)).alias("documents")).write.parquet(f"{folder}/batches")
    index = LineIndex(spark, folder, least)
    staged = spark.read.parquet(f"{folder}/batches")
    for batch in range(batches):
        index.add(staged.where(F.col("batch") == batch))

    # A text is part of the key, in case a doc_id stands for several.
    key = [F.col("doc_id").alias("_doc"), F.xxhash64("text").alias("_text")]
    dropped = docs.select(*key, F.posexplode(line_hashes(F.col("text"))).alias("place", "hash")).select(
        "_doc", "_text", "place", "hash.*").join(index.frequent_lines(), HASH).groupBy("_doc", "_text").agg(
        F.array_sort(F.collect_set("place")).alias("_dropped"))
    joined = docs.join(dropped, F.col("doc_id").eqNullSafe(F.col("_doc"))
                       & (F.xxhash64("text") == F.col("_text")), "left")
    gaps = F.coalesce("_dropped", F.array().cast("array<int>"))
    return joined.select("doc_id", "text", gaps.alias("_dropped")).select(
        "doc_id", "text", F.size(text_lines(F.col("text"))).cast("long").alias("n_lines"),
        F.size("_dropped").cast("long").alias("n_dropped"),
        _without(F.col("text"), F.col("_dropped")).alias("kept_text"))


def _without(text: Column, places: Column) -> Column:
    """The text without the lines at ``places`` (sorted), as the stretches between them."""
    def stretches(lines: Column) -> Column:
        return F.flatten(F.zip_with(
            F.concat(F.array(F.lit(-1)), places), F.concat(places, F.array(F.size(lines))),
            lambda before, after: F.slice(lines, before + 2, after - before - 1)))

    # Bound to a variable, so that the text is split once and not for each stretch.
    split_once = F.transform(F.array(text_lines(text)), stretches)
    return F.when(F.size(places) == 0, F.coalesce(text, F.lit(""))).otherwise(
        F.array_join(split_once[0], "\n"))
