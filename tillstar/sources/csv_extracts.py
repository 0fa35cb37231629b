"""Headered CSV exports, read as text with an input position per line.

Every value stays text (no schema inference: it would turn ``13:08`` into a
timestamp on today's date). Headers are normalized by name. Each line gets
``source_file`` and a ``source_line`` that follows the file's line order without
being dense. Quoted values may hold line breaks, so a file is read by one task:
export large extracts as many files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.headers import normalize_headers

def read_csv_extract(spark: SparkSession, path: str, glob: str = "*.csv") -> DataFrame:
    """All matching CSV files under ``path``; files with differing headers are an error."""
    raw = (spark.read.option("header", True).option("inferSchema", False)
           .option("enforceSchema", False).option("multiLine", True)
           .option("escape", '"').option("pathGlobFilter", glob)
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
           .csv(path))
    return normalize_headers(raw.select(
        "*", F.col("_metadata.file_path").alias("source_file"),
        F.monotonically_increasing_id().alias("source_line")))
