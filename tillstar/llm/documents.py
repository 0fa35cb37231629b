"""Whole rows of documents picked by id and text, whatever other columns they have."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def whole_rows(docs: DataFrame) -> DataFrame:
    """Each row as a single column ``document``, so that no name can clash in a join."""
    return docs.select(F.struct("*").alias("document"))


def same_document(text_key: Column) -> Column:
    """Whether a row of ``whole_rows`` has the other side's ``doc_id`` and text hash."""
    return F.col("document.doc_id").eqNullSafe(F.col("doc_id")) & (text_key == F.col("text_key"))


def without_documents(docs: DataFrame, gone: DataFrame) -> DataFrame:
    """``docs`` without the rows that ``gone`` names by doc_id and text_key (xxhash64 of the text)."""
    named = gone.select("doc_id", "text_key").distinct()
    return whole_rows(docs).join(named, same_document(F.xxhash64("document.text")), "left_anti").select("document.*")
