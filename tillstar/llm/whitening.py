"""Embeddings projected on their leading components and scaled to unit variance.

The components are fitted on every distinct vector, without ever forming the
covariance matrix: an iterative solver asks for products of it with a few
vectors, and each request is one pass of all tasks over the stored vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.eigen import jacobi_davidson
from tillstar.session import new_run_dir

BLOCK_BYTES = 4 << 20
SCHEMA = ("vec_id long, component int, n long, deviation long, whitened double, "
          "explained double, identity_error double")


def whiten(vectors: DataFrame, components: int = 4, scale: int = 256) -> DataFrame:
    """One row per vector (vec_id, embedding) and component, numbered from 1.

    Entries are taken as ``floor(scale * entry)``. ``n`` is the number of distinct
    vectors, on which all statistics rest; ``deviation`` is the exact sum of
    ``(n * x - total) ** 2`` over the dimensions, null if it exceeds a long;
    ``explained`` is the component's share of the variance, and
    ``identity_error`` how far the covariance of the whitened vectors is from
    the identity. Null vectors and those with null or non-finite entries are left
    out; shorter vectors count as if they went on with zeros; repeated rows are
    all returned. A direction without variance is no component, so a table with
    fewer than two distinct vectors gives no rows.
    """
    spark = vectors.sparkSession
    entries = vectors.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("entries")).where(
        F.coalesce(F.forall("entries", lambda c: ~F.isnan(c) & (F.abs(c) < float("inf"))), F.lit(False)))
    size = entries.agg(F.max(F.size("entries"))).first()[0]
    if not size:
        return spark.createDataFrame([], SCHEMA)
    scaled = entries.select("vec_id", F.concat(
        F.transform("entries", lambda c: F.floor(c * scale)),
        F.array_repeat(F.lit(0).cast("long"), F.lit(size) - F.size("entries"))).alias("x"))
    path = f"{new_run_dir(spark, 'whitening')}/distinct"
    scaled.select("x").distinct().mapInArrow(_blocks(size), "n long, block binary").write.parquet(path)
    blocks = spark.read.parquet(path)

    n = blocks.agg(F.sum("n")).first()[0]
    # Two halves of each entry, as the sum of whole ones could exceed a long.
    high, low = _summed(blocks, size, "long", lambda x: np.stack([(x >> 32).sum(0), (x & 0xFFFFFFFF).sum(0)]))
    totals = [(int(h) << 32) + int(rest) for h, rest in zip(high, low)]
    mean = np.array([t / n for t in totals])

    def product(columns: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            return centred.T @ (centred @ columns)
        return _summed(blocks, size, "double", part) / n

    variance = _summed(blocks, size, "double", lambda x: np.square(x - mean).sum(keepdims=True))[0, 0] / n
    if not variance:
        return spark.createDataFrame([], SCHEMA)
    values, axes = jacobi_davidson(product, size, components)
    used = values > 1e-12 * values[0]
    values, axes = values[used], axes[:, used] / np.sqrt(values[used])
    error = float(np.abs(axes.T @ product(axes) - np.eye(len(values))).max())
    return scaled.mapInArrow(_projected(n, totals, mean, axes, values / variance, error), SCHEMA)


def _blocks(size: int) -> Callable:
    """Packs rows of ``size`` longs into blocks of a few megabytes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = max(1, BLOCK_BYTES // (8 * size))
        for batch in batches:
            x = batch.column(0).flatten().to_numpy().reshape(-1, size)
            parts = [x[i:i + rows] for i in range(0, len(x), rows)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([len(p) for p in parts], pa.int64()),
                 pa.array([p.tobytes() for p in parts], pa.binary())], ["n", "block"])
    return run


def _summed(blocks: DataFrame, size: int, kind: str, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``part`` (a small matrix) over all blocks, added up by Spark."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for data in batch.column(0):
                found = part(np.frombuffer(data.as_buffer(), "<i8").reshape(-1, size))
                total = found if total is None else total + found
        if total is not None:
            row, column = np.indices(total.shape, np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(row.ravel()), pa.array(column.ravel()), pa.array(total.ravel())],
                ["row", "column", "value"])

    sums = blocks.select("block").mapInArrow(run, f"row int, column int, value {kind}").groupBy(
        "row", "column").agg(F.sum("value").alias("value")).toPandas()
    return sums.pivot(index="row", columns="column", values="value").to_numpy()


def _projected(n: int, totals: list[int], mean: np.ndarray, axes: np.ndarray, explained: np.ndarray,
               error: float) -> Callable:
    """Rows of SCHEMA for batches of vec_id and x."""
    def deviations(x: np.ndarray) -> list[int | None]:
        largest = n * max(int(x.max()), -int(x.min())) + max(map(abs, totals))
        exact = np.int64 if len(totals) * largest ** 2 < 2**63 else object
        found = np.square(x.astype(exact) * n - np.array(totals, exact)).sum(1)
        return [int(d) if d < 2**63 else None for d in found]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = len(explained)
        for batch in batches:
            x = batch.column(1).flatten().to_numpy().reshape(-1, len(mean))
            if not len(x):
                continue
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(np.repeat(np.arange(len(x)), count))),
                pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(x) * count, n)),
                pa.array([d for d in deviations(x) for _ in range(count)], pa.int64()),
                pa.array(((x - mean) @ axes).ravel()),
                pa.array(np.tile(explained, len(x))),
                pa.array(np.full(len(x) * count, error))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])
    return run
