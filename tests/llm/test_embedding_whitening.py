import math
import random

import numpy as np
import pytest

from tillstar.llm.eigen import jacobi_davidson
from tillstar.llm.whitening import whiten


@pytest.mark.parametrize("size, rank", [(3, 3), (40, 40), (40, 2), (200, 200)])
def test_eigenvectors_match_a_full_decomposition(size, rank):
    rows = np.random.default_rng(size).standard_normal((rank + 3 if rank < size else 900, size))
    matrix = rows.T @ rows / len(rows)
    values, vectors = jacobi_davidson(lambda x: matrix @ x, size, 4)
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:4], atol=1e-12 * values[0])
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-12 * values[0])
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)


def test_equal_eigenvalues_are_all_found():
    values, _ = jacobi_davidson(lambda x: np.diag([5.0, 5, 5, 2, 1, 1, 0, 0]) @ x, 8, 4)
    assert np.allclose(values, [5, 5, 5, 2])


def test_whitened_vectors_against_plain_numpy(spark):
    rng = random.Random(3)
    rows = [(i, [rng.gauss(0, 1 + d) for d in range(9)], "x") for i in range(80)]
    rows += [(200 + i, rows[0][1], "copy") for i in range(30)] + [(None, rows[1][1], "no id")]
    odd = [(300, None, "x"), (301, [1.0, None], "x"), (302, [math.nan] * 9, "x"), (303, [math.inf] * 9, "x")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, n string").repartition(5)
    found = whiten(table).collect()
    assert len(found) == 4 * len(rows)

    x = {i: np.floor(256 * np.float32(v).astype(float)).astype(int) for i, v, _ in rows}
    fit = np.unique(list(x.values()), axis=0)
    n, total = len(fit), fit.sum(0)
    covariance = np.cov(fit.T, bias=True)
    values, axes = np.linalg.eigh(covariance)
    for r in found:
        axis, value = axes[:, -r.component], values[-r.component]
        assert abs(abs(r.whitened) - abs((x[r.vec_id] - total / n) @ axis) / math.sqrt(value)) < 1e-9
        assert r.n == n and r.deviation == sum((n * x[r.vec_id] - total) ** 2)
        assert math.isclose(r.explained, value / np.trace(covariance), rel_tol=1e-9)
        assert r.identity_error < 1e-9


def test_short_vectors_go_on_with_zeros_and_huge_deviations_are_null(spark):
    rows = [(1, [1.0]), (2, [1.0, 0.0]), (3, [1e13, 2.0]), (4, [])]
    found = whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    by_id = {r.vec_id: r for r in found if r.component == 1}
    assert by_id[1].whitened == by_id[2].whitened and by_id[1].n == 3
    assert by_id[3].deviation is None


def test_without_variance_there_are_no_components(spark):
    schema = "vec_id long, embedding array<float>"
    assert whiten(spark.createDataFrame([], schema)).count() == 0
    assert whiten(spark.createDataFrame([(1, None)], schema)).count() == 0
    assert whiten(spark.createDataFrame([(1, [1.0, 2.0])] * 3, schema)).count() == 0
