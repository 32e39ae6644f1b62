"""Whitening against numpy's eigenvectors of the whole covariance."""

import numpy as np
import pytest

from tillroll.llm import whitening

VECTORS = "vec_id long, embedding array<float>, label int"


@pytest.mark.parametrize("size, rank", [(5, 5), (60, 60), (200, 200), (80, 6)])
def test_eigenpairs_reach_double_precision(size, rank):
    rng = np.random.default_rng(size)
    factor = rng.normal(size=(size, rank)) * np.geomspace(1, 0.01, rank)
    matrix = factor @ factor.T
    values, vectors = whitening.leading_eigenpairs(lambda block: matrix @ block, size, 8)
    expected = np.linalg.eigvalsh(matrix)[::-1][: len(values)]
    assert len(values) == min(8, size) and np.allclose(values, expected, rtol=0, atol=1e-13 * expected[0])
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-12 * expected[0]
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-13


def test_equal_eigenvalues_are_all_found():
    matrix = np.diag([5.0] * 10 + [2.0] * 90)
    values, _ = whitening.leading_eigenpairs(lambda block: matrix @ block, 100, 12)
    assert np.allclose(values, [5.0] * 10 + [2.0] * 2, atol=1e-12)


def test_whitened_vectors_equal_a_plain_version(spark):
    rng = np.random.default_rng(3)
    values = (rng.normal(size=(400, 40)) * np.geomspace(2, 0.1, 40) + 1).astype(np.float32)
    rows = [(i, v.tolist(), 1) for i, v in enumerate(values)]
    broken = [(-1, None, 1), (-2, [None] + [0.5] * 39, 1), (-3, [float("nan")] * 40, None), (-4, [float("inf")] * 40, 2), (-5, [1.0, 2.0], 2)]
    table = spark.createDataFrame(rows + broken, VECTORS).repartition(3)
    result = whitening.whiten_vectors(table).toPandas().sort_values(["vec_id", "component"])
    x = np.floor(values.astype(float) * 64).astype(int) + 1_000_000
    n, centred = len(x), x - x.mean(axis=0)
    variances, vectors = np.linalg.eigh(centred.T @ centred / n)
    variances, vectors = variances[::-1][:32], vectors[:, ::-1][:, :32]
    assert len(result) == n * 32 and set(result.n) == {n}
    deviation = [sum((n * int(a) - int(s)) ** 2 for a, s in zip(v, x.sum(axis=0))) for v in x]
    assert result.deviation.tolist() == np.repeat(deviation, 32).tolist()
    found, expected = result.whitened.to_numpy().reshape(n, 32), centred @ vectors / np.sqrt(variances)
    assert np.allclose(np.abs(found), np.abs(expected), atol=1e-8)
    assert np.allclose(result.explained[:32], variances / np.trace(centred.T @ centred / n), rtol=1e-10)
    assert result.identity_error.nunique() == 1 and result.identity_error.iloc[0] < 1e-10


def test_deviations_beyond_a_long_are_null():
    fitted = whitening.Whitening(10**9, [5 * 10**9, 0], *[np.empty(0)] * 3)
    assert fitted.deviations(np.array([[5, 1], [5, 10], [7, 0]])) == [10**18, None, 4 * 10**18]


def test_vectors_without_variance(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0], 1), (2, [1.0, 2.0], 1), (3, None, 1)], VECTORS)
    assert whitening.whiten_vectors(table).count() == 0
    assert whitening.whiten_vectors(table.where("vec_id = 3")).count() == 0
    assert whitening.whiten_vectors(table.limit(0)).count() == 0
    line = spark.createDataFrame([(i, [float(i), 2.0], 1) for i in range(3)], VECTORS)
    assert {r.component for r in whitening.whiten_vectors(line).collect()} == {1}
