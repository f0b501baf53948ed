"""Whitening against the plain eigenvectors of small covariance matrices."""

from __future__ import annotations

import numpy as np
import pytest

from stationrank.llm import whitening
from stationrank.llm.bidiagonal import leading_directions

VECTORS = "vec_id long, embedding array<float>, whitened string, x string"


def vectors(spark, rows):
    """An embeddings table with further columns whose names the operator uses itself."""
    return spark.createDataFrame([(i, v, "w", "x") for i, v in enumerate(rows)], VECTORS)


def matrices():
    rng = np.random.default_rng(5)
    yield "random", rng.normal(size=(30, 30))
    repeated = rng.normal(size=(12, 12))
    repeated[:, 3], repeated[:, 4] = 0, repeated[:, 5]
    yield "constant and equal columns", repeated
    yield "equal values", np.eye(9)
    yield "few rows", np.vstack([rng.normal(size=(3, 8)), np.zeros((5, 8))])
    yield "close pairs", np.diag(np.abs(np.arange(-10.0, 11))) + np.diag(np.ones(20), 1)
    yield "one column", np.array([[3.0]])
    yield "nothing", np.zeros((4, 4))


@pytest.mark.parametrize(("name", "matrix"), list(matrices()), ids=lambda x: x if isinstance(x, str) else "")
def test_directions_are_singular_vectors(name, matrix):
    values, found = leading_directions(matrix, 30)
    expected = np.linalg.svd(matrix, compute_uv=False) ** 2
    expected = expected[expected > 1e-20 * max(expected[0], 1e-300)]
    assert len(values) == len(expected) and np.allclose(values, expected, rtol=1e-9)
    assert np.allclose(found.T @ found, np.eye(len(values)), atol=1e-9)
    assert np.allclose(matrix.T @ (matrix @ found), found * values, atol=1e-10 * max([1, *expected]))


def test_whitened_vectors_and_exact_deviations(spark):
    rng = np.random.default_rng(1)
    plain = (rng.normal(size=(200, 6)) * [3, 2, 1, 0.5, 0.3, 0.2]).astype("float32").tolist()
    odd = [None, [], [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] * 6, [float("-inf")] * 6, [1.0, 2.0]]
    table = vectors(spark, plain + odd + [plain[0]] * 50)
    model = whitening.fit(table, components=4)
    rows = whitening.whiten(table, model).toPandas()
    assert sorted(rows.vec_id) == [*range(200), *range(206, 256)] and rows.columns.tolist() == ["vec_id", "embedding", "x", "deviation", "whitened"]

    x = np.floor(np.array(rows.embedding.tolist(), float) * 64).astype(int) + 1_000_000
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(0)
    assert model.n == n and rows.deviation.tolist() == np.square(n * x - sums).sum(1).tolist()
    values, axes = np.linalg.eigh(np.cov(distinct.T, bias=True))
    expected = (x - sums / n) @ axes[:, :-5:-1] / np.sqrt(values[:-5:-1])
    found = model.components(x)
    assert np.allclose(np.abs(found), np.abs(expected), atol=1e-8)
    assert np.allclose(model.explained, values[:-5:-1] / values.sum()) and model.identity_error < 1e-9


def test_tables_without_directions(spark):
    empty = vectors(spark, [None, []])
    assert whitening.fit(empty) is None and whitening.whiten(empty, None).isEmpty()
    same = vectors(spark, [[1.0, 2.0]] * 3)
    model = whitening.fit(same)
    assert model.n == 1 and [r.deviation for r in whitening.whiten(same, model).collect()] == [0, 0, 0]


def test_deviations_beyond_a_long_are_null():
    model = whitening.Whitening(10**9, (0, 0), np.zeros((2, 0)), np.zeros(0), np.zeros(0), 0.0)
    assert model.deviations(np.array([[10**6, 0], [3, 0]])) == [None, 9 * 10**18]
