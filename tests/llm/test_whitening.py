"""Whitened vectors against NumPy's own decomposition, and odd vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest

from hydroweek.llm.whitening import principal_components, whiten


@pytest.mark.parametrize("matrix", [
    np.diag([5.0, 3.0, 3.0, 3.0, 1.0]),
    np.ones((6, 6)) + np.eye(6),
    np.cov(np.random.default_rng(1).standard_normal((40, 200))),
    np.diag(np.arange(1.0, 9)) + np.diag([1e-9] * 7, 1) + np.diag([1e-9] * 7, -1),
    np.array([[2.0]]), np.zeros((3, 3)),
])
def test_components_of_a_matrix(matrix):
    values, vectors = principal_components(matrix, 5)
    want = np.linalg.eigvalsh(matrix)[::-1]
    want = want[want > 1e-12][:5]
    assert np.allclose(values, want, rtol=1e-12, atol=1e-13)
    assert np.allclose(vectors.T @ vectors, np.eye(len(want)), atol=1e-12)
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-11)


def test_whitening(spark):
    draw = np.random.default_rng(2)
    rows = (draw.standard_normal((200, 10)) @ draw.standard_normal((10, 10))).round(3)
    rows = np.r_[rows, rows[:5]]  # repeated rows count as often as they occur
    good = [(i % 200, row.tolist(), "x") for i, row in enumerate(rows)]
    odd = [(900, None, "x"), (901, [], "x"), (902, [math.nan] * 10, "x"), (903, [math.inf] * 10, "x"), (904, [None] * 10, "x")]
    schema = "vec_id long, embedding array<double>, component string"
    got = whiten(spark.createDataFrame(good + odd, schema), 4).collect()
    assert len(got) == 4 * len(good)
    x = np.floor(64 * rows).astype(int)
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    apart = ((len(x) * x - x.sum(0)) ** 2).sum(1)
    for row in got:
        value, vector = values[-row.component], vectors[:, -row.component]
        want = (x[row.vec_id] - x.mean(0)) @ vector / np.sqrt(value)
        assert math.isclose(abs(row.whitened), abs(want), rel_tol=1e-9, abs_tol=1e-9)
        assert math.isclose(row.explained, value / values.sum(), rel_tol=1e-9)
        assert (row.n, int(row.deviation)) == (len(x), apart[row.vec_id])
        assert row.identity_error < 1e-9


def test_few_dimensions_and_large_entries(spark):
    rows = [(1, [2.0**32, 1.0]), (2, [0.0, 1.0]), (None, [0.0, 1.0])]
    got = whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert [row.component for row in got] == [1, 1, 1]
    assert max(int(row.deviation) for row in got) == (2 * 2**38) ** 2
    assert whiten(spark.createDataFrame(rows[:1], "vec_id long, embedding array<double>")).count() == 0
    assert whiten(spark.createDataFrame([], "vec_id long, embedding array<double>")).count() == 0
    with pytest.raises(ValueError):
        whiten(spark.createDataFrame([(1, [1.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<double>"))
