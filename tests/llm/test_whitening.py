"""Whitening against numpy's own decomposition, on made-up vectors."""

import numpy as np
import pytest

from skytrack.llm import whitening

RANDOM = np.random.default_rng(3)


@pytest.mark.parametrize("spread", [np.linspace(1, 9, 12), np.repeat([5.0, 2.0, 1e-3], 4), np.logspace(0, -7, 12)])
def test_directions_of_a_triangle(spread):
    """Well separated, repeated and widely graded singular values."""
    u, v = (np.linalg.qr(RANDOM.standard_normal((12, 12)))[0] for _ in range(2))
    r = np.linalg.qr(u @ np.diag(spread) @ v.T, mode="r")
    d, e, right = whitening.bidiagonal(r)
    squares = whitening.dqds(d, e)
    assert np.allclose(np.sqrt(squares), np.sort(spread)[::-1], rtol=1e-7)
    found = whitening.polished(r, squares, np.array([right @ whitening.twisted_vector(d, e, x) for x in squares]).T)
    white = r @ found / np.sqrt(squares)
    assert np.abs(white.T @ white - np.eye(12)).max() < 1e-6


def test_whitening_equals_covariance(spark):
    x = RANDOM.standard_normal((300, 6)) @ RANDOM.standard_normal((6, 6))
    rows = [(i % 290, v.tolist(), 7) for i, v in enumerate(x)]
    odd = [(900, None, 1), (901, [1.0] * 5 + [None], 1), (902, [float("nan")] * 6, 1), (903, [float("inf")] * 6, 1), (904, [], 1), (905, [1.0], 1)]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, v array<float>, whitened int").repartition(40)
    found = whitening.whiten(table, "vec_id", "v", 4).toPandas()
    grid = np.floor(64 * x.astype(np.float32).astype(float)).astype(int) + 1_000_000
    values, vectors = np.linalg.eigh(np.cov(grid.T, bias=True))
    assert len(found) == 4 * 300 and (found.identity_error < 1e-9).all() and (found.n == 300).all()
    for c, rows in found.groupby("component"):
        assert np.allclose(rows.explained, values[-c] / values.sum(), rtol=1e-9)
        expected = (grid - grid.mean(axis=0)) @ vectors[:, -c] / np.sqrt(values[-c])
        assert np.allclose(np.sort(np.abs(rows.whitened)), np.sort(np.abs(expected)), atol=1e-8)
    assert sorted(found[found.component == 1].deviation) == sorted(((300 * grid - grid.sum(axis=0)) ** 2).sum(axis=1))


def test_vectors_without_spread(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "id int, v array<double>")
    assert whitening.whiten(table, "id", "v").count() == 0
    assert whitening.whiten(table.limit(0), "id", "v").count() == 0
