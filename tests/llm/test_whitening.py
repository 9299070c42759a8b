"""Whitened embeddings against a direct eigendecomposition."""

from __future__ import annotations

import numpy as np
import pytest

from shopflow.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, component string, n string"


def direct(vectors):
    """Whitened rows, shares of variance and scaled squared distances, from the covariance matrix."""
    x = np.floor(256 * np.array(vectors, np.float32).astype(float)).astype(np.int64)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    centred = fit - sums / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    best = np.argsort(-values)[:4]
    return (x - sums / n) @ vectors[:, best] / np.sqrt(values[best]), values[best] / values.sum(), ((n * x - sums) ** 2).sum(axis=1)


def test_whitening_matches_the_covariance_matrix(spark):
    rng = np.random.default_rng(1)
    vectors = (rng.standard_normal((300, 12)) * np.linspace(2, 0.5, 12)).tolist()
    vectors += vectors[:1] * 40
    odd = [(-1, None, "", ""), (-2, [1.0, None] + [0.0] * 10, "", ""), (-3, [float("nan")] * 12, "", ""), (-4, [float("-inf")] * 12, "", "")]
    rows = whitening.whiten(spark.createDataFrame([(i, v, "own", "own") for i, v in enumerate(vectors)] + odd, SCHEMA)).collect()
    white, explained, deviation = direct(vectors)
    found = np.zeros((len(vectors), 4))
    for row in rows:
        found[row.vec_id, row.component - 1] = row.whitened
        assert row.n == 300 and row.deviation == deviation[row.vec_id] and row.identity_error < 1e-9
        assert row.explained == pytest.approx(explained[row.component - 1], rel=1e-9)
    assert len(rows) == 4 * len(vectors)
    assert np.abs(found * np.sign((found * white).sum(axis=0)) - white).max() < 1e-9


def test_few_and_equal_vectors_have_few_components(spark):
    def components(vectors):
        rows = whitening.whiten(spark.createDataFrame([(i, v, "", "") for i, v in enumerate(vectors)], SCHEMA)).collect()
        return sorted({row.component for row in rows})

    assert components([]) == []
    assert components([[1.0, 2.0]] * 3) == []
    assert components([[]]) == []
    # A shorter vector counts as zero where it ends.
    assert components([[1.0, 2.0], [1.0], [1.0, 0.0]]) == [1]
    assert components([[1.0, 0.0, 0.0], [0.0, 1.0, 0.0], [0.0, 0.0, 1.0]]) == [1, 2]


@pytest.mark.parametrize("width", [6, 140])
def test_equal_and_missing_singular_values_are_all_found(width):
    """Up to ``WHOLE`` dimensions the decomposition is complete, however many values are equal; beyond it the first ones are exact."""
    rng = np.random.default_rng(2)
    values = np.array([5, 5, 3, 3, 0, 0.0]) if width == 6 else np.concatenate([[9, 7, 5, 4], rng.uniform(0, 1, width - 4)])
    turned, _ = np.linalg.qr(rng.standard_normal((width, width)))
    matrix = values[:, None] * turned.T
    found, right = whitening.bidiagonalise(lambda y: matrix.T @ (matrix @ y), width, 4)
    assert found[:4] == pytest.approx(values[:4], rel=1e-12)
    assert np.abs(matrix.T @ (matrix @ right[:4].T) - right[:4].T * values[:4] ** 2).max() < 1e-9
