"""Whitened embeddings against numpy's own eigenvectors of the full covariance matrix."""

from __future__ import annotations

import numpy as np
import pytest

from tradeloom.llm.eigenpairs import leading_eigenpairs
from tradeloom.llm.whitening import fit_whitening, whiten

SCHEMA = "vec_id bigint, embedding array<float>, n int, point string, whitened string"


def embeddings(spark, rows, parts=3):
    """Rows of (vec_id, vector) beside columns that bear names of the operator's own."""
    return spark.createDataFrame([(vec_id, vector, 1, "x", "y") for vec_id, vector in rows], SCHEMA).repartition(parts)


def residuals(matrix: np.ndarray, count: int) -> tuple[float, np.ndarray]:
    values, vectors = leading_eigenpairs(lambda block: matrix @ block, len(matrix), count)
    assert np.allclose(vectors.T @ vectors, np.eye(vectors.shape[1]), atol=1e-12)
    return np.abs(matrix @ vectors - vectors * values).max() / np.abs(matrix).max(), values


@pytest.mark.parametrize("dims, decay", [(1, 0), (5, 0), (64, 0), (200, 0.5), (400, 0.1)])
def test_eigenpairs_reach_double_precision(dims, decay):
    rows = np.random.default_rng(dims).normal(size=(2 * dims, dims)) / np.arange(1, dims + 1) ** decay
    matrix = rows.T @ rows
    error, values = residuals(matrix, 16)
    assert error < 1e-12 and np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:16], rtol=1e-12)


def test_equal_and_empty_eigenvalues():
    for diagonal in (np.ones(50), np.repeat([3.0, 2.0, 1.0], 20), np.append(np.arange(5.0), np.zeros(60))):
        error, values = residuals(np.diag(diagonal), 10)
        assert error < 1e-12 and np.allclose(values, np.sort(diagonal)[::-1][:10], atol=1e-12)


def test_whitened_vectors(spark):
    rng = np.random.default_rng(4)
    vectors = (rng.normal(size=(400, 24)) * np.linspace(0.5, 0.1, 24)).astype(np.float32)
    # Copies must not weigh more than once, and the odd rows must not weigh at all.
    good = [*enumerate(vectors.tolist()), *((1_000 + i, vectors[0].tolist()) for i in range(300)), (None, vectors[1].tolist()), (7, vectors[7].tolist())]
    odd = [(2_000, None), (2_001, []), (2_002, [1.0] * 23), (2_003, [None, *[1.0] * 23]), (2_004, [float("nan")] * 24), (2_005, [float("inf"), *[0.0] * 23])]
    table = embeddings(spark, good + odd)
    fitted = fit_whitening(table, components=6)
    found = whiten(table, fitted).collect()
    assert len(found) == len(good)

    points = np.floor(64 * np.array([vector for _, vector in good], np.float64)).astype(np.int64)
    distinct = np.unique(points, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    variances, components = np.linalg.eigh(np.cov(distinct.T, bias=True))
    variances, components = variances[::-1], components[:, ::-1]
    assert fitted.n == n and fitted.identity_error < 1e-12
    assert np.allclose(fitted.explained, variances[:6] / variances.sum(), rtol=1e-12)
    white = (points - sums / n) @ components[:, :6] / np.sqrt(variances[:6])
    expected = {(vec_id, int(d)): w for (vec_id, _), d, w in zip(good, np.square(n * points - sums).sum(axis=1), white)}
    signs = np.sign(np.array([row.whitened for row in found]) * np.array([expected[row.vec_id, row.deviation] for row in found]))
    assert (np.abs(signs.sum(axis=0)) == len(good)).all()
    for row in found:
        assert np.allclose(np.abs(row.whitened), np.abs(expected[row.vec_id, row.deviation]), atol=1e-9)


def test_tables_without_variance(spark):
    assert fit_whitening(embeddings(spark, [])) is None
    assert fit_whitening(embeddings(spark, [(1, None), (2, [float("nan")])])) is None
    same = embeddings(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0])])
    assert [(row.deviation, row.whitened) for row in whiten(same, fit_whitening(same)).collect()] == [(0, []), (0, [])]
    flat = embeddings(spark, [(i, [float(i), 2.0 * i, 5.0]) for i in range(9)])
    assert fit_whitening(flat).components.shape == (3, 1)
