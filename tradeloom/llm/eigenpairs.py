"""Leading eigenpairs of a large symmetric matrix known only by its products, by the Jacobi-Davidson method.

The matrix is never formed.  A search space yields approximate pairs (Rayleigh-Ritz).
For each pair that is not exact yet, a correction equation is solved roughly by
MINRES, and the solution extends the search space.  Finished pairs are locked: all
later vectors stay orthogonal to them.  One product serves all pairs at a time,
because products are what costs.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

#: A pair is finished when its residual is this small against the largest eigenvalue, the limit of double precision.
TOLERANCE = 1e-14
Product = Callable[[np.ndarray], np.ndarray]


def minres(product: Product, right: np.ndarray, steps: int, enough: float = 0.1) -> np.ndarray:
    """Approximate solutions X of ``product(X) = right``, each column a symmetric system of its own.

    Stops after ``steps`` products, or when every residual is down to ``enough`` of its right side.
    """

    def over(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.divide(a, b, out=np.zeros(np.broadcast(a, b).shape), where=b > 1e-300)

    beta = np.linalg.norm(right, axis=0)
    start, left = beta, beta.copy()
    vector, before = over(right, beta), np.zeros_like(right)
    solution, d1, d0 = (np.zeros_like(right) for _ in range(3))
    c0 = c1 = np.ones_like(beta)
    s0 = s1 = np.zeros_like(beta)
    for _ in range(steps):
        image = product(vector)
        alpha = (vector * image).sum(axis=0)
        image -= alpha * vector + beta * before
        following = np.linalg.norm(image, axis=0)
        delta = c1 * alpha - c0 * s1 * beta
        length = np.hypot(delta, following)
        direction = over(vector - s0 * beta * d0 - (s1 * alpha + c0 * c1 * beta) * d1, length)
        c0, s0, c1, s1 = c1, s1, over(delta, length), over(following, length)
        solution += c1 * left * direction
        left = -s1 * left
        d0, d1, before, vector, beta = d1, direction, vector, over(image, following), following
        if (np.abs(left) <= enough * start).all():
            break
    return solution


def orthonormal(vectors: np.ndarray, against: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``vectors`` add to the orthonormal columns of ``against``."""
    vectors = vectors / np.maximum(np.linalg.norm(vectors, axis=0), 1e-300)
    for _ in range(3):
        vectors = vectors - against @ (against.T @ vectors)
        left, sizes, _ = np.linalg.svd(vectors, full_matrices=False)
        vectors = left[:, sizes > 1e-8]
    return vectors[:, : against.shape[0] - against.shape[1]]


def leading_eigenpairs(product: Product, dims: int, count: int, steps: int = 4, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and their unit eigenvectors as columns.

    ``product`` maps a (dims, m) block to the matrix times the block, for a symmetric matrix without negative
    eigenvalues.  Where ``dims`` is smaller than ``count``, all pairs come back.
    """
    count = min(count, dims)
    kept = min(dims, count + 8)
    values, locked = np.zeros(0), np.zeros((dims, 0))
    basis = np.linalg.qr(np.random.default_rng(seed).normal(size=(dims, kept)))[0]
    images, largest = product(basis), 0.0
    while True:
        inner = basis.T @ images
        ritz, turn = np.linalg.eigh((inner + inner.T) / 2)
        ritz, turn = ritz[::-1], turn[:, ::-1]
        basis, images = basis @ turn, images @ turn
        largest = max(largest, ritz[0])
        residuals = images - basis * ritz
        finished = np.linalg.norm(residuals, axis=0) <= TOLERANCE * largest * np.sqrt(dims)
        done = int(np.argmin(np.append(finished, False)))
        complete = locked.shape[1] + basis.shape[1] == dims
        if complete:
            # The search space is the whole space: its pairs are as exact as the products.
            done = basis.shape[1]
        values, locked = np.append(values, ritz[:done]), np.hstack([locked, basis[:, :done]])
        if len(values) >= count:
            order = np.argsort(-values, kind="stable")[:count]
            return values[order], locked[:, order]
        basis, images, ritz, residuals = basis[:, done:], images[:, done:], ritz[done:], residuals[:, done:]
        open_pairs = min(count - len(values), basis.shape[1])
        if basis.shape[1] + open_pairs > 6 * kept:
            basis, images = basis[:, : 2 * kept], images[:, : 2 * kept]
        fixed = np.hstack([locked, basis[:, :open_pairs]])
        off = lambda block: block - fixed @ (fixed.T @ block)
        shifted = lambda block: off(product(block) - block * ritz[:open_pairs])
        found = minres(shifted, -off(residuals[:, :open_pairs]), steps)
        fresh = orthonormal(found, np.hstack([locked, basis]))
        if not fresh.shape[1]:
            fresh = orthonormal(np.random.default_rng(len(values)).normal(size=(dims, open_pairs)), np.hstack([locked, basis]))
        basis, images = np.hstack([basis, fresh]), np.hstack([images, product(fresh)])
