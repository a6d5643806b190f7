"""Leading eigenpairs of a symmetric matrix that is known only by its products (Jacobi-Davidson)."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

Product = Callable[[np.ndarray], np.ndarray]


def _without(space: np.ndarray, block: np.ndarray) -> np.ndarray:
    """The columns' parts orthogonal to an orthonormal space; the second pass removes what rounding left."""
    for _ in range(2):
        block = block - space @ (space.T @ block)
    return block


def minres(product: Product, right: np.ndarray, steps: int) -> np.ndarray:
    """For each column of ``right``, the vector of its Krylov space that leaves the smallest residual.

    All columns take a step with the same product. Their Lanczos vectors are kept,
    as steps are few, and a small least-squares problem gives each solution.
    """
    norm = np.linalg.norm(right, axis=0)
    vectors, diagonal, beside = [right / np.where(norm > 0, norm, 1)], [], []
    for _ in range(steps):
        image = product(vectors[-1])
        diagonal.append((image * vectors[-1]).sum(axis=0))
        image = image - diagonal[-1] * vectors[-1]
        if beside:
            image = image - beside[-1] * vectors[-2]
        beside.append(np.linalg.norm(image, axis=0))
        vectors.append(image / np.where(beside[-1] > 0, beside[-1], 1))
    found = np.zeros_like(right)
    for column in range(right.shape[1]):
        banded = np.zeros((steps + 1, steps))
        for k in range(steps):
            banded[k, k], banded[k + 1, k] = diagonal[k][column], beside[k][column]
            if k:
                banded[k - 1, k] = beside[k - 1][column]
        weights = np.linalg.lstsq(banded, np.eye(steps + 1, 1)[:, 0] * norm[column], rcond=None)[0]
        found[:, column] = sum(weight * vector[:, column] for weight, vector in zip(weights, vectors, strict=False))
    return found


def leading_pairs(product: Product, size: int, count: int, steps: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` greatest eigenvalues, falling, and their unit eigenvectors as columns.

    ``product`` multiplies the matrix with a block of columns; it is the only
    expensive step. Each round solves the small problem of the current subspace,
    locks the leading pairs whose residual has reached rounding error, and widens
    the subspace by a correction of every other wanted pair. Memory holds a few
    blocks of ``size`` by ``count`` numbers.
    """
    count = min(count, size)
    locked, values = np.zeros((size, 0)), np.zeros(0)
    basis = np.linalg.qr(np.random.default_rng(0).normal(size=(size, count)))[0]
    images = product(basis)
    while True:
        small = basis.T @ images
        ritz, turn = np.linalg.eigh((small + small.T) / 2)
        ritz, basis, images = ritz[::-1], basis @ turn[:, ::-1], images @ turn[:, ::-1]
        wanted = count - len(values)
        residual = images[:, :wanted] - basis[:, :wanted] * ritz[:wanted]
        scale = max(np.abs(ritz).max(initial=0), np.abs(values).max(initial=0))
        unfinished = np.linalg.norm(residual, axis=0) > 100 * np.finfo(float).eps * np.sqrt(size) * scale
        done = int(np.argmax(unfinished)) if unfinished.any() else wanted
        if done < wanted:
            aims, target = np.hstack([locked, basis[:, :wanted]]), ritz[done:wanted]
            shifted = lambda block: _without(aims, product(block) - block * target)
            correction = minres(shifted, -_without(aims, residual[:, done:]), steps)
            if basis.shape[1] > 4 * count:  # start again from the best part of the subspace
                basis, images = basis[:, : 2 * count], images[:, : 2 * count]
            left, sizes, _ = np.linalg.svd(_without(np.hstack([locked, basis]), correction), full_matrices=False)
            new = left[:, sizes > 1e-10 * max(sizes.max(), np.finfo(float).tiny)][:, : size - len(values) - basis.shape[1]]
            if not new.shape[1]:
                done = wanted  # the subspace is the whole space, so its pairs are exact
        locked, values = np.hstack([locked, basis[:, :done]]), np.concatenate([values, ritz[:done]])
        if len(values) == count:
            order = np.argsort(-values, kind="stable")
            return values[order], locked[:, order]
        new = np.linalg.qr(_without(np.hstack([locked, basis[:, done:]]), new))[0]
        basis, images = np.hstack([basis[:, done:], new]), np.hstack([images[:, done:], product(new)])
