"""Whitened embeddings against a dense eigenvalue solver. All vectors are made up."""

import numpy as np
import pytest

from ratefold.llm.eigen import leading_pairs
from ratefold.llm.whitening import whiten


@pytest.mark.parametrize(("size", "count"), [(1, 1), (6, 2), (40, 40), (250, 12)])
def test_leading_pairs_equal_a_dense_solver(size, count):
    rows = np.random.default_rng(size).normal(size=(2 * size + 5, size)) * np.linspace(1, 4, size)
    matrix = rows.T @ rows
    values, vectors = leading_pairs(lambda block: matrix @ block, size, count)
    expected, axes = np.linalg.eigh(matrix)
    assert np.allclose(values, expected[::-1][:count], rtol=1e-12)
    assert np.allclose(np.abs((vectors * axes[:, ::-1][:, :count]).sum(axis=0)), 1, atol=1e-12)


def test_pairs_of_a_matrix_with_equal_values():
    values, vectors = leading_pairs(lambda block: 3 * block, 20, 5)
    assert np.allclose(values, 3) and np.allclose(vectors.T @ vectors, np.eye(5))
    values, _ = leading_pairs(lambda block: 0 * block, 20, 5)
    assert not values.any()


def frame(spark, vectors):
    return spark.createDataFrame([(k, v, 0.0, 1) for k, v in enumerate(vectors)], "vec_id bigint, embedding array<float>, whitened double, n int").repartition(3)


def test_whitened_values_equal_numpy(spark):
    matrix = np.random.default_rng(3).normal(size=(300, 10)).astype("<f4")
    matrix[50:90] = matrix[0]
    odd = [None, [], [float("nan")] * 10, [None] * 10, [float("inf")] + [0.0] * 9, [1.0, 2.0]]
    found = whiten(frame(spark, [*matrix.tolist(), *odd]), 4).toPandas().sort_values(["vec_id", "component"])
    whole = np.floor(matrix.astype(float) * 64).astype(np.int64) + 1_000_000
    centred = whole - whole.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / 300)
    expected = centred @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    got = found.whitened.to_numpy().reshape(300, 4)
    assert np.allclose(np.abs(got), np.abs(expected), atol=1e-8) and np.allclose(np.abs((got * expected).mean(axis=0)), 1)
    assert found.deviation.astype(int).tolist() == np.repeat(((300 * whole - whole.sum(axis=0)) ** 2).sum(axis=1), 4).tolist()
    assert np.allclose(found.explained[:4], values[::-1][:4] / values.sum()) and found.identity_error.max() < 1e-10


def test_vectors_without_variance_give_no_rows(spark):
    assert whiten(frame(spark, [])).count() == 0
    assert whiten(frame(spark, [[1.0, 2.0]] * 5)).count() == 0
    flat = whiten(frame(spark, [[1.0, float(k)] for k in range(5)])).toPandas()
    assert set(flat.component) == {1} and np.allclose(flat.explained, 1)
