"""Whitened components against a plain eigendecomposition. All vectors are made up for the tests."""

import numpy as np
import pytest

from nightledger.llm.spectrum import eigenvalues_above, leading_components
from nightledger.llm.whitening import whitened_vectors

SCHEMA = "vec_id bigint, embedding array<double>, component string"


def _matrix(values, seed=1):
    turn = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(values), len(values))))[0]
    found = (turn * np.array(values, float)) @ turn.T
    return (found + found.T) / 2


@pytest.mark.parametrize("values", [[3], [5, 5, 5, 5], [9, 4, 4, 4, 1, 1 - 1e-13, 0.5], [7, 2, *[0] * 20], [*range(40, 0, -1)], [1e-9, 1e6, 3, 2]])
def test_components_solve_the_eigenproblem(values):
    matrix, right = _matrix(values), np.sort(values)[::-1]
    found, vectors = leading_components(matrix, 8)
    assert len(found) == min(8, np.count_nonzero(right > 1e-12 * right[0]))
    assert np.allclose(found, right[:len(found)], atol=1e-12 * right[0])
    assert np.allclose(vectors @ vectors.T, np.eye(len(found)), atol=1e-12)
    assert np.allclose(matrix @ vectors.T, vectors.T * found, atol=1e-12 * right[0])


def test_counts_of_eigenvalues():
    for seed in range(40):
        draw = np.random.default_rng(seed)
        values = draw.standard_normal(draw.integers(1, 12))
        shift = draw.standard_normal()
        assert eigenvalues_above(_matrix(values, seed), shift) == (values > shift).sum()
    assert eigenvalues_above(np.array([[0.0, 1], [1, 0]]), 0) == 1


def test_whitened_vectors(spark):
    draw = np.random.default_rng(4)
    kept = (draw.standard_normal((300, 12)) @ draw.standard_normal((12, 12)) / 9).tolist()
    odd = [None, [], [1.0], [None] + [0.0] * 11, [float("nan")] * 12, [float("inf")] + [0.0] * 11]
    rows = [(k, v, "x") for k, v in enumerate([*kept, kept[0], *odd])]
    found = whitened_vectors(spark.createDataFrame(rows, SCHEMA).repartition(4)).orderBy("vec_id", "component").collect()
    steps = np.floor(1024 * np.array([*kept, kept[0]])).astype(np.int64) + 100000
    n, mean = len(steps), steps.mean(axis=0)
    values, vectors = np.linalg.eigh((steps - mean).T @ (steps - mean) / n)
    values, vectors = values[::-1], vectors[:, ::-1]
    want = (steps - mean) @ vectors[:, :8] / np.sqrt(values[:8])
    got = np.array([r.whitened for r in found]).reshape(n, 8)
    assert [(r.vec_id, r.component) for r in found] == [(k, c) for k in range(n) for c in range(1, 9)]
    assert np.allclose(got * np.sign((got * want).sum(axis=0)), want, atol=1e-9)
    assert [r.deviation for r in found[::8]] == ((n * steps - steps.sum(axis=0))**2).sum(axis=1).tolist()
    assert np.allclose([r.explained for r in found[:8]], values[:8] / values.sum())
    assert {r.n for r in found} == {n} and max(r.identity_error for r in found) < 1e-9


def test_tables_without_variance(spark):
    for rows in ([], [(1, None, "")], [(1, [1.0, 2.0], ""), (2, [1.0, 2.0], "")]):
        assert whitened_vectors(spark.createDataFrame(rows, SCHEMA)).count() == 0
