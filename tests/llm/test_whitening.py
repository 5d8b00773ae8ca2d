"""Whitened vectors against numpy. All vectors are made up for the tests."""

import math

import numpy as np
import pytest

from mailyard.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, deviation int, _vector string"


@pytest.fixture(scope="module")
def rows():
    chance = np.random.default_rng(3)
    vectors = (chance.standard_normal((300, 6)) * [9, 5, 3, 2, 1, 0.5] @ chance.standard_normal((6, 6))).astype(np.float32)
    odd = [None, [], [1.0, None, 3.0, 4.0, 5.0, 6.0], [math.nan] * 6, [math.inf] + [0.0] * 5, [1e30] * 6, [1.0, 2.0]]
    return list(enumerate([*vectors.tolist(), *[vectors[0].tolist()] * 200, *odd]))


def test_whitened_vectors_equal_numpy(spark, rows):
    table = spark.createDataFrame([(i, v, 1, "own") for i, v in rows], SCHEMA).repartition(5)
    model = whitening.fit(table, most=4)
    found = {r.vec_id: r for r in whitening.whiten(table, model, ["vec_id"]).collect()}
    assert set(found) == set(range(500))
    whole = {i: tuple(math.floor(64 * c) + 1000000 for c in v) for i, v in rows[:500]}
    fitted = np.array(sorted(set(whole.values())))
    n, sums = len(fitted), fitted.sum(axis=0)
    assert model.n == n == 300
    values, vectors = np.linalg.eigh(np.cov((fitted - sums / n).T, bias=True))
    values, vectors = values[::-1][:4], vectors[:, ::-1][:, :4]
    assert np.allclose(model.values, values, rtol=1e-12) and model.identity_error < 1e-10
    for i, x in whole.items():
        assert found[i].deviation == sum((n * a - int(s)) ** 2 for a, s in zip(x, sums))
        expected = (np.array(x) - sums / n) @ vectors / np.sqrt(values)
        assert np.allclose(np.abs(found[i].whitened), np.abs(expected), atol=1e-9)


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]], [[1.0, 2.0]] * 5])
def test_vectors_without_variance_have_no_component(spark, vectors):
    table = spark.createDataFrame([(i, v, 1, "own") for i, v in enumerate(vectors)], SCHEMA)
    found = whitening.whiten(table, whitening.fit(table), ["vec_id"]).collect()
    assert len(found) == sum(v is not None for v in vectors) and all(r.whitened == [] and r.deviation == 0 for r in found)


@pytest.mark.parametrize("values", [[0, 1, 2], [3, 3, 3, 1, 1], [1, 1, 0, 0], [5, 5], [7], [1e9, 1, 1e-3, 0]])
def test_components_are_eigenvectors(values):
    turn, _ = np.linalg.qr(np.random.default_rng(1).standard_normal((len(values), len(values))))
    matrix = turn @ np.diag(np.array(values, float)) @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = whitening.components(matrix, len(values))
    size = max(values)
    assert np.allclose(np.sort(found), np.sort(values), atol=1e-14 * size * 10)
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-13 * size)
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-13)


def test_distances_beyond_64_bits_are_null():
    rows = np.array([[0], [3]])
    assert whitening._squared_distances(rows, 1 << 31, np.array([0])) == [0, None]
    assert whitening._squared_distances(rows, 1 << 30, np.array([0])) == [0, 9 << 60 if 9 << 60 < 1 << 63 else None]
