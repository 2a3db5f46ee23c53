"""Whitening against numpy's eigenvectors, also for hard spectra."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tarmac.llm.whitening import bidiagonal, singular_directions, squared_singular_values, whiten


def spectra() -> dict[str, np.ndarray]:
    random = np.random.default_rng(3)
    turn = lambda n: np.linalg.qr(random.normal(size=(n, n)))[0]
    graded = turn(30) * 10.0 ** -np.arange(0, 15, 0.5)
    wilkinson = np.linalg.cholesky(np.diag(np.abs(np.arange(-10, 11)) + 2.0) + np.eye(21, k=1) + np.eye(21, k=-1)).T
    return {
        "plain": random.normal(size=(64, 64)), "graded": graded @ turn(30), "equal": turn(12) * 3, "identity": np.eye(9),
        "pairs": turn(16) * np.repeat(np.arange(1, 9), 2) @ turn(16), "wilkinson": wilkinson, "one": np.array([[2.0]]),
        "low rank": random.normal(size=(20, 3)) @ random.normal(size=(3, 20)), "zero": np.zeros((5, 5)),
    }


@pytest.mark.parametrize("name", spectra())
def test_singular_values_and_directions(name):
    matrix = spectra()[name]
    diagonal, upper, right = bidiagonal(matrix)
    values = squared_singular_values(diagonal, upper)
    expected = np.linalg.svd(matrix, compute_uv=False)
    assert np.allclose(np.sqrt(values), expected, rtol=1e-10, atol=1e-14 * expected[0] * len(matrix))
    rank = int((expected > 1e-12 * expected[0]).sum())
    if rank:
        found = right @ singular_directions(diagonal, upper, values[:rank])
        assert np.allclose(found.T @ found, np.eye(rank), atol=1e-8)
        assert np.allclose(matrix.T @ (matrix @ found), found * values[:rank], atol=1e-8 * values[0])


def test_components_of_shifted_whole_numbers(spark):
    random = np.random.default_rng(5)
    data = np.floor(random.normal(size=(700, 10)) @ random.normal(size=(10, 10)) * 20).astype(int) + 1_000_000
    rows = [(i, v.tolist(), "x") for i, v in enumerate(data)]
    table = spark.createDataFrame(rows, "id long, vector array<long>, white_space string").repartition(7)
    got = whiten(table, "vector", 6).collect()
    assert len(got) == 700 * 6 and set(got[0].asDict()) == {"id", "vector", "white_space", "white"}
    centred = data - data.mean(axis=0)
    variances, directions = np.linalg.eigh(centred.T @ centred / len(data))
    for r in got:
        k = -r.white.component
        value = centred[r.id] @ directions[:, k] / math.sqrt(variances[k])
        assert math.isclose(abs(value), abs(r.white.whitened), abs_tol=1e-8)
        assert math.isclose(r.white.explained, variances[k] / variances.sum(), rel_tol=1e-9)
        assert r.white.n == 700 and r.white.identity_error < 1e-9


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [
        (1, None), (2, []), (3, [1.0, None]), (4, [nan, 1.0]), (5, [inf, 1.0]), (6, [1.0, 2.0, 3.0]),
        (7, [0.0, 1.0]), (7, [0.0, 1.0]), (None, [2.0, 1.0]), (9, [4.0, 1.0]),
    ]
    table = spark.createDataFrame(rows, "n long, vector array<float>")
    got = sorted((r.n or 0, abs(round(r.white.whitened, 6)), r.white.component, r.white.n) for r in whiten(table, "vector").collect())
    # The second place never varies, so there is one component; the mean of the first is 1.5.
    spread = math.sqrt((2 * 1.5**2 + 0.5**2 + 2.5**2) / 4)
    assert got == sorted((i, round(abs(x - 1.5) / spread, 6), 1, 4) for i, x in ((7, 0), (7, 0), (0, 2), (9, 4)))
    assert whiten(table.where("n < 4"), "vector").count() == 0
    assert whiten(table.where("n = 7"), "vector").count() == 0
    assert "white" in whiten(table.limit(0), "vector").columns
