from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pytest

from audiencelens.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, component string, n int"


def frame(spark, vectors):
    rows = [(i, None if v is None else [None if x is None else float(x) for x in v], "other", 1) for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, SCHEMA)


def whitened(spark, vectors):
    found = whitening.whiten(frame(spark, vectors)).collect()
    return {(r["vec_id"], r["component"]): r for r in found}


def plain_polynomial(matrix: np.ndarray) -> list[int]:
    """Coefficients from the traces of the matrix's powers (Faddeev-LeVerrier), constant first."""
    size = len(matrix)
    exact = np.vectorize(Fraction, otypes=[object])(matrix)
    identity = np.vectorize(Fraction, otypes=[object])(np.eye(size, dtype=int))
    found, step = [Fraction(1)], identity
    for k in range(1, size + 1):
        made = exact @ step
        found.append(-np.trace(made) / k)
        step = made + found[-1] * identity
    return [int(c) for c in reversed(found)]


def test_polynomial_is_exact(spark):
    made = np.random.default_rng(1).integers(-(10**7), 10**7, (9, 12)).astype(object)
    for scatter in (made @ made.T, np.diag([5, 5, 0, 10**12, 1]).astype(object), np.array([[7]], object)):
        assert whitening.characteristic_polynomial(spark, scatter) == plain_polynomial(scatter)


def test_close_and_repeated_roots_are_told_apart():
    """(x - 10^15)^2 (x - 10^15 - 1) (x - 3) x"""
    polynomial = [1]
    for root in (10**15, 10**15, 10**15 + 1, 3, 0):
        polynomial = [a - root * b for a, b in zip([0, *polynomial], [*polynomial, 0])]
    found = [(round(Fraction(root, 1 << places)), times) for root, places, times in whitening.largest_roots(polynomial, 9)]
    assert found == [(10**15 + 1, 1), (10**15, 2), (3, 1)]


def test_whitening_agrees_with_a_plain_decomposition(spark):
    made = np.random.default_rng(4)
    vectors = (made.normal(size=(300, 6)) @ made.normal(size=(6, 6))).astype(np.float32)
    vectors = np.vstack([vectors, vectors[:20]])
    found = whitened(spark, vectors)
    whole = np.floor(64 * vectors.astype(float)).astype(int) + 1_000_000
    centred = whole - whole.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(whole))
    want = (centred @ axes / np.sqrt(values))[:, ::-1]
    got = np.array([[found[i, k + 1]["whitened"] for k in range(6)] for i in range(len(vectors))])
    assert np.allclose(got * np.sign((got * want).sum(axis=0)), want, atol=1e-9)
    exact = ((len(whole) * whole - whole.sum(axis=0)) ** 2).sum(axis=1)
    assert [found[i, 1]["deviation"] for i in range(len(whole))] == exact.tolist()
    assert [found[0, k + 1]["explained"] for k in range(6)] == pytest.approx((values / values.sum())[::-1].tolist())
    assert found[0, 1]["identity_error"] < 1e-9 and found[0, 1]["n"] == len(whole)


def test_equal_variances_still_give_orthogonal_components(spark):
    vectors = [[s * (i == k) for k in range(5)] for i in range(4) for s in (1, -1)]
    found = whitened(spark, vectors)
    assert {k for _, k in found} == {1, 2, 3, 4}  # the fifth direction has no variance
    assert found[0, 1]["identity_error"] < 1e-9


def test_odd_vectors_are_left_out(spark):
    usable = [[1, 2], [3, 5], [2, 2], [1e6, -1e6], [1, 2]]
    odd = [None, [], [1], [1, 2, 3], [None, 1], [math.nan, 1], [1, math.inf], [None, None]]
    found = whitened(spark, [*usable, *odd])
    assert {i for i, _ in found} == set(range(5))
    assert found[0, 1]["whitened"] == found[4, 1]["whitened"] and found[0, 1]["n"] == 5
    far = whitened(spark, [[1e17, 1], [-1e17, 2], [0, 3]])
    assert far[0, 1]["deviation"] is None and far[0, 1]["identity_error"] < 1e-6


@pytest.mark.parametrize("vectors", [[], [None], [[1, 2]], [[1, 2]] * 3, [[]]])
def test_no_variance_gives_no_rows(spark, vectors):
    assert whitened(spark, vectors) == {}
