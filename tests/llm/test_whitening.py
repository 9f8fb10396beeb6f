import itertools

import numpy as np
import pytest

from marketspark.llm import whitening


def whitened(spark, vectors, components=16):
    rows = [(i, v) for i, v in enumerate(vectors)]
    found = whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), components=components).collect()
    return {r.vec_id: r for r in found}


def determinant(m):
    """By its definition, over all permutations."""
    total = 0
    for order in itertools.permutations(range(len(m))):
        sign = (-1) ** sum(a > b for a, b in itertools.combinations(order, 2))
        total += sign * np.prod([m[i][j] for i, j in enumerate(order)], dtype=object)
    return total


def test_polynomial_is_exact(spark):
    rng = np.random.default_rng(1)
    for rank in (1, 3, 5):
        x = rng.integers(-10**6, 10**6, (rank, 5)).astype(object)
        matrix = x.T @ x
        found = whitening.characteristic_polynomial(spark, matrix)
        assert found[-1] == 1 and found[-2] == -matrix.trace()
        for t in (0, 7, -10**9):
            assert sum(c * t**k for k, c in enumerate(found)) == determinant((t * np.eye(5, dtype=int).astype(object) - matrix).tolist())


def test_roots_with_repeats():
    # (t - 3)^2 (t - 5) t
    polynomial = [0, -45, 39, -11, 1]
    roots, shift = whitening.largest_roots(polynomial, 11, 16)
    assert [r / 2**shift for r in roots] == pytest.approx([5, 3, 3], rel=1e-15)


@pytest.mark.parametrize("spread", [1.0, 1e4])
def test_equals_dense_computation(spark, spread):
    rng = np.random.default_rng(2)
    vectors = (rng.standard_normal((400, 12)) @ np.diag(np.linspace(1, 3, 12)) * spread).tolist()
    vectors += vectors[:150] * 2
    found = whitened(spark, vectors, components=8)
    x = np.floor(64 * np.array(vectors)).astype(np.int64) + 1_000_000
    distinct = np.unique(x, axis=0)
    n = len(distinct)
    apart = n * x.astype(object) - distinct.astype(object).sum(0)
    values, axes = np.linalg.eigh(np.cov(distinct.T.astype(float), bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    white = np.array([found[i].whitened for i in range(len(vectors))])
    expected = (apart / n).astype(float) @ axes[:, :8] / np.sqrt(values[:8])
    assert np.allclose(np.abs(white), np.abs(expected), atol=1e-9)
    assert [found[i].deviation for i in range(len(vectors))] == [int(d) if d < 2**63 else None for d in (apart * apart).sum(1)]
    assert np.allclose(found[0].explained, values[:8] / values.sum(), rtol=1e-12)
    assert {r.n for r in found.values()} == {n} and all(r.identity_error < 1e-9 for r in found.values())


def test_equal_eigenvalues_still_whiten(spark):
    vectors = [list(map(float, v)) for v in itertools.product((-1, 1), repeat=4)]
    found = whitened(spark, vectors)
    white = np.array([found[i].whitened for i in range(len(vectors))])
    assert np.allclose(white.T @ white / len(white), np.eye(4), atol=1e-12)
    assert found[0].explained == pytest.approx([0.25] * 4)


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    broken = [None, [None, 1.0], [nan, 1.0], [1.0, -inf], [1e300, 0.0], [1.0, 2.0, 3.0], []]
    found = whitened(spark, [[0.0, 1.0], [1.0, 1.0], [1.0, 1.0], [3.0, 1.0], *broken])
    assert sorted(found) == [0, 1, 2, 3] and found[1].whitened == found[2].whitened
    assert {r.n for r in found.values()} == {3} and all(len(r.whitened) == 1 for r in found.values())
    same = whitened(spark, [[2.0, 5.0]] * 3)
    assert len(same) == 3 and all(r.whitened == [] and r.deviation == 0 and r.n == 1 for r in same.values())
    assert whitened(spark, [None]) == {}
    assert whitening.whiten(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
