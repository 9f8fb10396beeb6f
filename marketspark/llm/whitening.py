"""Whitening of embeddings by exact principal components.

Entries are rounded down to whole 64ths, so sums and products of vectors are
integers without error.  From them comes the characteristic polynomial of the
scatter matrix: modulo many primes, one Spark row for each, then put together
by the Chinese remainder theorem.  All its roots are real, so Descartes' rule
counts those above any bound exactly, and halving intervals finds each
eigenvalue to any precision.  Inverse iteration then gives its component.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketspark.llm.staging import staged

STEPS = 64
OFFSET = 1_000_000
MOST = 2.0**53
ROOT_BITS = 96
"""Binary digits of an eigenvalue, counted from the highest digit of the trace."""


def whole_vectors(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """Rows (key, x) with the vectors' entries as integers; broken vectors are left out."""
    whole = F.forall("v", lambda c: c.isNotNull() & (F.abs(c) < MOST))  # NaN is above every number
    rounded = F.transform("v", lambda c: F.floor(c * STEPS) + OFFSET)
    rows = vectors.select(F.col(key).alias("key"), F.col(vector).cast("array<double>").alias("v"))
    return rows.where(F.col("v").isNotNull() & whole).select("key", rounded.alias("x"))


def rows_of(column: pa.ListArray, size: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, size)


def products(rows: DataFrame, size: int) -> np.ndarray:
    """Sums of products of all columns of ``x``, a column of ones before them, as exact integers."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size + 1), object)
        for batch in batches:
            x = np.insert(rows_of(batch.column(0), size) - OFFSET, 0, 1, axis=1)
            exact_in_floats = float(np.abs(x).max()) ** 2 * len(x) < MOST if len(x) else True
            x = x.astype(float if exact_in_floats else object)
            total += (x.T @ x).astype(np.int64 if exact_in_floats else object)
        places = [np.int32(i * (size + 1) + j) for i in range(size + 1) for j in range(i, size + 1)]
        sums = [Decimal(int(total.flat[p])) for p in places]
        yield pa.RecordBatch.from_arrays([pa.array(places, pa.int32()), pa.array(sums, pa.decimal128(38))], names=["place", "total"])

    sums = rows.select("x").mapInArrow(add_up, "place int, total decimal(38,0)").groupBy("place").agg(F.sum("total").alias("total"))
    total = np.zeros((size + 1, size + 1), object)
    for place, value in sums.collect():
        i, j = divmod(place, size + 1)
        total[i, j] = total[j, i] = int(value)
    return total


def primes(n: int) -> list[int]:
    """The ``n`` largest primes below 2^31, whose products fit 64 bits."""
    odd = np.arange(3, 46_341, 2)
    found, p = [], 2**31 - 1
    while len(found) < n:
        if (p % odd).all():
            found.append(p)
        p -= 2
    return found


def polynomial_modulo(matrix: np.ndarray, p: int) -> np.ndarray:
    """Coefficients, constant first, of the characteristic polynomial modulo a prime."""
    h = (matrix % p).astype(np.int64)
    size = len(h)
    for m in range(1, size - 1):
        below = np.flatnonzero(h[m:, m - 1])
        if not len(below):
            continue
        pivot = m + below[0]
        h[[m, pivot]] = h[[pivot, m]]
        h[:, [m, pivot]] = h[:, [pivot, m]]
        factor = h[m + 1 :, m - 1] * pow(int(h[m, m - 1]), -1, p) % p
        h[m + 1 :] = (h[m + 1 :] - factor[:, None] * h[m] % p) % p
        h[:, m] = (h[:, m] + (h[:, m + 1 :] * factor % p).sum(1)) % p
    # The polynomials of the leading blocks of the Hessenberg matrix, each from those before.
    blocks = np.zeros((size + 1, size + 1), np.int64)
    blocks[0, 0] = 1
    chain = np.zeros(0, np.int64)
    for k in range(size):
        chain = np.append(chain * h[k, k - 1] % p, 1) if k else np.ones(1, np.int64)
        shares = chain * h[: k + 1, k] % p
        blocks[k + 1, 1:] = blocks[k, :-1]
        blocks[k + 1] = (blocks[k + 1] - (shares[:, None] * blocks[: k + 1] % p).sum(0)) % p
    return blocks[size]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Exact coefficients, constant first, for a matrix of integers without negative eigenvalues."""
    size, trace = len(matrix), int(matrix.trace())
    # No coefficient is larger than if all eigenvalues were equal.
    largest = max(math.comb(size, k) * (trace // size + 1) ** k for k in range(size + 1))
    moduli = primes((2 * largest).bit_length() // 30 + 1)

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [polynomial_modulo(matrix, p) for p in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int64()))], names=["p", "rest"])

    rows = spark.createDataFrame([(p,) for p in moduli], "p long").repartition(min(len(moduli), 32)).mapInArrow(reduce, "p long, rest array<long>")
    product = math.prod(moduli)
    total = [0] * (size + 1)
    for p, rest in rows.collect():
        unit = product // p * pow(product // p, -1, p)
        total = [t + r * unit for t, r in zip(total, rest)]
    return [t % product - (product if t % product > product // 2 else 0) for t in total]


def roots_above(polynomial: list[int], bound: int) -> int:
    """How many roots lie above ``bound``, each as often as it counts; all roots must be real."""
    moved = polynomial[::-1]
    for end in range(len(moved), 1, -1):
        for i in range(1, end):
            moved[i] += bound * moved[i - 1]
    signs = [c > 0 for c in moved if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], top: int, n: int) -> tuple[list[int], int]:
    """The ``n`` largest positive roots, falling, in units of 2^-shift, and that shift.

    ``top`` is a bound that no root exceeds.
    """
    shift = max(0, ROOT_BITS - top.bit_length())
    size = len(polynomial) - 1
    scaled = [c << shift * (size - k) for k, c in enumerate(polynomial)]
    known = {0: roots_above(scaled, 0), (top << shift) + 1: 0}
    roots = []
    for k in range(1, min(n, known[0]) + 1):
        low = max(b for b, above in known.items() if above >= k)
        high = min(b for b, above in known.items() if above < k)
        while high - low > 1:
            middle = (low + high) // 2
            known[middle] = roots_above(scaled, middle)
            low, high = (middle, high) if known[middle] >= k else (low, middle)
        roots.append(high)
    return roots, shift


def in_long_doubles(matrix: np.ndarray) -> np.ndarray:
    high = matrix.astype(float)
    return high.astype(np.longdouble) + (matrix - np.vectorize(int, otypes=[object])(high)).astype(float)


def null_vector(matrix: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    """A unit vector that a nearly singular matrix sends almost to zero, at right angles to ``others``."""
    size = len(matrix)
    lower, order = matrix / (np.abs(matrix).max() or 1), np.arange(size)
    least = np.finfo(np.longdouble).eps
    for k in range(size):
        pivot = k + int(np.argmax(np.abs(lower[k:, k])))
        lower[[k, pivot]], order[[k, pivot]] = lower[[pivot, k]], order[[pivot, k]]
        if abs(lower[k, k]) < least:
            lower[k, k] = least
        lower[k + 1 :, k] /= lower[k, k]
        lower[k + 1 :, k + 1 :] -= lower[k + 1 :, k, None] * lower[k, k + 1 :]
    vector = np.random.default_rng(len(others)).standard_normal(size).astype(np.longdouble)
    for _ in range(4):
        vector = vector[order]
        for k in range(size):
            vector[k] -= lower[k, :k] @ vector[:k]
        for k in reversed(range(size)):
            vector[k] = (vector[k] - lower[k, k + 1 :] @ vector[k + 1 :]) / lower[k, k]
        for _ in range(2):
            for other in others:
                vector -= (other @ vector) * other
            vector /= np.sqrt(vector @ vector)
    return vector


def fit(fit_list: DataFrame, size: int, components: int) -> dict:
    """Mean and whitening directions of distinct integer vectors."""
    sums = products(fit_list, size)
    n = int(sums[0, 0])
    scatter = n * sums[1:, 1:] - np.outer(sums[0, 1:], sums[0, 1:])  # n^2 times the covariance
    trace = int(scatter.trace())
    found = {"n": n, "sums": [int(s) + n * OFFSET for s in sums[0, 1:]], "explained": [], "directions": np.zeros((size, 0))}
    if not trace:
        return found
    roots, shift = largest_roots(characteristic_polynomial(fit_list.sparkSession, scatter), trace, components)
    vectors = []
    for root in roots:
        vectors.append(null_vector(in_long_doubles(scatter * (1 << shift) - root * np.eye(size, dtype=int).astype(object)), vectors))
    found["explained"] = [root / (trace << shift) for root in roots]
    deviations = [math.sqrt(root / (n * n << shift)) for root in roots]
    return found | {"directions": np.stack([v.astype(float) / d for v, d in zip(vectors, deviations)], axis=1)}


def centred(x: np.ndarray, model: dict) -> np.ndarray:
    """n * x - sums, exact: as 64-bit integers if they and the sum of their squares fit, else as Python's."""
    mean = np.array([s // max(model["n"], 1) for s in model["sums"]], object)
    widest = model["n"] * (int(np.abs(x - mean.astype(np.int64)).max()) + 1) if x.size else 0
    kind = np.int64 if widest**2 * x.shape[1] < 2**63 else object
    rest = np.array(model["sums"], object) - model["n"] * mean
    return (x - mean.astype(np.int64)).astype(kind) * model["n"] - rest.astype(kind)


def identity_error(fit_list: DataFrame, size: int, model: dict) -> float:
    """The largest entry by which the whitened fit list's covariance differs from the identity."""
    n, k = model["n"], len(model["explained"])
    if not k:
        return 0.0

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k + 1, k + 1))
        for batch in batches:
            white = (centred(rows_of(batch.column(0), size), model) / n).astype(float) @ model["directions"]
            white = np.insert(white, 0, 1, axis=1)
            total += white.T @ white
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size, dtype=np.int32)), pa.array(total.ravel())], names=["place", "total"])

    sums = fit_list.select("x").mapInArrow(add_up, "place int, total double").groupBy("place").agg(F.sum("total"))
    total = np.array([value for _, value in sorted(sums.collect())]).reshape(k + 1, k + 1) / n
    return float(np.abs(total[1:, 1:] - np.outer(total[0, 1:], total[0, 1:]) - np.eye(k)).max())


def whiten(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = 16) -> DataFrame:
    """Project vectors on their first principal components, each scaled to variance one.

    One row for each vector: ``key``, ``n`` (distinct vectors that the fit
    used), ``deviation`` (sum of squares of n times the distance from the mean;
    null beyond 64 bits), ``whitened`` and ``explained`` (by component) and
    ``identity_error``.  Null vectors and those with null, non-finite or huge
    entries (2^53 and more) are left out, as are those of another length than
    most.  Directions without variance have no component, so equal vectors
    have none at all.  Copies count once in the fit, and each keeps its row.
    """
    rows = whole_vectors(vectors, key, vector)
    fit_list = staged(rows.select("x").distinct(), "distinct-vectors")
    usual = fit_list.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    size = usual["size"] if usual else 0
    fit_list = fit_list.where(F.size("x") == size)
    model = fit(fit_list, size, components) if size else {"n": 0, "sums": [], "explained": [], "directions": np.zeros((0, 0))}
    error = identity_error(fit_list, size, model)

    @F.arrow_udf("struct<deviation long, whitened array<double>>")
    def project(x: pa.Array) -> pa.Array:
        apart = centred(rows_of(x, size), model)
        squares = [int(s) if s < 2**63 else None for s in (apart * apart).sum(1).tolist()]
        white = (apart / model["n"]).astype(float) @ model["directions"]
        return pa.StructArray.from_arrays([pa.array(squares, pa.int64()), pa.array(list(white), pa.list_(pa.float64()))], names=["deviation", "whitened"])

    found = rows.where(F.size("x") == size).select("key", project(F.col("x")).alias("p"))
    return found.select(
        F.col("key").alias(key), F.lit(model["n"]).cast("long").alias("n"), "p.deviation", "p.whitened",
        F.lit(model["explained"] or None).cast("array<double>").alias("explained"), F.lit(error).alias("identity_error"),
    )
