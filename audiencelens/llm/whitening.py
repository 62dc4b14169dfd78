"""Whitening of embeddings with components from an exact polynomial.

Vectors become whole numbers, so their scatter matrix is a matrix of exact
integers. Spark sums it over all rows. Its characteristic polynomial is found
modulo many primes, by reduction to Hessenberg form, and put together with the
Chinese remainder theorem. The polynomial's roots are all real, so counting
sign changes says exactly how many lie above any point; halving intervals
isolates them to any precision, however close they are. A component is the null
vector of the matrix less its root, found by inverse iteration in decimals.

Only the sums depend on the number of rows. All else depends on the number of
dimensions, and no more than a matrix of that size leaves the tasks.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from decimal import Decimal, localcontext
from math import log2, prod

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMPONENTS = 32
#: Entries are multiplied by this and rounded down.
SCALE = 64
#: Roots are found to this many binary places of their own size.
ROOT_BITS = 100
#: Decimal digits of the inverse iteration.
DIGITS = 70
#: Sums of products below this are exact in double precision.
EXACT = 2.0**53


def whole_vectors(batch: pa.RecordBatch, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and whole entries of the usable vectors with ``size`` entries."""
    column = batch.column(batch.schema.get_field_index("embedding"))
    rows = np.flatnonzero(pc.equal(pc.list_value_length(column), size).fill_null(False).to_numpy(zero_copy_only=False))
    entries = pc.list_flatten(column.take(pa.array(rows))).to_numpy(zero_copy_only=False).astype(float).reshape(-1, size)
    usable = np.isfinite(entries).all(axis=1)
    return rows[usable], np.floor(SCALE * entries[usable])


def exact_products(vectors: np.ndarray) -> np.ndarray:
    """Sums of products of all pairs of columns, as Python integers."""
    if np.abs(vectors).max(initial=0) ** 2 * len(vectors) >= EXACT:
        vectors = np.vectorize(int, otypes=[object])(vectors)
        return vectors.T @ vectors
    return (vectors.T @ vectors).astype(np.int64).astype(object)


def summed_products(vectors: DataFrame) -> dict[int, np.ndarray]:
    """For each vector length: number of vectors, sums and sums of products, as one matrix.

    A column of ones stands before the others. One matrix a length comes to the driver."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            lengths = pc.unique(pc.list_value_length(batch.column(0))).to_pylist()
            for size in filter(None, lengths):
                _, whole = whole_vectors(batch, size)
                made = exact_products(np.hstack([np.ones((len(whole), 1)), whole]))
                totals[size] = totals.get(size, 0) + made
        for size, total in totals.items():
            places = np.arange(total.size)
            values = pa.array([Decimal(int(v)) for v in total.flat], pa.decimal128(38))
            yield pa.RecordBatch.from_arrays([pa.array(np.full(total.size, size)), pa.array(places), values], ["size", "place", "value"])

    sums = vectors.select("embedding").mapInArrow(run, "size long, place long, value decimal(38,0)")
    found: dict[int, np.ndarray] = {}
    for size, place, value in sums.groupBy("size", "place").agg(F.sum("value")).collect():
        found.setdefault(size, np.zeros((size + 1) ** 2, object))[place] = int(value)
    return {size: total.reshape(size + 1, size + 1) for size, total in found.items()}


def primes_below(start: int, bits: float) -> list[int]:
    """Primes from ``start`` down whose product has more than ``bits`` binary places."""
    found: list[int] = []
    while sum(map(log2, found)) <= bits:
        start -= 1
        if is_prime(start):
            found.append(start)
    return found


def is_prime(n: int) -> bool:
    """Miller-Rabin with bases that decide every number from 8 to 3.2 billion."""
    odd, twos = n - 1, 0
    while odd % 2 == 0:
        odd, twos = odd // 2, twos + 1
    for base in (2, 3, 5, 7):
        power = pow(base, odd, n)
        if power in (1, n - 1):
            continue
        if not any((power := power * power % n) == n - 1 for _ in range(twos - 1)):
            return False
    return True


def polynomial_modulo(matrix: np.ndarray, p: int) -> np.ndarray:
    """Coefficients, constant first, of the characteristic polynomial modulo a prime below 2^31."""
    h = (matrix % p).astype(np.int64)
    size = len(h)
    for k in range(1, size - 1):
        below = np.flatnonzero(h[k:, k - 1])
        if not len(below):
            continue
        pivot = k + below[0]
        h[[k, pivot]] = h[[pivot, k]]
        h[:, [k, pivot]] = h[:, [pivot, k]]
        factors = h[k + 1 :, k - 1] * pow(int(h[k, k - 1]), -1, p) % p
        h[k + 1 :] = (h[k + 1 :] - factors[:, None] * h[k] % p) % p
        h[:, k] = (h[:, k] + (h[:, k + 1 :] * factors % p).sum(axis=1)) % p
    found = np.zeros((size + 1, size + 1), np.int64)  # row k: polynomial of the first k rows and columns
    found[0, 0] = 1
    weights = np.zeros(0, np.int64)
    for k in range(size):
        if k:
            weights = np.append(weights, 1) * h[k, k - 1] % p
        found[k + 1, 1:] = found[k, :-1]
        found[k + 1] -= found[k] * h[k, k] % p
        found[k + 1] -= (found[:k] * (weights * h[:k, k] % p)[:, None] % p).sum(axis=0)
        found[k + 1] %= p
    return found[size]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Exact integer coefficients, constant first, for a matrix without negative eigenvalues."""
    size = len(matrix)
    # All coefficients together are at most the product of (1 + root), so at most (1 + mean root)^size.
    primes = primes_below(1 << 31, size * log2(1 + int(np.trace(matrix)) // size + 1) + 2)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chosen = batch.column(0).to_pylist()
            made = pa.array([polynomial_modulo(matrix, p).tolist() for p in chosen], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), made], ["p", "residues"])

    tasks = min(len(primes), spark.sparkContext.defaultParallelism)
    rows = spark.createDataFrame([(p,) for p in primes], "p long").repartition(tasks).mapInArrow(run, "p long, residues array<long>")
    product, coefficients = prod(primes), [0] * (size + 1)
    for p, residues in rows.collect():
        others = product // p
        share = others * pow(others, -1, p)
        coefficients = [c + share * r for c, r in zip(coefficients, residues)]
    reduced = (c % product for c in coefficients)
    return [c - product if 2 * c > product else c for c in reduced]


def roots_above(polynomial: list[int], point: int, places: int) -> int:
    """How many roots exceed ``point`` / 2^``places``, for a polynomial with real roots only.

    Shifted to the point, it has as many sign changes as positive roots."""
    size = len(polynomial) - 1
    shifted = [c << places * (size - k) for k, c in enumerate(polynomial)]
    for first in range(size):
        for k in range(size - 1, first - 1, -1):
            shifted[k] += point * shifted[k + 1]
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def value_above_zero(polynomial: list[int], point: int, places: int) -> bool:
    total = 0
    for k, c in enumerate(reversed(polynomial)):
        total = total * point + (c << places * k)
    return total > 0


def largest_roots(polynomial: list[int], count: int) -> list[tuple[int, int, int]]:
    """The positive roots from the largest down, as (root x 2^places, places, how often).

    Roots that agree to ``ROOT_BITS`` binary places count as one repeated root."""
    while polynomial[0] == 0:
        polynomial = polynomial[1:]
    size = len(polynomial) - 1
    top = 1 << (abs(polynomial[-2]).bit_length() + 1 if size else 1)  # above the sum of all roots
    found: list[tuple[int, int, int]] = []
    waiting = [(0, top, 0, size, 0)] if size else []
    while waiting and sum(times for *_, times in found) < count:
        low, high, places, above_low, above_high = waiting.pop()
        inside = above_low - above_high
        if not inside:
            continue
        if high - low <= max(low >> ROOT_BITS, 1):
            if low >> ROOT_BITS:
                found.append((high, places, inside))
                continue
            low, high, places = low << 32, high << 32, places + 32
        middle = (low + high) // 2
        if inside == 1:  # only the sign at the middle is needed
            right = value_above_zero(polynomial, middle, places) == (above_high % 2 == 1)
            above = above_high + right
        else:
            above = roots_above(polynomial, middle, places)
        waiting += [(low, middle, places, above_low, above), (middle, high, places, above, above_high)]
    return found


def null_vectors(matrix: np.ndarray, root: Decimal, count: int) -> list[np.ndarray]:
    """Orthogonal unit vectors that the matrix only stretches by ``root``, by inverse iteration."""
    size, pick = len(matrix), random.Random(11)
    rest = np.array([[Decimal(int(v)) for v in row] for row in matrix], object).reshape(size, size)
    rest[np.diag_indices(size)] -= root
    tiny = (abs(root) + 1).scaleb(-DIGITS)
    order = np.arange(size)
    for k in range(size):
        pivot = k + int(np.argmax(np.abs(rest[k:, k])))
        rest[[k, pivot]], order[[k, pivot]] = rest[[pivot, k]], order[[pivot, k]]
        rest[k, k] = rest[k, k] or tiny
        rest[k + 1 :, k] /= rest[k, k]
        rest[k + 1 :, k + 1 :] -= np.outer(rest[k + 1 :, k], rest[k, k + 1 :])
    found: list[np.ndarray] = []
    for _ in range(count):
        vector = np.array([Decimal(pick.randint(1, 10**6)) for _ in range(size)], object)
        for _ in range(3):
            vector = vector[order]
            for k in range(1, size):
                vector[k] -= rest[k, :k] @ vector[:k]
            for k in reversed(range(size)):
                vector[k] = (vector[k] - (rest[k, k + 1 :] * vector[k + 1 :]).sum()) / rest[k, k]
            for _ in range(2):
                for other in found:
                    vector = vector - other * (other @ vector)
                vector = vector / (vector @ vector).sqrt()
        found.append(vector)
    return found


def principal_components(spark: SparkSession, matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of an exact matrix and, as columns, their unit eigenvectors divided by their roots."""
    values, vectors = [], []
    roots = largest_roots(characteristic_polynomial(spark, matrix), count)
    with localcontext(prec=DIGITS):
        for root, places, times in roots:
            value = Decimal(root) / (1 << places)
            for vector in null_vectors(matrix, value, times):
                values.append(float(value))
                vectors.append((vector / value.sqrt()).astype(float))
    return np.array(values[:count]), np.array(vectors[:count]).T


def whiten(vectors: DataFrame, count: int = COMPONENTS) -> DataFrame:
    """Each vector's coordinates on the main components, scaled to unit variance.

    ``vectors`` has vec_id and embedding; other columns are not read. A null
    vector, or one with null or non-finite entries, has no rows, and neither has
    one whose length is not the most common (the shorter, if tied). Repeated
    rows count each time. Entries x are the floor of 64 times the given ones.

    For a vector and component: ``n`` vectors in all, ``deviation``, the exact
    squared distance from the mean times n^2 (null beyond 64 bits), ``whitened``,
    the ``explained`` share of the variance and ``identity_error``, the largest
    difference between the covariance of all ``whitened`` and the identity.
    Directions without variance make no components, so equal vectors, or none,
    have no rows.
    """
    spark = vectors.sparkSession
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    totals = summed_products(vectors)
    if not totals:
        return spark.createDataFrame([], schema)
    size = max(totals, key=lambda length: (totals[length][0, 0], -length))
    n, sums = totals[size][0, 0], totals[size][0, 1:]
    scatter = n * totals[size][1:, 1:] - np.outer(sums, sums)
    if not np.trace(scatter):
        return spark.createDataFrame([], schema)
    values, axes = principal_components(spark, scatter, count)
    explained = values / float(np.trace(scatter))

    def deviations(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers and exact n x - S; doubles where they are exact, else integers."""
        rows, whole = whole_vectors(batch, size)
        if n * np.abs(whole).max(initial=0) * 2 >= EXACT:
            whole = np.vectorize(int, otypes=[object])(whole) if len(whole) else whole.astype(object)
            return rows, n * whole - sums
        return rows, n * whole - sums.astype(float)

    # Eigenvalues of the scatter are n^2 those of the covariance, so n x - S over their roots is whitened.
    def squares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(values), len(values)))
        for batch in batches:
            made = deviations(batch)[1].astype(float) @ axes
            total += made.T @ made
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "value"])

    spread = vectors.select("embedding").mapInArrow(squares, "place long, value double").groupBy("place").agg(F.sum("value"))
    covariance = np.zeros(len(values) ** 2)
    for place, value in spread.collect():
        covariance[place] = value / n
    error = float(np.abs(covariance.reshape(len(values), -1) - np.eye(len(values))).max())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, exact = deviations(batch)
            distances = (exact**2).sum(axis=1)
            if distances.max(initial=0) >= EXACT:
                distances = [sum(int(v) ** 2 for v in row) for row in exact]
            made = exact.astype(float) @ axes
            parts, each = len(values), np.repeat(np.arange(len(rows)), len(values))
            ids = batch.column(batch.schema.get_field_index("vec_id")).take(pa.array(rows[each]))
            fits = pa.array([int(v) if v < 1 << 63 else None for v in distances], pa.int64())
            columns = [
                ids.cast(pa.int64()),
                pa.array(np.tile(np.arange(1, parts + 1, dtype=np.int32), len(rows))),
                pa.array(np.full(len(each), n, np.int64)),
                fits.take(pa.array(each)),
                pa.array(made.ravel()),
                pa.array(np.tile(explained, len(rows))),
                pa.array(np.full(len(each), error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, [field.split()[0] for field in schema.split(", ")])

    return vectors.select("vec_id", "embedding").mapInArrow(run, schema)
