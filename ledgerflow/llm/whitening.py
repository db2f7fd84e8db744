"""Whitening of embeddings by principal components of an exactly known covariance.

Vectors are rounded to integers, so that the sums behind their covariance are
exact in any order and on any number of machines.  From the integer scatter
matrix come the exact characteristic polynomial, its largest roots and, by
inverse iteration in the null space that belongs to each root, the components.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from math import gcd

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.exact_roots import characteristic_polynomial, largest_roots
from ledgerflow.session import stored

STEPS_PER_UNIT = 64
OFFSET = 1_000_000
COMPONENTS = 16
# Larger entries have no 64-bit integer with room for the offset.
LARGEST_ENTRY = 2.0**55
DIGIT_BITS = 20
BLOCK_ROWS = 1 << 12  # sums of that many products of two digits are exact in double precision
LOW_BITS = 60


def rounded(embedding: Column) -> Column:
    """Entries in steps of 1/64, counted from minus one million; NULL for a vector with an unusable entry."""
    usable = lambda c: F.coalesce(F.abs(c.cast("double")) < LARGEST_ENTRY, F.lit(False))  # NaN counts as larger than any number
    steps = F.transform(embedding, lambda c: F.floor(c.cast("double") * STEPS_PER_UNIT) + OFFSET)
    return F.when(F.forall(embedding, usable), steps)


def _matrix(batch: pa.RecordBatch, column: int, size: int) -> np.ndarray:
    return batch.column(column).flatten().to_numpy(zero_copy_only=False).reshape(-1, size) - OFFSET


def exact_products(rows: np.ndarray) -> np.ndarray:
    """``rows.T @ rows`` in Python integers; entries are split into digits whose products add up exactly."""
    total = np.zeros((rows.shape[1], rows.shape[1]), dtype=object)
    for start in range(0, len(rows), BLOCK_ROWS):
        rest, digits = rows[start : start + BLOCK_ROWS], []
        while np.abs(rest).max() >= 1 << DIGIT_BITS:
            digits.append((rest & ((1 << DIGIT_BITS) - 1)).astype(np.float64))
            rest = rest >> DIGIT_BITS
        digits.append(rest.astype(np.float64))
        for i, a in enumerate(digits):
            for j, b in enumerate(digits):
                total += (a.T @ b).astype(np.int64).astype(object) << DIGIT_BITS * (i + j)
    return total


def scatter(vectors: DataFrame, size: int) -> tuple[int, list[int], list[list[int]]]:
    """Number of rows, sums per dimension less the offset, and n² times their covariance, from one column of rounded vectors."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size + 1), dtype=object)
        for batch in batches:
            rows = _matrix(batch, 0, size)
            total += exact_products(np.hstack((np.ones((len(rows), 1), dtype=np.int64), rows)))
        i, j = np.triu_indices(size + 1)
        values = total[i, j]
        halves = [pa.array([Decimal(v) for v in half], pa.decimal128(38, 0)) for half in (values >> LOW_BITS, values & ((1 << LOW_BITS) - 1))]
        yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), *halves], ["i", "j", "high", "low"])

    parts = vectors.mapInArrow(products, "i int, j int, high decimal(38,0), low decimal(38,0)")
    sums = [[0] * (size + 1) for _ in range(size + 1)]
    for row in parts.groupBy("i", "j").agg(F.sum("high").alias("high"), F.sum("low").alias("low")).collect():
        sums[row.i][row.j] = sums[row.j][row.i] = (int(row.high) << LOW_BITS) + int(row.low)
    n, first = sums[0][0], sums[0][1:]
    return n, first, [[n * sums[i + 1][j + 1] - first[i] * first[j] for j in range(size)] for i in range(size)]


def _solved(matrix: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Solution of a nearly singular system by elimination with row exchanges, in the precision of its input."""
    a, size = np.column_stack((matrix, right)), len(matrix)
    least = np.finfo(a.dtype).eps * np.abs(matrix).max()
    for k in range(size):
        pivot = k + np.argmax(np.abs(a[k:, k]))
        a[[k, pivot]] = a[[pivot, k]]
        if abs(a[k, k]) < least:
            a[k, k] = least
        a[k + 1 :, k:] -= np.outer(a[k + 1 :, k] / a[k, k], a[k, k:])
    for k in range(size - 1, -1, -1):
        a[k, -1] = (a[k, -1] - a[k, k + 1 : size] @ a[k + 1 :, -1]) / a[k, k]
    return a[:, -1]


def components(matrix: list[list[int]], roots: list[int], power: int) -> np.ndarray:
    """Unit eigenvectors as columns; those of equal roots span their null space and are orthogonal."""
    trace = sum(row[i] for i, row in enumerate(matrix))
    exact = lambda numerator, denominator: np.longdouble(numerator * (1 << 80) // denominator) / np.longdouble(1 << 80)
    relative = np.array([[exact(v, trace) for v in row] for row in matrix])
    found = np.zeros((len(matrix), 0), dtype=np.longdouble)
    random = np.random.default_rng(13)
    for root in roots:
        shifted = relative - np.eye(len(matrix), dtype=np.longdouble) * exact(root, trace << power)
        vector = random.normal(size=len(matrix)).astype(np.longdouble)
        for _ in range(4):
            vector = _solved(shifted, vector / np.sqrt(vector @ vector))
            for _ in range(2):  # the second pass removes what rounding left of the first
                vector = vector - found @ (found.T @ vector)
        found = np.column_stack((found, vector * np.sign(vector[np.argmax(np.abs(vector))]) / np.sqrt(vector @ vector)))
    return found.astype(np.float64)


def _identity_error(vectors: DataFrame, whiten, size: int, count: int, n: int) -> float:
    """Largest departure of the whitened vectors' covariance from the identity, measured on the vectors."""

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((count + 1, count + 1))
        for batch in batches:
            white = whiten(_matrix(batch, 0, size))[1]
            white = np.hstack((np.ones((len(white), 1)), white))
            total += white.T @ white
        i, j = np.indices(total.shape).reshape(2, -1)
        yield pa.RecordBatch.from_pydict({"i": pa.array(i, pa.int32()), "j": pa.array(j, pa.int32()), "total": total.ravel()})

    sums = np.zeros((count + 1, count + 1))
    for row in vectors.mapInArrow(moments, "i int, j int, total double").groupBy("i", "j").agg(F.sum("total").alias("total")).collect():
        sums[row.i, row.j] = row.total / n
    return float(np.abs(sums[1:, 1:] - np.outer(sums[0, 1:], sums[0, 1:]) - np.eye(count)).max())


def whitened_embeddings(
    vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", count: int = COMPONENTS
) -> DataFrame:
    """One row (vec_id, component, n, deviation, whitened, explained, identity_error) per usable vector and component.

    The fit counts each distinct rounded vector once, so copies don't move it;
    every usable row is projected, repeated ones too.  Rows without a vector, or
    with a NULL, non-finite or absurdly large entry, are left out, as are those
    whose length is not the most common one (the greater at a tie).
    Components are numbered by falling variance; directions without variance
    cannot be whitened and are left out, so equal vectors only, or no vector,
    give no rows.  ``deviation`` is n² times the squared distance from the mean.
    """
    spark = vectors.sparkSession
    usable = vectors.select(F.col(vec_id).alias("vec_id"), rounded(F.col(embedding)).alias("x")).filter(F.size("x") > 0)
    fit = stored(usable.select("x").distinct(), "fitted-vectors")
    schema = f"vec_id {usable.schema['vec_id'].dataType.simpleString()}, deviation decimal(38,0), whitened array<double>"
    lengths = fit.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    size = lengths.size if lengths else 1
    fit = fit.filter(F.size("x") == size)
    n, sums, matrix = scatter(fit, size)
    shared = gcd(*(v for row in matrix for v in row)) or 1
    reduced = [[v // shared for v in row] for row in matrix]
    roots, power = largest_roots(characteristic_polynomial(spark, reduced), count)
    trace = sum(reduced[i][i] for i in range(size))
    explained = [root / (trace << power) for root in roots]
    # Variance of each component in squared steps.
    deviations = np.sqrt([float(root * shared) / (n * n << power) for root in roots])
    directions = components(reduced, roots, power) / deviations if roots else np.zeros((size, 0))

    def whiten(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """n times the centred vectors, exact, and their whitened components."""
        wide = n * max(int(np.abs(rows).max(initial=0)), 1) >= 1 << 61
        centred = (rows.astype(object) if wide else rows) * n - np.array(sums, dtype=object if wide else np.int64)
        return centred, (centred / n).astype(np.float64) @ directions

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            centred, white = whiten(_matrix(batch, 1, size))
            small = int(np.abs(centred).max(initial=0)) ** 2 * size < 1 << 63
            squares = (centred**2 if small else centred.astype(object) ** 2).sum(axis=1)
            deviation = pa.array([Decimal(int(s)) for s in squares], pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays([batch.column(0), deviation, pa.array(list(white))], ["vec_id", "deviation", "whitened"])

    if not roots:
        rows = spark.createDataFrame([], schema)
        error = 0.0
    else:
        rows = usable.filter(F.size("x") == size).mapInArrow(project, schema)
        error = _identity_error(fit, whiten, size, len(roots), n)
    shares = F.array(*map(F.lit, explained)).cast("array<double>")
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("at")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )
