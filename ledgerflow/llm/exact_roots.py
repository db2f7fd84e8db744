"""Exact characteristic polynomial of an integer matrix, and its largest roots to any precision.

The polynomial is computed modulo many primes, each by a Hessenberg reduction
of its own, and put together by the Chinese remainder theorem.  For a symmetric
matrix all roots are real, so the sign changes of the polynomial's coefficients
after a shift count exactly how many roots lie beyond a point.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import SparkSession

PRIME_LIMIT = 1 << 31  # products of two residues fit in 64 bits
ROOT_BITS = 128


def large_primes() -> Iterator[int]:
    """Primes below the limit, largest first."""
    small = np.arange(3, int(PRIME_LIMIT**0.5) + 1, 2)
    return (n for n in range(PRIME_LIMIT - 1, 0, -2) if (n % small).all())


def polynomial_modulo(matrix: np.ndarray, p: int) -> np.ndarray:
    """Coefficients of the characteristic polynomial modulo ``p``, constant term first."""
    h, size = matrix.copy(), len(matrix)
    for k in range(1, size - 1):
        below = np.flatnonzero(h[k:, k - 1])
        if not len(below):
            continue
        pivot = k + below[0]
        h[[k, pivot]] = h[[pivot, k]]
        h[:, [k, pivot]] = h[:, [pivot, k]]
        factors = h[k + 1 :, k - 1] * pow(int(h[k, k - 1]), -1, p) % p
        h[k + 1 :] = (h[k + 1 :] - np.outer(factors, h[k]) % p) % p
        h[:, k] = (h[:, k] + (h[:, k + 1 :] * factors % p).sum(axis=1)) % p
    leading = np.zeros((size + 1, size + 1), dtype=np.int64)  # polynomial of each leading block
    leading[0, 0] = 1
    for k in range(size):
        weights, chain = np.empty(k + 1, dtype=np.int64), 1
        for m in range(k, -1, -1):
            weights[m] = h[m, k] * chain % p
            chain = chain * int(h[m, m - 1]) % p if m else 0
        leading[k + 1, 1:] = leading[k, :-1]
        leading[k + 1] = (leading[k + 1] - (weights[:, None] * leading[: k + 1] % p).sum(axis=0)) % p
    return leading[size]


def characteristic_polynomial(spark: SparkSession, matrix: list[list[int]]) -> list[int]:
    """Exact coefficients for a symmetric matrix without negative eigenvalues, constant term first.

    Spark deals the primes to tasks; only the matrix and the residues of its
    polynomial travel, whatever the number of rows it was computed from.
    """
    size, trace = len(matrix), sum(matrix[i][i] for i in range(len(matrix)))
    # Each coefficient is a sum of products of eigenvalues, largest when these are all equal.
    bound = max(comb(size, k) * (trace // size + 1) ** k for k in range(size + 1))
    primes, modulus = [], 1
    for p in large_primes():
        if modulus > 2 * bound:
            break
        primes.append(p)
        modulus *= p

    def residues(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [polynomial_modulo(np.array([[v % p for v in row] for row in matrix], dtype=np.int64), p) for p in batch["p"].tolist()]
            yield pd.DataFrame({"p": batch["p"], "residues": found})

    rows = spark.createDataFrame([(p,) for p in primes], "p long").mapInPandas(residues, "p long, residues array<long>").collect()
    total = [0] * (size + 1)
    for row in rows:
        others = modulus // row.p
        weight = others * pow(others, -1, row.p)
        total = [t + r * weight for t, r in zip(total, row.residues)]
    centred = [t % modulus for t in total]
    return [c - modulus if 2 * c > modulus else c for c in centred]


def _roots_beyond(coefficients: list[int], point: int) -> int:
    """Number of roots greater than ``point``, repeated ones each time; exact when all roots are real."""
    shifted = coefficients[::-1]
    for end in range(len(shifted), 1, -1):
        for i in range(1, end):
            shifted[i] += point * shifted[i - 1]
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def _value(coefficients: list[int], point: int) -> int:
    total = 0
    for c in reversed(coefficients):
        total = total * point + c
    return total


def largest_roots(coefficients: list[int], count: int) -> tuple[list[int], int]:
    """The largest positive roots, falling, as integers over 2 to the returned power; at most ``count``.

    All roots must be real and none negative.  Intervals are halved until they
    hold one root or are as narrow as the precision, which leaves 128 bits for
    the largest root.  Roots that are zero at this precision are left out.
    """
    size = len(coefficients) - 1
    total = -coefficients[-2] if size else 0
    if total <= 0:
        return [], 0
    power = max(0, ROOT_BITS - total.bit_length())
    scaled = [c << power * (size - i) for i, c in enumerate(coefficients)]
    roots: list[int] = []
    intervals = [(0, total + 1 << power, _roots_beyond(scaled, 0), 0)]  # low, high, roots beyond either
    while intervals and len(roots) < count:
        low, high, beyond_low, beyond_high = intervals.pop()
        if beyond_low == beyond_high:
            continue
        if beyond_low - beyond_high == 1:
            sign = _value(scaled, high) > 0
            while high - low > 1:
                middle = (low + high) // 2
                value = _value(scaled, middle)
                low, high = (low, middle) if value == 0 or (value > 0) == sign else (middle, high)
        if high - low <= 1:
            roots += [high] * (beyond_low - beyond_high)
            continue
        middle = (low + high) // 2
        beyond = _roots_beyond(scaled, middle)
        intervals += [(low, middle, beyond_low, beyond), (middle, high, beyond, beyond_high)]
    least = 1 << ROOT_BITS - 100
    return [root for root in roots[:count] if root > least], power
