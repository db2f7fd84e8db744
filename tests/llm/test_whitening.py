import math
import random
from fractions import Fraction

import numpy as np
import pytest

from ledgerflow.llm.exact_roots import characteristic_polynomial, largest_roots
from ledgerflow.llm.whitening import exact_products, whitened_embeddings

SCHEMA = "vec_id long, embedding array<float>"


def rounded(vector):
    return tuple(math.floor(64 * float(np.float32(c))) + 1_000_000 for c in vector)


def test_polynomial_equals_exact_elimination(spark):
    rng = random.Random(2)
    half = [[rng.randrange(-99, 99) for _ in range(6)] for _ in range(5)]
    matrix = [[sum(row[i] * row[j] for row in half) for j in range(6)] for i in range(6)]
    coefficients = characteristic_polynomial(spark, matrix)
    assert coefficients[-1] == 1 and coefficients[0] == 0  # five rows span at most five dimensions
    for x in range(-3, 4):
        rest, determinant = [[Fraction((i == j) * x - v) for j, v in enumerate(row)] for i, row in enumerate(matrix)], Fraction(1)
        while rest:
            pivot = next((i for i, row in enumerate(rest) if row[0]), None)
            if pivot is None:
                determinant = Fraction(0)
                break
            first = rest.pop(pivot)
            determinant *= first[0] * (-1) ** pivot
            rest = [[v - row[0] / first[0] * w for v, w in zip(row, first)][1:] for row in rest]
        assert sum(c * x**k for k, c in enumerate(coefficients)) == determinant


def test_roots_are_precise_and_repeat():
    # (x - 3)² (x - 2) (x² - 4x + 2) x, whose other roots are 2 ± √2.
    polynomial = np.polynomial.Polynomial([9, -6, 1]) * np.polynomial.Polynomial([-2, 1]) * np.polynomial.Polynomial([2, -4, 1]) * np.polynomial.Polynomial([0, 1])
    roots, power = largest_roots([int(c) for c in polynomial.coef], 10)
    values = [root / 2**power for root in roots]
    assert values == pytest.approx([2 + 2**0.5, 3, 3, 2, 2 - 2**0.5], rel=1e-15)
    assert len(largest_roots([int(c) for c in polynomial.coef], 2)[0]) == 2
    assert largest_roots([0, 0, 1], 4) == ([], 0)


def test_products_of_large_numbers_are_exact():
    rows = np.array([[2**61, -5], [-(2**60) - 1, 2**33], [7, -1]], dtype=np.int64)
    want = [[sum(int(r[i]) * int(r[j]) for r in rows) for j in range(2)] for i in range(2)]
    assert exact_products(rows).tolist() == want


def test_whitened_rows(spark):
    rng = np.random.default_rng(4)
    vectors = (rng.normal(size=(200, 20)) @ rng.normal(size=(20, 20))).tolist()
    # Copies, a repeated row, and rows that can't be used.
    odd = [(500, vectors[0]), (501, vectors[0]), (501, vectors[0]), (None, vectors[1]), (502, None), (503, []), (504, [1.0] * 3)]
    odd += [(505, [None, *vectors[2][1:]]), (506, [float("nan"), *vectors[2][1:]]), (507, [float("-inf"), *vectors[2][1:]])]
    rows = whitened_embeddings(spark.createDataFrame([*enumerate(vectors), *odd], SCHEMA)).toPandas()
    assert len(rows) == 204 * 16 and set(rows["n"]) == {200}
    assert set(rows["component"]) == set(range(1, 17)) and rows["identity_error"].max() < 1e-9
    x = np.array([rounded(v) for v in vectors])
    covariance = np.cov(x.T, bias=True)
    values, directions = np.linalg.eigh(covariance)
    for k in range(16):
        own = rows[rows["component"] == k + 1].set_index("vec_id")
        want = (x - x.mean(axis=0)) @ directions[:, -1 - k] / values[-1 - k] ** 0.5
        got = own.loc[list(range(200)), "whitened"].to_numpy()
        assert np.abs(got * np.sign(got @ want) - want).max() < 1e-9
        assert own["explained"].iloc[0] == pytest.approx(values[-1 - k] / values.sum())
        assert own.loc[500, "whitened"] == own.loc[0, "whitened"]
    deviation = rows[(rows["vec_id"] == 3)]["deviation"].iloc[0]
    assert int(deviation) == sum((200 * int(v) - int(s)) ** 2 for v, s in zip(x[3], x.sum(axis=0)))


def test_equal_variances_and_flat_directions(spark):
    # A cross: equal variance along two axes, none along the third.
    rows = [(1, [1.0, 0.0, 5.0]), (2, [-1.0, 0.0, 5.0]), (3, [0.0, 1.0, 5.0]), (4, [0.0, -1.0, 5.0])]
    found = whitened_embeddings(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == 8 and {r.explained for r in found} == {0.5}
    assert found[0].identity_error < 1e-12


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [2.0, 3.0]), (2, [2.0, 3.0])]])
def test_nothing_to_whiten(spark, rows):
    found = whitened_embeddings(spark.createDataFrame(rows, SCHEMA))
    assert found.count() == 0 and len(found.columns) == 7
