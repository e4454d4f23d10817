"""Whitening against covariances of exact fractions, on small vectors made up here."""

import math
import random
from fractions import Fraction

import numpy as np
import pytest

from rateplane.llm.whitening import covariances, exact, fit_whitening, squares_of_sums, whitened_embeddings, whole_numbers

SCHEMA = "vec_id long, embedding array<float>, whitened string, deviation int"


def vectors(n=60, d=6):
    r = random.Random(4)
    rows = []
    for i in range(n):
        base = [r.gauss(0, 1) for _ in range(d)]
        rows.append((i, [base[0] + 0.3 * base[1], *base[1:-1], 0.01 * base[-1]], "other", 1))
    odd = [None, [], [0.1] * (d - 1), [None, *[0.5] * (d - 1)], [math.nan, *[0.5] * (d - 1)], [math.inf, *[0.5] * (d - 1)]]
    return rows + rows[:5] + [(100 + i, v, None, None) for i, v in enumerate(odd)]


def test_whitening_equals_exact_fractions(spark):
    rows = vectors()
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    x = [[math.floor(64 * float(np.float32(c))) + 1_000_000 for c in v] for i, v, _, _ in rows if i < 100]
    n, d = len(x), 6
    sums = [sum(column) for column in zip(*x, strict=True)]
    means = [Fraction(s, n) for s in sums]
    expected = np.array([[float(sum((v[i] - means[i]) * (v[j] - means[j]) for v in x) / n) for j in range(d)] for i in range(d)])
    fit = fit_whitening(df, components=4)
    assert (fit.n, fit.sums, len(fit.axes)) == (n, sums, 4)
    assert np.allclose(expected @ fit.axes.T, fit.axes.T * fit.variances, rtol=0, atol=1e-9 * fit.variances[0])
    assert np.allclose(fit.variances, np.linalg.eigvalsh(expected)[::-1][:4], rtol=1e-12)
    assert np.allclose(fit.explained, fit.variances / np.trace(expected)) and fit.identity_error < 1e-9

    found = fit.transform(df).select("vec_id", "whitened", "deviation").collect()
    assert sorted(r[0] for r in found) == sorted(i for i, *_ in rows if i < 100)
    by_id = {i: v for (i, *_), v in zip(rows, x, strict=False)}
    assert all(r[2] == sum((n * v - s) ** 2 for v, s in zip(by_id[r[0]], sums, strict=True)) for r in found)
    whitened = np.array([r[1] for r in found])
    assert np.allclose(np.cov(whitened.T, bias=True), np.eye(4), atol=1e-9)


def test_squares_stay_exact_beyond_64_bits():
    x = np.array([[2**45, 5], [-(2**45), 7], [1, -(2**44)]])
    sums = exact(x, 3).sum(axis=0)
    pivot = np.array([int(s) // 3 for s in sums])
    found = covariances(3, [int(s) - 3 * int(p) for s, p in zip(sums, pivot, strict=True)], [int(v) for v in squares_of_sums(pivot)(x)])
    rows = [[Fraction(int(v)) for v in row] for row in x]
    means = [sum(c) / 3 for c in zip(*rows, strict=True)]
    assert found.tolist() == [[float(sum((r[i] - means[i]) * (r[j] - means[j]) for r in rows) / 3) for j in range(2)] for i in range(2)]
    assert whole_numbers(np.array([-0.001, 0.0, 1 / 64])).tolist() == [999_999, 1_000_000, 1_000_001]


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [1.0, 2.0]), (1, [1.0, 2.0])], [(1, [0.0, 1.0]), (2, [0.0, 2.0]), (3, None)]])
def test_tables_with_little_or_nothing_to_fit(spark, tmp_path, rows):
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(str(tmp_path / "embeddings.parquet"))
    found = whitened_embeddings(spark, str(tmp_path)).collect()
    # Only the last table has vectors that differ: two, along one dimension.
    assert sorted((r["vec_id"], r["component"], abs(round(r["whitened"], 9))) for r in found) == ([(1, 1, 1.0), (2, 1, 1.0)] if len(rows) == 3 else [])
