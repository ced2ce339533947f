"""Whitening against plain exact arithmetic over all vectors."""

from fractions import Fraction

import numpy as np
import pytest

from nacelle.llm import whitening

SCHEMA = "vec_id bigint, embedding array<float>, n int, vector string, id string"


def table(spark, vectors):
    return spark.createDataFrame([(k, v, 1, "x", "y") for k, v in vectors], SCHEMA)


def exact_covariance(x):
    """By definition, in fractions."""
    n, dims = len(x), len(x[0])
    mean = [Fraction(sum(row[i] for row in x), n) for i in range(dims)]
    return [[sum((row[i] - mean[i]) * (row[j] - mean[j]) for row in x) / n for j in range(dims)] for i in range(dims)]


@pytest.mark.parametrize("large", [1, 1e9])
def test_squares_of_sums_give_the_exact_covariance(large):
    rng = np.random.default_rng(4)
    x = whitening.on_grid(rng.normal(size=(40, 5)) @ rng.normal(size=(5, 5)) * large)
    sums = x.sum(axis=0)
    centre = np.round(sums / len(x)).astype(np.int64)
    found = whitening.squares(x - centre)
    total = {(i, j): found[i, j] for i in range(5) for j in range(i, 5)}
    got = whitening.covariance(total, [int(s) - 40 * int(c) for s, c in zip(sums, centre)], 40)
    expected = exact_covariance([[int(v) for v in row] for row in x])
    assert got.tolist() == [[float(v) for v in row] for row in expected]


def test_whitened_vectors_with_odd_rows(spark):
    rng = np.random.default_rng(9)
    good = (rng.normal(size=(300, 6)) * [5, 4, 3, 2, 1, 0.5] + 7).astype(np.float32).tolist()
    rows = list(enumerate(good)) + [(0, good[0]), (None, good[1])]
    bad = [(900, None), (901, []), (902, [None] * 6), (903, [1.0] * 5 + [float("nan")]), (904, [float("-inf")] * 6), (905, [3e38] * 6)]
    got = whitening.whiten(table(spark, rows + bad), components=4).collect()
    x = [[int(np.floor(np.float64(np.float32(c)) * 1024)) + 100_000 for c in v] for _, v in rows]
    n, sums = len(x), [sum(col) for col in zip(*x)]
    assert len(got) == 4 * n and {r["n"] for r in got} == {n} and {r["component"] for r in got} == {1, 2, 3, 4}
    deviations = sorted(sum((n * v - s) ** 2 for v, s in zip(row, sums)) for row in x)
    assert sorted(int(r["deviation"]) for r in got if r["component"] == 1) == deviations
    values, vectors = np.linalg.eigh(np.array(exact_covariance(x), float))
    for k in range(1, 5):
        mine = {r["vec_id"]: r["whitened"] for r in got if r["component"] == k}
        plain = {key: (np.array(v, float) - np.array(sums) / n) @ vectors[:, -k] / np.sqrt(values[-k]) for (key, _), v in zip(rows, x)}
        sign = np.sign(mine[5] * plain[5])
        assert all(abs(mine[key] - sign * plain[key]) < 1e-8 for key in plain)
        assert {round(r["explained"], 10) for r in got if r["component"] == k} == {round(values[-k] / values.sum(), 10)}
    assert got[0]["identity_error"] < 1e-9


def test_without_variance_and_without_rows(spark):
    flat = whitening.whiten(table(spark, [(k, [1.0, 2.0 + k % 2, 5.0]) for k in range(10)]), components=3).collect()
    assert len(flat) == 30
    assert [r["whitened"] is None for r in sorted(flat, key=lambda r: r["component"])] == [False] * 10 + [True] * 20
    same = whitening.whiten(table(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0])])).collect()
    assert len(same) == 4 and all(r["whitened"] is None and r["deviation"] == 0 for r in same)
    empty = whitening.whiten(table(spark, [(1, None)]))
    assert empty.count() == 0 and empty.columns == whitening.whiten(table(spark, [(1, [1.0])])).columns
    with pytest.raises(ValueError, match="lengths"):
        whitening.whiten(table(spark, [(1, [1.0]), (2, [1.0, 2.0])]))
