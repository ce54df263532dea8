"""Whitening against numpy's eigenproblem of the whole table."""

import numpy as np
import pytest

from yardline.llm import whitening


def _scatter(x):
    away = x - x.mean(axis=0)
    return away.T @ away


@pytest.mark.parametrize("kind", ["random", "repeated", "few directions", "constant", "far apart"])
def test_incremental_spectrum_equals_whole_problem(kind):
    rng = np.random.default_rng(3)
    x = rng.normal(0, 100, (80, 12)) + 100_000
    if kind == "repeated":
        x[20:] = x[:20].repeat(3, axis=0)
    elif kind == "few directions":
        x[:, 3:] = 7.0
    elif kind == "constant":
        x[:] = 5.0
    elif kind == "far apart":
        x *= 10.0 ** -np.arange(12)
    whole, first, second = (whitening.Spectrum(12) for _ in range(3))
    for i, row in enumerate(x):
        whole.add(row)
        (first if i < 30 else second).add(row)
    first.merge(second)
    for s in (whole, first):
        scatter = _scatter(x)
        size = max(1.0, np.abs(scatter).max())
        assert s.count == 80 and np.allclose(s.mean, x.mean(axis=0))
        assert np.allclose(s.vectors.T @ s.vectors, np.eye(12), atol=1e-11)
        assert np.abs(s.vectors * s.values @ s.vectors.T - scatter).max() <= 1e-10 * size


def _expected(vectors):
    x = np.floor(1024 * np.array(vectors, float)).astype(object) + 100_000
    n, sums = len(x), x.sum(axis=0)
    deviation = [(sum((n * a - s) ** 2 for a, s in zip(row, sums))) for row in x]
    away = ((n * x - sums) / n).astype(float)
    e, v = np.linalg.eigh(away.T @ away / n)
    return deviation, away @ v[:, ::-1] / np.sqrt(e[::-1]), e[::-1] / e.sum()


def test_whitened_rows_equal_whole_problem(spark):
    rng = np.random.default_rng(4)
    good = (rng.normal(0, 0.2, (300, 10)) @ rng.normal(0, 1, (10, 10))).astype(np.float32).tolist()
    good += [good[0], good[0]]
    bad = [None, [], [None] * 10, [*good[1][:9], float("nan")], [*good[1][:9], float("inf")], [*good[1][:9], None], good[1][:9]]
    rows = [(i, v, 5, 0.5) for i, v in enumerate(good + bad)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, component int, vector double").repartition(40)
    got = whitening.whiten(table).collect()
    deviation, whitened, explained = _expected(good)
    assert sorted((r["vec_id"], r["component"]) for r in got) == [(i, c) for i in range(302) for c in range(1, 9)]
    values = np.zeros((302, 8))
    for r in got:
        assert r["n"] == 302 and int(r["deviation"]) == deviation[r["vec_id"]] and r["identity_error"] < 1e-9
        assert abs(r["explained"] / explained[r["component"] - 1] - 1) < 1e-9
        values[r["vec_id"], r["component"] - 1] = r["whitened"]
    signs = np.sign((values * whitened[:, :8]).sum(axis=0))
    assert np.abs(values - signs * whitened[:, :8]).max() < 1e-8


def test_deviation_is_exact_beyond_64_bits():
    units = np.array([[3 << 40, 5], [-(7 << 40), 9]])
    sums = units.sum(axis=0)
    centre = whitening.Centre(2, sums // 2, sums % 2)
    assert centre.deviations(units) == [sum((2 * int(a) - int(s)) ** 2 for a, s in zip(row, sums)) for row in units]


@pytest.mark.parametrize("vectors", [[], [None], [[0.5, 1.0]], [[0.5, 1.0]] * 3])
def test_tables_without_variance_have_no_components(spark, vectors):
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")
    assert whitening.whiten(table).count() == 0
