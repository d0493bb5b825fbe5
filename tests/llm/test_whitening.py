"""Whitening against direct calculations."""

from __future__ import annotations

import math

import numpy as np
import pytest

from keyledger.llm import whitening


@pytest.mark.parametrize("widest", [1, 90, 2**45])
def test_cross_products_are_exact(widest):
    x = np.random.default_rng(3).integers(-widest, widest + 1, (700, 5)) + 1_000_000
    sums, products = whitening.cross_products(x)
    wide = x.astype(object)
    assert sums == wide.sum(axis=0).tolist() and products == (wide.T @ wide).tolist()


def rows_of(result):
    return {r.vec_id: r for r in result.collect()}


def test_against_numpy(spark, monkeypatch):
    monkeypatch.setattr(whitening, "BLOCK_ROWS", 64)
    rng = np.random.default_rng(1)
    vectors = (rng.standard_normal((500, 20)) @ rng.standard_normal((20, 20))).astype(np.float32)
    # A third of the rows are copies, which have no weight.
    vectors[-166:] = vectors[0]
    odd = [(1000, None), (1001, []), (1002, [float("nan")] * 20), (1003, [None] + [0.0] * 19), (1004, [float("inf")] * 20), (1005, [1.0])]
    table = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(vectors)] + [(*r, 1) for r in odd], "vec_id long, embedding array<float>, n int")
    found = rows_of(whitening.whiten(table))
    assert set(found) == set(range(500))

    x = np.floor(64 * vectors.astype(float)).astype(np.int64) + 1_000_000
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    variances, axes = np.linalg.eigh(np.cov((distinct - sums / n).T, bias=True))
    expected = (x - sums / n) @ axes[:, ::-1][:, :16] / np.sqrt(variances[::-1][:16])
    white = np.array([found[i].whitened for i in range(500)])
    np.testing.assert_allclose(white * np.sign(white[1] * expected[1]), expected, atol=1e-8)
    assert [found[i].deviation for i in range(500)] == ((n * x - sums) ** 2).sum(axis=1).tolist()
    np.testing.assert_allclose(found[0].explained, variances[::-1][:16] / variances.sum(), rtol=1e-9)
    assert found[0].n == n and found[0].identity_error < 1e-9


def test_large_entries(spark):
    rows = [(i, [float(i % 7) * 2.0**40, float(i)]) for i in range(50)] + [(99, [1e300, 0.0])]
    found = rows_of(whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>")))
    x = [(64 * int(v) + 1_000_000, 64 * int(w) + 1_000_000) for _, (v, w) in rows[:50]]
    sums = [sum(c) for c in zip(*x)]
    assert {i: int(r.deviation) for i, r in found.items()} == {i: sum((50 * v - s) ** 2 for v, s in zip(row, sums)) for i, row in enumerate(x)}


def test_few_distinct_rows(spark):
    same = spark.createDataFrame([(i, [1.0, 2.0]) for i in range(5)], "vec_id long, embedding array<float>")
    assert {(r.vec_id, r.n, len(r.whitened), r.deviation) for r in whitening.whiten(same).collect()} == {(i, 1, 0, 0) for i in range(5)}
    two = spark.createDataFrame([(1, [0.0, 0.0]), (2, [3.0, 4.0]), (None, [3.0, 4.0])], "vec_id long, embedding array<float>")
    found = rows_of(whitening.whiten(two))
    assert [len(r.whitened) for r in found.values()] == [1, 1, 1]
    assert math.isclose(found[1].whitened[0], -found[2].whitened[0]) and found[None].whitened == found[2].whitened
    assert whitening.whiten(two.limit(0)).count() == 0
