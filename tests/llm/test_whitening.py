"""Whitening against numpy's own decomposition."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from roastline.llm import whitening


def rows_of(white):
    return {r.vec_id: r for r in white.collect()}


@pytest.mark.parametrize("width, wanted", [(12, 5), (60, 3)])
def test_components_equal_a_full_decomposition(spark, width, wanted):
    rng = np.random.default_rng(2)
    x = np.floor(rng.standard_normal((300, width)) * 0.7 ** np.arange(width) * 1000).astype(int) + 1_000_000
    got = rows_of(whitening.whiten(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, vector array<long>"), wanted=wanted))
    centred = x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / 300)
    values, vectors = values[::-1][:wanted], vectors[:, ::-1][:, :wanted]
    want = centred @ vectors / np.sqrt(values)
    have = np.array([got[i].whitened for i in range(300)])
    assert np.allclose(have * np.sign((have * want).sum(axis=0)), want, atol=1e-8)
    assert np.allclose(got[0].explained, values / centred.var(axis=0).sum(), rtol=1e-10) and got[0].identity_error < 1e-10
    total = x.sum(axis=0)
    assert all(int(got[i].deviation) == sum((300 * int(a) - int(s)) ** 2 for a, s in zip(x[i], total)) for i in range(300))


def test_equal_variances_and_flat_dimensions(spark):
    rows = [(2 * i + s, [10 + (2 * s - 1) * (i == k) for k in range(4)] + [7]) for i in range(4) for s in range(2)]
    got = rows_of(whitening.whiten(spark.createDataFrame(rows, "vec_id long, vector array<long>")))
    white = np.array([got[i].whitened for i in range(8)])
    assert white.shape == (8, 4) and np.allclose(white.T @ white / 8, np.eye(4)) and np.allclose(got[0].explained, 0.25)


def test_odd_vectors(spark):
    nan = float("nan")
    rows = [(1, [0.5, 1.0], "x"), (2, None, "x"), (3, [nan, 1.0], "x"), (4, [None, 1.0], "x"), (5, [0.25, -1.0], None), (5, [0.25, -1.0], None), (6, [1.0], "x"), (None, [0.0, 0.0], "x"), (7, [], "x")]
    table = spark.createDataFrame(rows, "vec_id long, vector array<double>, n string").withColumn("vector", whitening.whole_numbers(F.col("vector"), 64, 1000))
    got = whitening.whiten(table).collect()
    assert sorted(r.vec_id or 0 for r in got) == [0, 1, 5, 5] and {r.n for r in got} == {4}
    assert whitening.whiten(table.where("vec_id < 0")).count() == 0
    same = whitening.whiten(table.where("vec_id = 5")).collect()
    assert [list(r.whitened) for r in same] == [[], []]
