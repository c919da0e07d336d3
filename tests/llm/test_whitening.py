"""Whitening against plain matrix arithmetic."""

import numpy as np
import pytest

from riskfeatures.llm import whitening

ROWS = "vec_id long, embedding array<double>, n string"


def _frame(spark, vectors):
    return spark.createDataFrame([(i, v, "clash") for i, v in enumerate(vectors)], ROWS).repartition(3)


@pytest.mark.parametrize("scale", [1.0, 1e9])  # the larger one leaves the range of 64-bit squares
def test_against_matrix_arithmetic(spark, scale):
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(300, 5)) @ rng.normal(size=(5, 5)) * scale).tolist()
    odd = [None, [], [1.0] * 4, [1.0, None, 1.0, 1.0, 1.0], [float("nan")] * 5, [float("inf")] * 5]
    rows = whitening.whiten(_frame(spark, [*vectors, vectors[0], *odd]), components=3).orderBy("vec_id", "component").collect()
    x = np.floor(64 * np.array([*vectors, vectors[0]])).astype(np.int64) + 1_000_000
    n = len(x)
    assert len(rows) == 3 * n and {r.n for r in rows} == {n}
    exact = ((n * x.astype(object) - x.astype(object).sum(axis=0)) ** 2).sum(axis=1)
    assert [int(r.deviation) for r in rows[::3]] == exact.tolist()
    values = np.linalg.eigvalsh(np.cov((x - x.mean(axis=0)).T, bias=True))[::-1]
    np.testing.assert_allclose([r.explained for r in rows[:3]], values[:3] / values.sum(), rtol=1e-9)
    white = np.array([r.whitened for r in rows]).reshape(n, 3)
    np.testing.assert_allclose(white.T @ white / n, np.eye(3), atol=1e-8)
    assert rows[0].identity_error < 1e-8


def test_without_variance(spark):
    assert whitening.whiten(_frame(spark, [[1.0, 2.0]] * 5)).count() == 0
    assert whitening.whiten(_frame(spark, [None])).count() == 0
    assert whitening.whiten(_frame(spark, [[1.0]]).limit(0)).count() == 0
    flat = whitening.whiten(_frame(spark, [[1.0, 2.0], [3.0, 2.0]])).collect()
    assert {(r.component, abs(r.whitened), r.explained) for r in flat} == {(1, 1.0, 1.0)}
