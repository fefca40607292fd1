"""Whitening: figures equal a plain computation with exact fractions and numpy on small tables."""

from __future__ import annotations

from fractions import Fraction

import numpy as np

from assetflow.llm.whitening import Whitening, whitened_components

SCHEMA = "vec_id long, embedding array<float>, deviation string, n string"


def frame(spark, vectors):
    return spark.createDataFrame([(i, v, "clash", None) for i, v in enumerate(vectors)], SCHEMA).repartition(3)


def test_against_plain_covariance(spark):
    rng = np.random.default_rng(4)
    base = (rng.normal(size=(300, 5)) @ rng.normal(size=(5, 5))).astype(np.float32)
    vectors = [*base.tolist(), *base[:40].tolist(), base[0].tolist()]  # repeated rows count once in the fit
    odd = [None, [], [1.0, None, 1.0, 1.0, 1.0], [float("nan")] * 5, [float("-inf")] * 5, [1.0, 2.0]]
    got = whitened_components(frame(spark, vectors + odd), 3).toPandas()
    x = np.floor(np.array(vectors, dtype=np.float32).astype(float) * 64).astype(int) + 1_000_000
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    assert set(got["vec_id"]) == set(range(len(vectors))) and len(got) == 3 * len(vectors)
    assert set(got["n"]) == {n}
    values, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    for k, own in got.groupby("component"):
        own = own.sort_values("vec_id")
        assert own["deviation"].tolist() == [int(sum((n * int(a) - int(s)) ** 2 for a, s in zip(row, sums, strict=True))) for row in x]
        plain = (x - fit.mean(axis=0)) @ directions[:, -k] / np.sqrt(values[-k])
        assert min(np.abs(own["whitened"] - plain).max(), np.abs(own["whitened"] + plain).max()) < 1e-6
        assert np.allclose(own["explained"], values[-k] / values.sum(), rtol=1e-9)
    assert got["identity_error"].nunique() == 1 and got["identity_error"].max() < 1e-9


def test_no_variance_and_no_vectors(spark):
    same = whitened_components(frame(spark, [[1.0, 2.0], [1.0, 2.0]])).collect()
    assert [(r.component, r.n, r.deviation, r.whitened, r.explained) for r in same] == [(1, 1, 0, None, 0.0), (2, 1, 0, None, 0.0)] * 2
    line = whitened_components(frame(spark, [[1.0, 1.0], [3.0, 3.0]])).collect()
    assert sorted(round(r.whitened, 9) for r in line if r.component == 1) == [-1.0, 1.0]
    assert all(r.whitened is None for r in line if r.component == 2)
    for nothing in ([], [None]):
        assert whitened_components(frame(spark, nothing)).collect() == []


def test_deviations_beyond_64_bits():
    n = 10**9
    sums = [5 * n + 3, -7 * n + 1]
    fitted = Whitening(n, sums, np.eye(2), np.ones(2), np.ones(2))
    x = np.array([[400_000, -300_000], [5, -7]])
    want = [sum(int(Fraction(n * int(a) - s) ** 2) for a, s in zip(row, sums, strict=True)) for row in x]
    assert fitted.deviations(x) == want
