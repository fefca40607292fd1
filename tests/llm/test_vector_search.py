"""Vector search: recall against brute force, exact scores, ties, and vectors without a direction."""

from __future__ import annotations

import numpy as np

from assetflow.llm.vector_search import nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, score string"


def test_recall_and_exact_scores(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(3000, 24)).astype(np.float32)
    vectors[1000:1400] = vectors[0]  # a large group of equal vectors, queries among them
    rows = [(i, v.tolist(), "clash") for i, v in enumerate(vectors)]
    odd = [(5000, None), (5050, []), (5100, [0.0] * 24), (5150, [1.0, None] * 12), (5200, [float("nan")] * 24), (5250, [float("inf")] * 24), (5300, [1.0, 2.0])]
    got = nearest_neighbours(spark.createDataFrame(rows + [(*o, None) for o in odd], SCHEMA)).toPandas()
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    assert sorted(got["query_id"].unique()) == list(range(0, 3000, 50))
    found = 0
    for query, own in got.groupby("query_id"):
        own = own.sort_values("rank")
        cosine = unit @ unit[query]
        assert own["rank"].tolist() == [1, 2, 3, 4, 5] and query not in set(own["vec_id"])
        assert np.allclose(own["score"], cosine[own["vec_id"]], atol=1e-12)
        cosine[query] = -9
        found += (own["score"] >= np.sort(cosine)[-5] - 1e-12).sum()
    assert found / len(got) >= 0.9
    # Equal vectors tie, so the smallest ids win.
    assert got[got["query_id"] == 1050].sort_values("rank")["vec_id"].tolist() == [0, 1000, 1001, 1002, 1003]


def test_few_vectors(spark):
    rows = [(0, [1.0, 0.0], None), (1, [1.0, 1.0], None), (2, [-1.0, 0.0], None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert [r.vec_id for r in nearest_neighbours(docs).orderBy("rank").collect()] == [1, 2]
    assert nearest_neighbours(docs.limit(0)).count() == 0


def test_recall_with_a_small_sample(spark):
    vectors = np.random.default_rng(3).normal(size=(8000, 64))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    # A wide slack leaves the visited lists as the only cause of a miss.
    got = {(r.query_id, r.vec_id) for r in nearest_neighbours(table, every=20, max_sample=500, slack=50.0).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    cosine = unit[::20] @ unit.T
    cosine[np.arange(400), np.arange(0, 8000, 20)] = -np.inf
    true = {(20 * q, int(v)) for q, row in enumerate(np.argsort(-cosine, axis=1)[:, :5]) for v in row}
    assert len(got) == len(true) and len(got & true) / len(true) >= 0.95
