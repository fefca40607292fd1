"""Vector codes: metric trees give what comparing every point with every entry gives."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from assetflow.llm.vector_codes import build_forest, codes_by_label, encode_block, entry_sums, vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def nearest(part, book):
    away = ((part[:, None] - book[None]) ** 2).sum(axis=2)
    return away.argmin(axis=1), away.min(axis=1)


def plain(x, ids, parts, entries, rounds):
    """Codes, errors and codebooks by comparing everything."""
    order = np.argsort(ids, kind="stable")[:entries]
    width = x.shape[1] // parts
    codes, errors, books = [], 0, []
    for p in range(parts):
        part = x[:, p * width : (p + 1) * width]
        book = part[order].copy()
        for _ in range(rounds):
            own, _away = nearest(part, book)
            for e in range(len(book)):
                if (own == e).any():
                    book[e] = part[own == e].sum(axis=0) // (own == e).sum()
        own, away = nearest(part, book)
        codes.append(own)
        errors = errors + away
        books.append(book)
    return ["".join(f"{c:02x}" for c in row) for row in np.array(codes).T], errors, np.array(books)


@pytest.mark.parametrize("spread", [0, 2, 60, 10_000_000])
def test_trees_equal_full_comparison(spread):
    rng = np.random.default_rng(spread)
    x = rng.integers(-spread, spread + 1, size=(1500, 12))
    x[200:500] = x[7]
    books = x[:40].reshape(40, 4, 3).transpose(1, 0, 2)  # with repeated entries where values are few
    forest = build_forest(x, 4)
    codes, errors = encode_block(forest, books)
    sums = entry_sums(forest, books)
    total = 0
    for p in range(4):
        part = x[:, 3 * p : 3 * p + 3]
        own, away = nearest(part, books[p])
        total = total + away
        assert codes[:, p].tolist() == own.tolist()
        assert sums[p, :, 0].tolist() == np.bincount(own, minlength=40).tolist()
        assert all(sums[p, e, 1:].tolist() == part[own == e].sum(axis=0).tolist() for e in range(40))
    assert errors.tolist() == total.tolist()


def test_clustered_points_are_owned_as_balls():
    rng = np.random.default_rng(1)
    x = rng.integers(-3, 4, size=(2000, 2)) + 1000 * rng.integers(0, 5, size=(2000, 1))
    forest = build_forest(x, 1)
    from assetflow.llm.vector_codes import narrow_lists

    listed = narrow_lists(forest, np.array([[[1000 * k, 1000 * k] for k in range(5)]]))
    assert (listed.sum(axis=1) == 1)[forest.ball].all()


def test_table_against_plain_rounds(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(700, 32)).astype(np.float32) / 6
    vectors[300:420] = vectors[5]
    labels = [None if k % 7 == 0 else k % 3 for k in range(700)]
    rows = [(700 - k, v.tolist(), label, "clash") for k, (v, label) in enumerate(zip(vectors, labels, strict=True))]
    odd = [(0, None, 1, None), (-1, [], 1, None), (-2, [None] * 32, 1, None), (-3, [float("nan")] * 32, None, None), (-4, [1.0, 2.0], 1, None)]
    got = codes_by_label(spark.createDataFrame(rows + odd, SCHEMA).repartition(3)).toPandas().sort_values("vec_id", ascending=False)
    x = np.floor(vectors.astype(float) * 256).astype(np.int64)
    codes, errors, books = plain(x, [r[0] for r in rows], 16, 64, 2)
    assert got["vec_id"].tolist() == [r[0] for r in rows]
    assert got["code"].tolist() == codes and got["error"].tolist() == errors.tolist()
    sums = {}
    for label, error in zip(labels, errors.tolist(), strict=True):
        sums[label] = sums.get(label, 0) + error
    assert got["label_error"].tolist() == [sums[label] for label in labels]
    assert set(got["codebooks_sha256"]) == {hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()}


def test_few_and_no_vectors(spark):
    few = spark.createDataFrame([(1, [0.5, 0.25], 1, "x"), (1, [0.5, 0.25], 1, "y"), (None, [0.0, 0.0], None, None)], SCHEMA)
    codes, books = vector_codes(few, keep=("label",), parts=2)
    assert sorted((r.label or 0, r.code, r.error) for r in codes.collect()) == [(0, "0202", 0), (1, "0000", 0), (1, "0000", 0)]
    assert books.shape == (2, 3, 1)
    assert codes_by_label(few.limit(0)).collect() == []
    with pytest.raises(ValueError):
        vector_codes(few, parts=3)
