"""Stages of the corpus pipeline, each on its own and all together."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from assetflow.llm.token_store import new_store_path


@pytest.mark.parametrize("lang", [None, "aa"])
def test_language_stage_keeps_every_text_with_letters(spark, lang):
    texts = ["some words", "née", "語", None, "", "12 - 34 !"]
    docs = spark.createDataFrame([(i, t, lang, "web") for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 2]


#: Columns of the documents' own that are named like those of the stages.
OWN = ("row", "overlap", "own", "copies", "copy", "found", "kept", "n")
SCHEMA = "doc_id long, text string, lang string, source string, " + ", ".join(f"{c} string" for c in OWN)


def words(seed: int, n: int = 60) -> str:
    return " ".join(random.Random(seed).choices([a + b + c for a in "bdfklm" for b in "aeiou" for c in "nrst"], k=n))


def frame(spark, rows):
    return spark.createDataFrame([(*r, *OWN) for r in rows], SCHEMA)


def check_columns(result, docs):
    assert result.columns == docs.columns
    assert all(r[4:] == OWN for r in map(tuple, result.collect()))


def test_duplicates_leave_one_row_each(spark):
    near = words(1, 200)
    rows = [(5, near, "en", "a"), (3, near + " end", "en", "b"), (8, words(2), "en", "a"), (8, words(3), "en", "b"), (None, words(4), None, None)]
    docs = frame(spark, rows)
    kept = corpus_pipeline.keep_one_of_duplicates(spark, docs, "")
    want = {(3, near + " end"), (8, min(words(2), words(3))), (None, words(4))}
    assert {(r.doc_id, r.text) for r in kept.collect()} == want and kept.count() == 3
    check_columns(kept, docs)


@pytest.fixture
def folder(spark):
    path = new_store_path(spark)
    spark.createDataFrame([("q1", words(9, 20)), ("q2", None)], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_contaminated_documents_go(spark, folder):
    rows = [(1, f"{words(5)} {words(9, 20)} {words(6)}", "en", "a"), (2, words(5), "en", "a"), (3, None, None, None)]
    docs = frame(spark, rows)
    kept = corpus_pipeline.drop_contaminated(spark, docs, folder)
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3]
    check_columns(kept, docs)


def test_mix_comes_near_its_targets(spark):
    rows = [(k if k % 5 else None, words(k, 10), "en", "abc"[k % 3]) for k in range(600)]
    docs = frame(spark, rows)
    mixed = corpus_pipeline.mix_to_weights(spark, docs, "")
    taken = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    # 600 documents of one size at 5 : 2 : 1, none of the sources above three times its 200.
    assert abs(taken["a"] - 375) <= 3 and abs(taken["b"] - 150) <= 3 and abs(taken["c"] - 75) <= 3
    check_columns(mixed, docs)


def test_whole_run(spark, folder):
    rows = [(k, words(k), "en", "ab"[k % 2]) for k in range(10, 50)] + [(60, words(10), "en", "a"), (61, words(9, 20), "en", "a"), (62, "", None, None)]
    frame(spark, rows).write.parquet(f"{folder}/documents.parquet")
    tokens = corpus_pipeline.run(spark, folder)
    ids = {r.doc_id for r in tokens.collect()}
    assert tokens.columns == ["doc_id", "start", "n_tokens", "tokens"]
    assert ids <= set(range(10, 50)) and len(ids) > 20
    assert tokens.where("element_at(tokens, -1) <> 2 OR size(tokens) <> n_tokens").count() == 0
    empty = new_store_path(spark)
    frame(spark, []).write.parquet(f"{empty}/documents.parquet")
    spark.read.parquet(f"{folder}/benchmark.parquet").write.parquet(f"{empty}/benchmark.parquet")
    assert corpus_pipeline.run(spark, empty).count() == 0
