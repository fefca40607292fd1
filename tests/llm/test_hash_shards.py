"""Extendible hashing: every shard fits, only full buckets are split, and files hold whole shards."""

from __future__ import annotations

import random
from collections import defaultdict

from assetflow.llm.hash_shards import hash_shards, read_documents, read_shards, write_shards
from assetflow.llm.jobs import run_hash_shards
from assetflow.llm.token_store import new_store_path

SCHEMA = "doc_id long, text string, shard string"


def sample_rows() -> list[tuple]:
    rng = random.Random(8)
    rows = [(i, "é" * rng.choice([0, 5, 40, 200]), "clash") for i in range(1500)]
    return rows + [(5000, None, None), (None, "no id", None), (6000, "x" * 9000, "over"), *[(7000, "copy " * 300, "twice")] * 4]


def test_shards_fit_and_split_only_when_needed(spark):
    rows, limit = sample_rows(), 4000
    got = hash_shards(spark.createDataFrame(rows, SCHEMA), limit).collect()
    assert sorted((r.doc_id or 0, r.bytes) for r in got) == sorted((d or 0, len((t or "").encode())) for d, t, _ in rows)
    sizes, spots = defaultdict(int), defaultdict(set)
    for r in got:
        assert r.depth == len(r.shard) and format(r.spot % 2**64, "064b").startswith(r.shard)
        for depth in range(r.depth + 1):
            sizes[r.shard[:depth]] += r.bytes
            spots[r.shard[:depth]].add(r.spot)
    for r in got:
        assert sizes[r.shard] == r.shard_bytes and (r.shard_bytes <= limit or len(spots[r.shard]) == 1)
        assert not r.shard or sizes[r.shard[:-1]] > limit


def test_one_shard_and_empty_table(spark):
    docs = spark.createDataFrame(sample_rows(), SCHEMA)
    assert {r.shard for r in hash_shards(docs).collect()} == {""}
    assert hash_shards(docs.limit(0)).count() == 0


def test_files_hold_all_rows(spark):
    docs = spark.createDataFrame(sample_rows(), SCHEMA)
    path = new_store_path(spark)
    write_shards(docs, path, 4000)
    back = spark.read.parquet(path)
    assert sorted(map(str, back.select("doc_id", "text").collect())) == sorted(map(str, docs.select("doc_id", "text").collect()))
    files = [f.rsplit("/", 2)[1] for f in back.inputFiles()]
    assert len(files) == len(set(files)) > 10


def test_rows_come_from_the_files(spark):
    docs = spark.createDataFrame(sample_rows(), SCHEMA)
    path = new_store_path(spark)
    write_shards(docs, path, 4000)
    stored, planned = read_shards(spark, path, docs.schema), hash_shards(docs, 4000)
    assert stored.columns == planned.columns
    assert sorted(map(str, stored.collect())) == sorted(map(str, planned.collect()))


def test_job_writes_shards(spark):
    for n in (2000, 0):
        folder = new_store_path(spark)
        spark.createDataFrame(sample_rows()[:n], SCHEMA).write.parquet(f"{folder}/documents.parquet")
        got = run_hash_shards(spark, folder)
        assert got.count() == len(sample_rows()[:n])
        assert any("/shard_=b" in f for f in got.inputFiles()) == bool(n)


def test_own_columns_come_back(spark):
    """Documents keep columns that are named like those of the sharding."""
    rows = [(i, f"text {i} " * 20, f"own {i}", -i, i % 3, "x", None) for i in range(200)]
    schema = "doc_id long, text string, shard string, spot long, leaf int, cell string, shard_ string"
    docs = spark.createDataFrame(rows, schema)
    path = new_store_path(spark)
    write_shards(docs, path, max_bytes=4000)
    back = read_documents(spark, path, docs.schema)
    assert sorted(r[:7] for r in map(tuple, back.collect())) == sorted(rows)
    assert back.columns[-1] == "shard__" and back.select("shard__").distinct().count() > 5
