"""Bucketed ranks and running sums equal whole-table windows, with many small buckets."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

import assetflow.functions.ranking as ranking
from assetflow.operators import assignments as A
from assetflow.operators import constraints as C
from assetflow.plans.common import load
from tests.compare import duck, rows_of_duck, rows_of_spark
from tests.sequential_model import replay_model


@pytest.fixture
def tiny_buckets(monkeypatch):
    monkeypatch.setattr(ranking, "DEFAULT_BUCKET_WIDTH", 7)


def test_rank_and_prefix_sum_match_windows(spark):
    # Made-up keys with gaps, negative values and two partitions of very different sizes.
    rows = [(k % 3 == 0, k * 5 - 40, (k * 37) % 11) for k in range(200)]
    df = spark.createDataFrame(rows, "grp boolean, seq long, v long")
    for width in (1, 3, 7, 1000):
        got = ranking.prefix_sum(df, "v", "seq", ["grp"], out="s", bucket_width=width)
        got = ranking.rank_by(got, "seq", ["grp"], out="r", bucket_width=width)
        w = Window.partitionBy("grp").orderBy("seq")
        want = df.withColumn("s", F.sum("v").over(w)).withColumn("r", F.row_number().over(w))
        assert sorted(map(tuple, got.select("grp", "seq", "s", "r").collect())) == sorted(
            map(tuple, want.select("grp", "seq", "s", "r").collect())
        )
        exclusive = ranking.prefix_sum(df, "v", "seq", ["grp"], out="e", inclusive=False, bucket_width=width)
        check = exclusive.join(want.select("grp", "seq", "s"), ["grp", "seq"]).where(F.col("e") + F.col("v") != F.col("s"))
        assert check.count() == 0


def test_new_ids_with_small_buckets(spark, data_dir, tiny_buckets):
    from assetflow.plans.constraints import ASSIGN_IDS_SQL

    base = f"{data_dir}/odd"
    got = C.assign_ids(*load(spark, base, "scan_requests", "scans"))
    assert rows_of_spark(got) == rows_of_duck(duck(base), ASSIGN_IDS_SQL)


def test_replay_with_small_buckets(spark, data_dir, tiny_buckets):
    base = f"{data_dir}/odd"
    outcomes, state, _, _ = replay_model(base)
    result = A.replay(*load(spark, base, "assign_commands", "jobs", "devices", "job_devices"))
    assert {r["seq"]: (r["outcome"], r["matched"]) for r in result.decisions.collect()} == outcomes
    assert {r["device_id"]: (r["status"], r["open_pairs"]) for r in result.device_state.collect()} == state
