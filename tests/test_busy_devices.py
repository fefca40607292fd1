"""A device with very many scans and assignments takes time in proportion to their number, not to their pairs."""

from __future__ import annotations

import random
import tempfile
import time
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from assetflow.operators.rentals import jobs_of_scans
from assetflow.schemas import schema_of
from assetflow.streaming.handover import run_handover_check
from assetflow.streaming.runner import file_stream

ROWS = 100_000
LIMIT_S = 60
START = datetime(2024, 5, 20)
START_S = int((START - datetime(1970, 1, 1)).total_seconds())


@pytest.fixture(scope="module")
def busy(spark):
    """One device's scans and assignments, two seconds apart: every second assignment ends at once, the others stay open."""

    def at(seconds):
        return (START_S + seconds).cast("timestamp").cast("timestamp_ntz")

    rows = spark.range(ROWS)
    scans = rows.select("id", F.lit(1).cast("bigint").alias("device_id"), at(2 * F.col("id") + 1).alias("scan_timestamp"))
    pairs = rows.select(
        "id", F.lit(1).cast("bigint").alias("device_id"), (F.col("id") + 7).alias("job_id"), at(2 * F.col("id")).alias("assigned_at"),
        F.when(F.col("id") % 2 == 1, at(2 * F.col("id"))).alias("returned_at"),
        F.when(F.col("id") % 2 == 0, "assigned").otherwise("returned").alias("status"),
    )
    return tuple(
        spark.createDataFrame([], schema_of(name)).unionByName(df, allowMissingColumns=True)
        for name, df in (("scans", scans), ("job_devices", pairs))
    )


def test_jobs_of_scans_of_a_busy_device(busy):
    began = time.monotonic()
    found = jobs_of_scans(*busy)
    right = F.col("found") == F.col("id") - F.col("id") % 2 + 7
    assert found.agg(F.count("*"), F.count_if(right)).first() == (ROWS, ROWS)
    assert time.monotonic() - began < LIMIT_S


def test_handover_check_of_a_busy_device(spark, busy):
    scans, pairs = busy
    inbox, out = tempfile.mkdtemp(prefix="busy-scans-"), tempfile.mkdtemp(prefix="busy-check-")
    began = time.monotonic()
    for _ in range(2):  # the second delivery holds copies only
        scans.coalesce(1).write.mode("append").parquet(inbox)
        result = run_handover_check(spark, file_stream(spark, inbox, schema_of("scans")), pairs, out)
    right = F.unix_micros(F.col("first_scan").cast("timestamp")) == (START_S + 2 * F.col("pair_id") + 1) * 1_000_000
    assert result.agg(F.count("*"), F.count_if(right)).first() == (ROWS // 2, ROWS // 2)
    assert time.monotonic() - began < LIMIT_S
    assert [tuple(r) for r in spark.read.parquet(f"{out}/updates").groupBy("batch").count().collect()] == [(0, ROWS // 2)]


def test_jobs_of_scans_equal_a_search_one_by_one(spark):
    rng = random.Random(4)

    def moment():
        return START + timedelta(hours=rng.randrange(24 * 120))

    scans = [(i, rng.randrange(3), moment()) for i in range(600)]
    pairs = [(i, rng.randrange(3), i + 50, moment(), rng.choice([None, moment()]), rng.choice(["assigned", "returned", None])) for i in range(200)]
    tables = (
        spark.createDataFrame([], schema_of(name)).unionByName(spark.createDataFrame(rows, schema), allowMissingColumns=True)
        for name, rows, schema in (
            ("scans", scans, "id long, device_id long, scan_timestamp timestamp_ntz"),
            ("job_devices", pairs, "id long, device_id long, job_id long, assigned_at timestamp_ntz, returned_at timestamp_ntz, status string"),
        )
    )
    want = {}
    for key, device, at in scans:
        held = [(p[3], p[0], p[2]) for p in pairs if p[1] == device and p[3] <= at and (p[5] == "assigned" or (p[4] and p[4] >= at))]
        if held:
            want[key] = max(held)[2]
    assert want and {r.id: r.found for r in jobs_of_scans(*tables).collect()} == want
