"""Streams stopped and restarted from their checkpoint end with the batch result."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from assetflow.operators import assignments as A
from assetflow.operators import metrics as M
from assetflow.operators import scans as S
from assetflow.plans import streams
from assetflow.plans.common import job_dir, load
from assetflow.schemas import schema_of
from assetflow.streaming import assignments as SA
from assetflow.streaming import scan_counts as SC
from assetflow.streaming import scan_ingest as SI
from assetflow.streaming.runner import file_stream


def _split(df, order_col, parts, folder):
    """Write ``df`` as ``parts`` files in ``order_col`` order; return the file folders in order."""
    bounds = df.select(F.percentile_approx(order_col, [i / parts for i in range(1, parts)], 10000)).first()[0]
    edges = [None, *bounds, None]
    paths = []
    for i in range(parts):
        part = df
        if edges[i] is not None:
            part = part.where(F.col(order_col) > edges[i])
        if edges[i + 1] is not None:
            part = part.where(F.col(order_col) <= edges[i + 1])
        path = f"{folder}/part{i}"
        part.coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _feed(spark, paths, inbox, upto):
    """Copy the first ``upto`` parts into the stream's input folder (one file each)."""
    for i in range(upto):
        spark.read.parquet(paths[i]).coalesce(1).write.mode("overwrite").parquet(f"{inbox}/p{i}")


def _run_in_two_halves(spark, base, table, order_col, run):
    """Stream the first half of the table, stop, add the rest, restart from the checkpoint."""
    scratch = tempfile.mkdtemp(prefix="stream-test-")
    df = spark.read.parquet(f"{base}/{table}.parquet")
    paths = _split(df, order_col, 4, f"{scratch}/parts")
    inbox = f"{scratch}/inbox"
    result = None
    for upto in (2, 4):
        _feed(spark, paths, inbox, upto)
        stream = file_stream(spark, f"{inbox}/*", schema_of(table), files_per_batch=1)
        result = run(stream, f"{scratch}/out")
    return result


def test_scans_per_day_stream_equals_batch(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    got = _run_in_two_halves(spark, base, "scans", "id", lambda s, out: SC.run_scans_per_day(spark, s, out))
    (scans,) = load(spark, base, "scans")
    want = scans.where(F.col("scan_timestamp").isNotNull()).groupBy(F.to_date("scan_timestamp").alias("d")).agg(
        F.count_distinct("id").alias("n")
    )
    assert sorted((r[0].date(), r[1]) for r in got.collect()) == sorted(tuple(r) for r in want.collect())


def test_last_scan_stream_equals_batch(spark, data_dir):
    base = f"{data_dir}/odd"
    got = _run_in_two_halves(spark, base, "scans", "id", lambda s, out: SC.run_last_scan(spark, s, out))
    (scans,) = load(spark, base, "scans")
    want = M.last_seen(scans)
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in want.collect())


def test_scan_ingest_stream_equals_batch(spark, data_dir):
    base = f"{data_dir}/odd"
    devices, jobs, scans = load(spark, base, "devices", "jobs", "scans")
    got = _run_in_two_halves(
        spark, base, "scan_requests", "seq", lambda s, out: SI.run_scan_ingest_stream(spark, s, devices, jobs, scans, out)
    )
    want = S.classify_scan_requests(*load(spark, base, "scan_requests"), devices, jobs).select(
        "seq", "outcome", "device_id", "job_id"
    )
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in want.collect())


def test_assignment_stream_equals_batch(spark, data_dir):
    base = f"{data_dir}/odd"
    jobs, devices, job_devices = load(spark, base, "jobs", "devices", "job_devices")
    got = _run_in_two_halves(
        spark, base, "assign_commands", "seq", lambda s, out: SA.run_assignment_stream(spark, s, jobs, devices, job_devices, out)
    )
    want = A.replay(*load(spark, base, "assign_commands", "jobs", "devices", "job_devices")).decisions
    pick = ["seq", "outcome", "matched"]
    assert sorted(tuple(r) for r in got.select(*pick).collect()) == sorted(tuple(r) for r in want.select(*pick).collect())


def test_scan_ingest_stream_stores_the_batch_rows(spark, data_dir):
    base = f"{data_dir}/odd"
    devices, jobs, scans = load(spark, base, "devices", "jobs", "scans")
    folders = {}

    def run(stream, out):
        folders["out"] = out
        return SI.run_scan_ingest_stream(spark, stream, devices, jobs, scans, out)

    _run_in_two_halves(spark, base, "scan_requests", "seq", run)
    stored = spark.read.parquet(f"{folders['out']}/scans").select(*scans.columns)
    want = S.record_scans(*load(spark, base, "scan_requests"), devices, jobs, scans)
    assert stored.select("id").distinct().count() == stored.count()
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, want.collect()))


def test_registered_streams_continue_when_started_again(spark, data_dir):
    """New files are picked up by the next run of each job; a run without new files returns the same rows."""
    base = f"{data_dir}/odd"
    inbox = tempfile.mkdtemp(prefix="stream-restart-")
    for name in ("jobs", "devices", "job_devices", "scans", "scan_requests", "assign_commands"):
        table = spark.read.parquet(f"{base}/{name}.parquet")
        if name in ("scans", "scan_requests", "assign_commands"):
            key = "id" if name == "scans" else "seq"
            middle = table.select(F.percentile_approx(key, 0.5)).first()[0]
            table = table.where(F.col(key) <= middle)
        table.write.parquet(f"{inbox}/{name}.parquet")
    jobs = (
        (streams.run_stream_scans_per_day, "scans", "id"),
        (streams.run_stream_last_scan, "scans", "id"),
        (streams.run_stream_handover_check, "scans", "id"),
        (streams.run_stream_scans, "scan_requests", "seq"),
        (streams.run_stream_assignments, "assign_commands", "seq"),
    )
    halves = [run(spark, inbox).collect() for run, _, _ in jobs]
    for name, key in {(name, key) for _, name, key in jobs}:
        table = spark.read.parquet(f"{base}/{name}.parquet")
        middle = table.select(F.percentile_approx(key, 0.5)).first()[0]
        table.where(F.col(key) > middle).write.mode("append").parquet(f"{inbox}/{name}.parquet")
    for (run, _, _), half in zip(jobs, halves):
        again = sorted(map(str, run(spark, inbox).collect()))
        assert again != sorted(map(str, half))
        assert again == sorted(map(str, run(spark, inbox).collect()))
        # A first run over all files at once gives the same rows.
        assert again == sorted(map(str, run(spark, base).collect()))
    batches = spark.read.parquet(job_dir(spark, "stream_last_scan", inbox) + "/updates").select("batch").distinct().count()
    assert batches == 2
