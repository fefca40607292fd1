"""Tables that streams keep up to date: right after every delivery, in any order, and with repeated ones."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from assetflow.operators import assignments as A
from assetflow.operators.scans import update_last_scan
from assetflow.plans import streams
from assetflow.plans.common import load
from assetflow.sources.snapshots import SnapshotStore
from assetflow.streaming import assignments as SA
from assetflow.streaming.scan_rollup import last_scans, read_rollup, take_in
from tests.compare import duck, rows_of_duck, rows_of_spark


def test_rollup_takes_in_late_and_repeated_deliveries(spark, data_dir):
    base = f"{data_dir}/odd"
    scans, devices = load(spark, base, "scans", "devices")
    store = SnapshotStore(spark, tempfile.mkdtemp(prefix="rollup-") + "/store")
    assert read_rollup(store).count() == 0
    parts = [scans.where(F.pmod(F.hash("id", "notes"), F.lit(3)) == k) for k in range(3)]
    for part in (parts[2], parts[0], parts[2], scans.limit(0), parts[1].unionByName(parts[0])):
        take_in(store, part)
    assert len(store.versions()) == 3
    assert rows_of_spark(read_rollup(store)) == rows_of_duck(duck(base), streams.SCAN_ROLLUP_SQL)
    assert rows_of_spark(last_scans(store, devices)) == rows_of_spark(update_last_scan(devices, scans))


def test_assignment_batches_leave_the_tables_of_a_replay(spark, data_dir):
    """After each batch the tables equal a replay of the commands so far; a stopped batch is not seen, and its replay is."""
    base = f"{data_dir}/odd"
    commands, jobs, devices, job_devices = load(spark, base, "assign_commands", "jobs", "devices", "job_devices")
    tables = {"jobs": jobs, "devices": devices, "job_devices": job_devices}
    out = tempfile.mkdtemp(prefix="assignments-")
    sink = SA.AssignmentSink(out, tables)
    whole = A.replay(commands, jobs, devices, job_devices)
    decided = whole.decisions.select(*SA.DECISION_COLUMNS)
    half = decided.select(F.percentile_approx("seq", 0.5)).first()[0]
    sink(decided.where(F.col("seq") <= half), 0)
    first = A.replay(commands.where(F.col("seq") <= half), jobs, devices, job_devices)
    # A batch that stopped before its end left some rows.
    devices.limit(5).withColumn("status", F.lit("broken")).write.parquet(f"{out}/changed_devices/batch=1")
    for expected in (first, whole):
        for name, table in tables.items():
            got = SA.tracked_rows(spark, out, name, table)
            assert rows_of_spark(got) == rows_of_spark(getattr(expected, name).select(*table.columns)), name
        for _ in range(2):
            sink(decided.where(F.col("seq") > half), 1)
