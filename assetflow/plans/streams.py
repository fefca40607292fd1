"""Streaming jobs over the stored tables read as file streams, run to the end of the input.

Each job keeps its checkpoint and output in one folder per input, so a job
started again goes on where it stopped and reads only files it has not seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from assetflow.plans import params as P
from assetflow.plans.common import job_dir, load
from assetflow.schemas import schema_of
from assetflow.sources.snapshots import SnapshotStore
from assetflow.sources.tables import table_path
from assetflow.streaming import assignments as SA
from assetflow.streaming import handover as SH
from assetflow.streaming import scan_counts as SC
from assetflow.streaming import scan_ingest as SI
from assetflow.streaming import scan_rollup as SR
from assetflow.streaming.runner import file_stream


def table_stream(spark: SparkSession, base: str, name: str) -> DataFrame:
    """The files of a stored table as a stream, a bounded number per micro-batch."""
    return file_stream(spark, table_path(base, name), schema_of(name), files_per_batch=P.STREAM_FILES_PER_BATCH)


STREAM_SCANS_PER_DAY_SQL = """
SELECT CAST(CAST(scan_timestamp AS DATE) AS TIMESTAMP) AS window_start, count(DISTINCT id) AS scan_count
FROM scans WHERE scan_timestamp IS NOT NULL GROUP BY 1
"""


def run_stream_scans_per_day(spark: SparkSession, base: str) -> DataFrame:
    stream = table_stream(spark, base, "scans")
    return SC.run_scans_per_day(spark, stream, job_dir(spark, "stream_scans_per_day", base), P.STREAM_LATENESS)


STREAM_LAST_SCAN_SQL = """
SELECT device_id, max(scan_timestamp) AS last_scan_time FROM scans WHERE device_id IS NOT NULL GROUP BY 1
"""


def run_stream_last_scan(spark: SparkSession, base: str) -> DataFrame:
    stream = table_stream(spark, base, "scans")
    return SC.run_last_scan(spark, stream, job_dir(spark, "stream_last_scan", base))


def run_stream_scans(spark: SparkSession, base: str) -> DataFrame:
    devices, jobs, scans = load(spark, base, "devices", "jobs", "scans")
    stream = table_stream(spark, base, "scan_requests")
    out = job_dir(spark, "stream_scans", base)
    outcomes = SI.run_scan_ingest_stream(spark, stream, devices, jobs, scans, out)
    SnapshotStore(spark, f"{out}/tables").publish({"devices": SI.current_devices(spark, devices, out)})
    return outcomes


def run_stream_assignments(spark: SparkSession, base: str) -> DataFrame:
    """Decide every command and write the rows it changes with its batch; ``tracked_tables`` reads the tables."""
    jobs, devices, job_devices = load(spark, base, "jobs", "devices", "job_devices")
    stream = table_stream(spark, base, "assign_commands")
    decisions = SA.run_assignment_stream(spark, stream, jobs, devices, job_devices, job_dir(spark, "stream_assignments", base))
    return decisions.select("seq", "outcome", "matched")


def tracked_tables(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    """jobs, devices and job_devices as the assignment stream left them with its last finished batch."""
    out = job_dir(spark, "stream_assignments", base)
    names = ("jobs", "devices", "job_devices")
    return {name: SA.tracked_rows(spark, out, name, table) for name, table in zip(names, load(spark, base, *names), strict=True)}


SCAN_ROLLUP_SQL = """
SELECT device_id, CAST(scan_timestamp AS DATE) AS day, count(DISTINCT id) AS scan_count,
       min(scan_timestamp) AS first_scan, max(scan_timestamp) AS last_scan
FROM scans WHERE device_id IS NOT NULL AND scan_timestamp IS NOT NULL GROUP BY 1, 2
"""


def run_scan_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Take new scans into the stored table of scans per device and day, and return that table."""
    store = SnapshotStore(spark, job_dir(spark, "scan_rollup", base))
    SR.run_rollup_stream(table_stream(spark, base, "scans"), store)
    return SR.read_rollup(store)


STREAM_HANDOVER_CHECK_SQL = """
SELECT jd.id AS pair_id, jd.job_id, jd.device_id,
       (SELECT min(s.scan_timestamp) FROM scans s
        WHERE s.device_id = jd.device_id AND s.scan_timestamp >= jd.assigned_at) AS first_scan
FROM job_devices jd WHERE jd.status = 'assigned'
"""


def run_stream_handover_check(spark: SparkSession, base: str) -> DataFrame:
    (job_devices,) = load(spark, base, "job_devices")
    out = job_dir(spark, "stream_handover_check", base)
    return SH.run_handover_check(spark, table_stream(spark, base, "scans"), job_devices, out)
