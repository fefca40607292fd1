"""Change jobs: apply request logs to the stored tables and publish new versions."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from assetflow.config import output_root
from assetflow.operators import changes as CH
from assetflow.operators.scans import update_last_scan
from assetflow.plans import params as P
from assetflow.plans.common import load, requests_of
from assetflow.plans.publishing import publish_change
from assetflow.schemas import DEFAULT_SETTINGS


def run_create_jobs(spark: SparkSession, base: str) -> DataFrame:
    changes, jobs = load(spark, base, "change_requests", "jobs")
    return publish_change(spark, "create_jobs", CH.create_jobs(changes, jobs))


def run_update_jobs(spark: SparkSession, base: str) -> DataFrame:
    changes, jobs = load(spark, base, "change_requests", "jobs")
    return publish_change(spark, "update_jobs", CH.update_jobs(changes, jobs))


DELETE_JOBS_SQL = """
SELECT j.id,
  (SELECT count(*) FROM job_devices jd WHERE jd.job_id = j.id) AS removed_assignments,
  (SELECT count(DISTINCT s.id) FROM scans s WHERE s.job_id = j.id) AS cleared_scans
FROM jobs j WHERE j.id IN (SELECT target_id FROM change_requests WHERE entity = 'job' AND op = 'delete')
"""


def run_delete_jobs(spark: SparkSession, base: str) -> DataFrame:
    changes, jobs, job_devices, scans = load(spark, base, "change_requests", "jobs", "job_devices", "scans")
    return publish_change(spark, "delete_jobs", CH.delete_jobs(changes, jobs, job_devices, scans))


def run_create_devices(spark: SparkSession, base: str) -> DataFrame:
    changes, devices = load(spark, base, "change_requests", "devices")
    return publish_change(spark, "create_devices", CH.create_devices(changes, devices))


DELETE_DEVICES_SQL = """
SELECT d.id,
  (SELECT count(*) FROM job_devices jd WHERE jd.device_id = d.id) AS removed_assignments,
  (SELECT count(*) FROM maintenance_log m WHERE m.device_id = d.id) AS removed_maintenance,
  (SELECT count(DISTINCT s.id) FROM scans s WHERE s.device_id = d.id) AS cleared_scans
FROM devices d WHERE d.id IN (SELECT target_id FROM change_requests WHERE entity = 'device' AND op = 'delete')
"""


def run_delete_devices(spark: SparkSession, base: str) -> DataFrame:
    changes, devices, job_devices, log, scans = load(
        spark, base, "change_requests", "devices", "job_devices", "maintenance_log", "scans"
    )
    return publish_change(spark, "delete_devices", CH.delete_devices(changes, devices, job_devices, log, scans))


def run_seed_settings(spark: SparkSession, base: str) -> DataFrame:
    (settings,) = load(spark, base, "settings")
    return publish_change(spark, "seed_settings", CH.seed_settings(spark, settings, DEFAULT_SETTINGS))


def run_update_settings(spark: SparkSession, base: str) -> DataFrame:
    changes, settings = load(spark, base, "change_requests", "settings")
    return publish_change(spark, "update_settings", CH.update_settings(changes, settings))


def run_audit_changes(spark: SparkSession, base: str) -> DataFrame:
    """Audit the devices whose row changes when last_scan is brought up to date.

    The audit table is append-only: each run adds its rows as a partition ``run=<id>``
    of one table, ``<output folder>/audit_log``.
    """
    devices, scans = load(spark, base, "devices", "scans")
    after = update_last_scan(devices, scans)
    rows = CH.audit_changes(devices, after, "devices", P.AUDIT_BY, P.AUDIT_AT)
    out = f"{output_root(spark)}/audit_log/run={uuid.uuid4().hex}"
    rows.write.parquet(out)
    return spark.read.parquet(out)




def run_booking_number_history(spark: SparkSession, base: str) -> DataFrame:
    """Which job each booking number stood for, from which request until which."""
    changes, jobs = load(spark, base, "change_requests", "jobs")
    deletes = requests_of(changes, "job", "delete")
    return CH.key_history(jobs, deletes, CH.create_jobs(changes, jobs, deletes), "jobID")


def run_barcode_history(spark: SparkSession, base: str) -> DataFrame:
    """Which device each barcode stood for, from which request until which."""
    changes, devices = load(spark, base, "change_requests", "devices")
    deletes = requests_of(changes, "device", "delete")
    return CH.key_history(devices, deletes, CH.create_devices(changes, devices, deletes), "barcode")
