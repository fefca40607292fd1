"""Listing jobs: pages, lookups, searches and label exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from assetflow.operators import listings as L
from assetflow.operators.base import ids_of
from assetflow.plans import params as P
from assetflow.plans.common import load, requests_of

# DuckDB spelling of the loose text key: case, accents, trailing spaces and ß/ss ignored.
LIST_JOBS_SQL = """
SELECT * FROM jobs WHERE lower(rtrim(status)) = 'active'
ORDER BY created_at DESC, id DESC LIMIT 20 OFFSET 10
"""


def run_list_jobs(spark: SparkSession, base: str) -> DataFrame:
    (jobs,) = load(spark, base, "jobs")
    return L.list_jobs(jobs, **P.JOB_PAGE)


GET_JOBS_SQL = """
SELECT * FROM jobs WHERE id IN (
  SELECT target_id FROM change_requests WHERE entity = 'job' AND op = 'update' AND target_id IS NOT NULL)
"""


def run_get_jobs(spark: SparkSession, base: str) -> DataFrame:
    jobs, changes = load(spark, base, "jobs", "change_requests")
    return L.get_jobs(jobs, ids_of(requests_of(changes, "job", "update"), "target_id"))


LIST_DEVICES_SQL = """
SELECT * FROM devices
WHERE lower(strip_accents(replace(rtrim(type), 'ß', 'ss'))) = 'audio' AND lower(rtrim(status)) = 'available'
ORDER BY lower(strip_accents(replace(rtrim(name), 'ß', 'ss'))), id LIMIT 20
"""


def run_list_devices(spark: SparkSession, base: str) -> DataFrame:
    (devices,) = load(spark, base, "devices")
    return L.list_devices(devices, **P.DEVICE_PAGE)


GET_DEVICES_SQL = """
SELECT * FROM devices WHERE id IN (SELECT device_id FROM assign_commands WHERE device_id IS NOT NULL)
"""


def run_get_devices(spark: SparkSession, base: str) -> DataFrame:
    devices, commands = load(spark, base, "devices", "assign_commands")
    return L.get_devices(devices, ids_of(commands, "device_id"))


SEARCH_DEVICES_SQL = """
SELECT * FROM devices
WHERE coalesce(strip_accents(lower(name)) LIKE '%funk%', false)
   OR coalesce(strip_accents(lower(barcode)) LIKE '%funk%', false)
   OR coalesce(strip_accents(lower(type)) LIKE '%funk%', false)
   OR coalesce(strip_accents(lower(location)) LIKE '%funk%', false)
ORDER BY lower(strip_accents(replace(rtrim(name), 'ß', 'ss'))), id LIMIT 20
"""


def run_search_devices(spark: SparkSession, base: str) -> DataFrame:
    (devices,) = load(spark, base, "devices")
    return L.search_devices(devices, P.SEARCH_TERM, P.SEARCH_LIMIT)


JOBS_ON_DAY_SQL = """
SELECT * FROM jobs WHERE CAST(created_at AS DATE) = DATE '2024-06-14' ORDER BY created_at DESC, id DESC
"""


def run_jobs_on_day(spark: SparkSession, base: str) -> DataFrame:
    (jobs,) = load(spark, base, "jobs")
    return L.jobs_on_day(jobs, P.REPORT_DAY)


JOBS_IN_RANGE_SQL = """
SELECT id, jobID, kunde, title, status, startDate, endDate, device_count, created_at,
       CAST(date_diff('day', CAST(startDate AS DATE), CAST(endDate AS DATE)) AS INTEGER) AS duration_days
FROM jobs WHERE created_at BETWEEN TIMESTAMP '2024-05-31 00:00:00' AND TIMESTAMP '2024-06-30 00:00:00'
ORDER BY created_at DESC, id DESC
"""


def run_jobs_in_range(spark: SparkSession, base: str) -> DataFrame:
    (jobs,) = load(spark, base, "jobs")
    return L.jobs_in_range(jobs, P.REPORT_START, P.REPORT_END)


def run_classify_roles(spark: SparkSession, base: str) -> DataFrame:
    (accounts,) = load(spark, base, "accounts")
    return L.classify_roles(accounts)


FORMAT_JOB_ROWS_SQL = """
SELECT id, 'Job #' || jobID || ' - ' || kunde AS label,
  coalesce(CAST(day(startDate) AS VARCHAR) || '.' || CAST(month(startDate) AS VARCHAR) || '.'
           || CAST(year(startDate) AS VARCHAR), 'N/A') AS start_label,
  coalesce(CAST(day(endDate) AS VARCHAR) || '.' || CAST(month(endDate) AS VARCHAR) || '.'
           || CAST(year(endDate) AS VARCHAR), 'N/A') AS end_label
FROM jobs
"""


def run_format_job_rows(spark: SparkSession, base: str) -> DataFrame:
    (jobs,) = load(spark, base, "jobs")
    return L.format_job_rows(jobs)


FILTER_JOBS_SQL = """
SELECT * FROM jobs
WHERE (coalesce(strip_accents(lower(jobID)) LIKE '%gala%', false)
    OR coalesce(strip_accents(lower(kunde)) LIKE '%gala%', false)
    OR coalesce(strip_accents(lower(title)) LIKE '%gala%', false)
    OR coalesce(strip_accents(lower(description)) LIKE '%gala%', false))
  AND lower(rtrim(status)) = 'completed'
  AND CAST(created_at AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-06-30'
"""


def run_filter_jobs(spark: SparkSession, base: str) -> DataFrame:
    (jobs,) = load(spark, base, "jobs")
    return L.filter_jobs(jobs, **P.JOB_FILTER)


RECENT_JOBS_SQL = """
SELECT id, jobID, kunde, title, status, created_at FROM jobs ORDER BY created_at DESC, id DESC LIMIT 10
"""


def run_recent_jobs(spark: SparkSession, base: str) -> DataFrame:
    (jobs,) = load(spark, base, "jobs")
    return L.recent_jobs(jobs, P.TOP_N)


ACTIVE_JOB_SHORTLIST_SQL = """
WITH top AS (SELECT id, jobID, kunde, title, created_at FROM jobs WHERE lower(rtrim(status)) = 'active'
             ORDER BY created_at DESC, id DESC LIMIT 5)
SELECT *, CAST(count(*) OVER () AS INTEGER) AS list_size FROM top
"""


def run_active_job_shortlist(spark: SparkSession, base: str) -> DataFrame:
    (jobs,) = load(spark, base, "jobs")
    return L.active_job_shortlist(jobs, P.SHORTLIST_N)


SCANS_ON_DAY_SQL = """
SELECT s.*, d.name AS device_name, d.type AS device_type
FROM (SELECT DISTINCT * FROM scans WHERE CAST(scan_timestamp AS DATE) = DATE '2024-06-14') s
LEFT JOIN devices d ON s.device_id = d.id
ORDER BY s.scan_timestamp DESC, s.id DESC
"""


def run_scans_on_day(spark: SparkSession, base: str) -> DataFrame:
    scans, devices = load(spark, base, "scans", "devices")
    return L.scans_on_day(scans, devices, P.REPORT_DAY)


RECENT_SCANS_SQL = """
SELECT DISTINCT s.id AS scan_id, d.name, d.barcode, s.scan_timestamp
FROM scans s JOIN devices d ON s.device_id = d.id
ORDER BY s.scan_timestamp DESC, scan_id DESC LIMIT 10
"""


def run_recent_scans(spark: SparkSession, base: str) -> DataFrame:
    scans, devices = load(spark, base, "scans", "devices")
    return L.recent_scans(scans, devices, P.TOP_N)


PAGINATE_SQL = """
SELECT * FROM (SELECT DISTINCT * FROM scans) ORDER BY scan_timestamp DESC, id DESC LIMIT 50 OFFSET 1000
"""


def run_paginate(spark: SparkSession, base: str) -> DataFrame:
    (scans,) = load(spark, base, "scans")
    return L.paginate_scans(scans, **P.SCAN_PAGE)
