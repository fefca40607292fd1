"""Jobs that check or key incoming requests before they change any table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from assetflow.operators import constraints as C
from assetflow.plans.common import load

# A body counts as an object only when it is valid JSON whose top level is an object.
OBJECT_BODY = "(json_valid(body) AND json_type(body) = 'OBJECT')"


def run_validate_records(spark: SparkSession, base: str) -> DataFrame:
    (changes,) = load(spark, base, "change_requests")
    return C.validate_records(changes)


def run_apply_defaults(spark: SparkSession, base: str) -> DataFrame:
    (changes,) = load(spark, base, "change_requests")
    return C.apply_job_defaults(changes)


CHECK_REFERENCES_SQL = """
SELECT c.seq,
  c.job_id IS NULL OR c.job_id IN (SELECT id FROM jobs) AS job_ok,
  c.device_id IS NULL OR c.device_id IN (SELECT id FROM devices) AS device_ok
FROM (SELECT DISTINCT seq, job_id, device_id FROM assign_commands) c
"""


def run_check_references(spark: SparkSession, base: str) -> DataFrame:
    commands, jobs, devices = load(spark, base, "assign_commands", "jobs", "devices")
    return C.check_references(commands, jobs, devices)


CHECK_UNIQUE_SQL = f"""
WITH r AS (
  SELECT seq, json_extract_string(body, '$.barcode') AS barcode FROM change_requests
  WHERE entity = 'device' AND op = 'create' AND {OBJECT_BODY}
    AND json_type(body, '$.barcode') = 'VARCHAR' AND json_extract_string(body, '$.barcode') <> '')
SELECT seq, barcode,
  lower(rtrim(barcode)) IN (SELECT lower(rtrim(barcode)) FROM devices)
  OR seq > min(seq) OVER (PARTITION BY lower(rtrim(barcode))) AS duplicate
FROM r
"""


def run_check_unique(spark: SparkSession, base: str) -> DataFrame:
    changes, devices = load(spark, base, "change_requests", "devices")
    return C.check_unique_barcodes(changes, devices)


ASSIGN_JOB_NUMBERS_SQL = f"""
WITH r AS (
  SELECT seq, CAST(ts AS DATE) AS day FROM change_requests
  WHERE entity = 'job' AND op = 'create' AND {OBJECT_BODY}
    AND json_type(body, '$.title') = 'VARCHAR' AND json_extract_string(body, '$.title') <> ''
    AND (json_type(body, '$.jobID') IS NULL OR json_type(body, '$.jobID') = 'NULL'
         OR (json_type(body, '$.jobID') = 'VARCHAR' AND json_extract_string(body, '$.jobID') = ''))),
s AS (SELECT CAST(created_at AS DATE) AS day, count(*) AS n FROM jobs GROUP BY 1)
SELECT r.seq, 'JOB' || strftime(r.day, '%Y%m%d') ||
  lpad(CAST(coalesce(s.n, 0) + row_number() OVER (PARTITION BY r.day ORDER BY r.seq) AS VARCHAR), 3, '0') AS jobID
FROM r LEFT JOIN s ON s.day = r.day
"""


def run_assign_job_numbers(spark: SparkSession, base: str) -> DataFrame:
    changes, jobs = load(spark, base, "change_requests", "jobs")
    return C.assign_job_numbers(changes, jobs)


ASSIGN_IDS_SQL = """
SELECT seq, (SELECT max(id) FROM scans) + row_number() OVER (ORDER BY seq) AS id
FROM (SELECT DISTINCT seq FROM scan_requests)
"""


def run_assign_ids(spark: SparkSession, base: str) -> DataFrame:
    requests, scans = load(spark, base, "scan_requests", "scans")
    return C.assign_ids(requests, scans)
