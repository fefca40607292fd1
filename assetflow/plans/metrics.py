"""Metric jobs: counts, rollups, usage, revenue and maintenance figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from assetflow.operators import metrics as M
from assetflow.operators import pricing as R
from assetflow.operators import utilization as U
from assetflow.operators import views as V
from assetflow.plans import params as P
from assetflow.plans.common import load

RANGE = "BETWEEN TIMESTAMP '2024-05-31 00:00:00' AND TIMESTAMP '2024-06-30 00:00:00'"

JOB_STATUS_COUNTS_SQL = "SELECT lower(rtrim(status)) AS status, count(*) AS count FROM jobs GROUP BY 1"


def run_job_status_counts(spark: SparkSession, base: str) -> DataFrame:
    (jobs,) = load(spark, base, "jobs")
    return M.job_status_counts(jobs)


DEVICE_STATUS_COUNTS_SQL = "SELECT lower(rtrim(status)) AS status, count(*) AS count FROM devices GROUP BY 1"


def run_device_status_counts(spark: SparkSession, base: str) -> DataFrame:
    (devices,) = load(spark, base, "devices")
    return M.device_status_counts(devices)


DEVICE_TYPE_COUNTS_SQL = """
SELECT min(type) AS type, count(*) AS count FROM devices
GROUP BY lower(strip_accents(replace(rtrim(type), 'ß', 'ss')))
"""


def run_device_type_counts(spark: SparkSession, base: str) -> DataFrame:
    (devices,) = load(spark, base, "devices")
    return M.device_type_counts(devices)


TOTALS_SQL = "SELECT (SELECT count(*) FROM jobs) AS total_jobs, (SELECT count(*) FROM devices) AS total_devices"


def run_totals(spark: SparkSession, base: str) -> DataFrame:
    jobs, devices = load(spark, base, "jobs", "devices")
    return M.totals(jobs, devices)


JOBS_PER_DAY_SQL = """
SELECT CAST(created_at AS DATE) AS date, count(*) AS count FROM jobs
WHERE created_at >= TIMESTAMP '2024-06-23 12:00:00' GROUP BY 1 ORDER BY 1 DESC
"""


def run_jobs_per_day(spark: SparkSession, base: str) -> DataFrame:
    (jobs,) = load(spark, base, "jobs")
    return M.jobs_per_day(jobs, P.AS_OF, P.TRAILING_DAYS)


SCANS_PER_DAY_SQL = """
SELECT CAST(scan_timestamp AS DATE) AS date, count(DISTINCT id) AS scan_count FROM scans
WHERE scan_timestamp >= TIMESTAMP '2024-06-23 12:00:00' GROUP BY 1 ORDER BY 1 DESC
"""


def run_scans_per_day(spark: SparkSession, base: str) -> DataFrame:
    (scans,) = load(spark, base, "scans")
    return M.scans_per_day(scans, P.AS_OF, P.TRAILING_DAYS)


JOB_STATS_BY_STATUS_SQL = f"""
SELECT lower(rtrim(status)) AS status, count(*) AS count,
  CAST(round(avg(device_count), 4) AS DOUBLE) AS avg_devices,
  CAST(round(avg(date_diff('day', CAST(startDate AS DATE), CAST(endDate AS DATE))), 4) AS DOUBLE) AS avg_duration
FROM jobs WHERE created_at {RANGE} GROUP BY 1
"""


def run_job_stats_by_status(spark: SparkSession, base: str) -> DataFrame:
    (jobs,) = load(spark, base, "jobs")
    return M.job_stats_by_status(jobs, P.REPORT_START, P.REPORT_END)


TOP_CUSTOMERS_SQL = f"""
SELECT min(kunde) AS kunde, count(*) AS job_count, CAST(sum(device_count) AS BIGINT) AS total_devices
FROM jobs WHERE created_at {RANGE}
GROUP BY lower(strip_accents(replace(rtrim(kunde), 'ß', 'ss')))
ORDER BY job_count DESC, kunde LIMIT 10
"""


def run_top_customers(spark: SparkSession, base: str) -> DataFrame:
    (jobs,) = load(spark, base, "jobs")
    return M.top_customers(jobs, P.REPORT_START, P.REPORT_END, P.TOP_N)


DEVICE_SCAN_ROLLUP_SQL = """
SELECT device_id, max(scan_timestamp) AS last_scan_time,
  count(DISTINCT CASE WHEN CAST(scan_timestamp AS DATE) = DATE '2024-06-30' THEN id END) AS scan_count_today
FROM scans WHERE device_id IS NOT NULL GROUP BY device_id
"""


def run_device_scan_rollup(spark: SparkSession, base: str) -> DataFrame:
    (scans,) = load(spark, base, "scans")
    return M.device_scan_rollup(scans, P.AS_OF)


MOST_ACTIVE_DEVICES_SQL = f"""
SELECT d.id, d.name, d.type, u.scan_count FROM
 (SELECT device_id, count(DISTINCT id) AS scan_count FROM scans WHERE scan_timestamp {RANGE} GROUP BY 1) u
 JOIN devices d ON d.id = u.device_id
ORDER BY u.scan_count DESC, d.id LIMIT 10
"""


def run_most_active_devices(spark: SparkSession, base: str) -> DataFrame:
    devices, scans = load(spark, base, "devices", "scans")
    return M.most_active_devices(devices, scans, P.REPORT_START, P.REPORT_END, P.TOP_N)


DEVICE_USAGE_SQL = f"""
SELECT d.id, d.name, d.type, d.status, d.location, coalesce(u.scan_count, 0) AS scan_count, u.last_scan
FROM devices d LEFT JOIN
 (SELECT device_id, count(DISTINCT id) AS scan_count, max(scan_timestamp) AS last_scan
  FROM scans WHERE scan_timestamp {RANGE} GROUP BY 1) u ON d.id = u.device_id
ORDER BY scan_count DESC, d.name, d.id
"""


def run_device_usage(spark: SparkSession, base: str) -> DataFrame:
    devices, scans = load(spark, base, "devices", "scans")
    return V.device_usage(devices, scans, P.REPORT_START, P.REPORT_END)


RECOUNT_JOB_DEVICES_SQL = """
SELECT j.id, CAST(coalesce(c.n, 0) AS INTEGER) AS device_count
FROM jobs j LEFT JOIN (SELECT job_id, count(*) AS n FROM job_devices WHERE status = 'assigned' GROUP BY 1) c
  ON c.job_id = j.id
WHERE j.id IN (SELECT job_id FROM assign_commands WHERE job_id IS NOT NULL)
"""


def run_recount_job_devices(spark: SparkSession, base: str) -> DataFrame:
    jobs, job_devices, commands = load(spark, base, "jobs", "job_devices", "assign_commands")
    return M.recount_job_devices(jobs, job_devices, commands)


ASSIGNMENT_MISMATCH_SQL = """
SELECT j.id, j.device_count AS stored_count, coalesce(c.n, 0) AS actual
FROM jobs j LEFT JOIN (SELECT job_id, count(*) AS n FROM job_devices WHERE status = 'assigned' GROUP BY 1) c
  ON c.job_id = j.id
WHERE j.device_count IS NULL OR j.device_count <> coalesce(c.n, 0)
"""


def run_assignment_mismatch(spark: SparkSession, base: str) -> DataFrame:
    jobs, job_devices = load(spark, base, "jobs", "job_devices")
    return M.assignment_mismatch(jobs, job_devices)


DOUBLE_BOOKED_DEVICES_SQL = """
SELECT device_id, count(*) AS open_pairs, list_sort(list(job_id)) AS job_ids
FROM job_devices WHERE status = 'assigned' GROUP BY device_id HAVING count(*) >= 2
"""


def run_double_booked_devices(spark: SparkSession, base: str) -> DataFrame:
    (job_devices,) = load(spark, base, "job_devices")
    return M.double_booked_devices(job_devices)


JOB_SCAN_ACTIVITY_SQL = f"""
SELECT j.id, j.jobID, j.kunde, a.scan_count, a.last_scan, a.distinct_devices FROM
 (SELECT job_id, count(DISTINCT id) AS scan_count, max(scan_timestamp) AS last_scan,
         count(DISTINCT device_id) AS distinct_devices
  FROM scans WHERE scan_timestamp {RANGE} AND job_id IS NOT NULL GROUP BY 1) a
 JOIN jobs j ON j.id = a.job_id
"""


def run_job_scan_activity(spark: SparkSession, base: str) -> DataFrame:
    jobs, scans = load(spark, base, "jobs", "scans")
    return M.job_scan_activity(jobs, scans, P.REPORT_START, P.REPORT_END)


def run_approx_daily_distinct_devices(spark: SparkSession, base: str) -> DataFrame:
    (scans,) = load(spark, base, "scans")
    return M.approx_daily_distinct_devices(scans)


def run_approx_rental_duration_quantiles(spark: SparkSession, base: str) -> DataFrame:
    (job_devices,) = load(spark, base, "job_devices")
    return M.approx_rental_duration_quantiles(job_devices)


MAINTENANCE_COST_PER_DEVICE_SQL = """
SELECT device_id, count(*) AS records, CAST(coalesce(sum(cost), 0) AS DECIMAL(20,2)) AS total_cost,
       max(performed_at) AS last_performed_at
FROM maintenance_log GROUP BY device_id
"""


def run_maintenance_cost_per_device(spark: SparkSession, base: str) -> DataFrame:
    (log,) = load(spark, base, "maintenance_log")
    return M.maintenance_cost_per_device(log)


MAINTENANCE_DUE_SQL = """
SELECT m.device_id, d.name, m.next_maintenance, m.maintenance_type AS last_type FROM
 (SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY performed_at DESC NULLS LAST, id DESC) AS rn
  FROM maintenance_log WHERE next_maintenance IS NOT NULL) m
 JOIN devices d ON d.id = m.device_id
WHERE m.rn = 1 AND m.next_maintenance <= DATE '2024-06-30'
"""


def run_maintenance_due(spark: SparkSession, base: str) -> DataFrame:
    log, devices = load(spark, base, "maintenance_log", "devices")
    return M.maintenance_due(log, devices, P.AS_OF)


STALE_DEVICES_SQL = """
SELECT d.id, d.name, d.status, s.last_seen FROM devices d
LEFT JOIN (SELECT device_id, max(scan_timestamp) AS last_seen FROM scans GROUP BY 1) s ON s.device_id = d.id
WHERE s.last_seen IS NULL OR s.last_seen < TIMESTAMP '2024-05-31 12:00:00'
"""


def run_stale_devices(spark: SparkSession, base: str) -> DataFrame:
    devices, scans = load(spark, base, "devices", "scans")
    return M.stale_devices(devices, scans, P.AS_OF, P.STALE_DAYS)


UNKNOWN_BARCODES_SQL = """
SELECT min(barcode) AS barcode, count(DISTINCT id) AS scan_count,
       min(scan_timestamp) AS first_seen, max(scan_timestamp) AS last_seen
FROM scans WHERE device_id IS NULL GROUP BY lower(rtrim(barcode))
"""


def run_unknown_barcodes(spark: SparkSession, base: str) -> DataFrame:
    (scans,) = load(spark, base, "scans")
    return M.unknown_barcodes(scans)


ACTIVE_JOBS_SQL = """
SELECT j.*, coalesce(a.n, 0) AS assigned_devices, a.names AS device_names
FROM jobs j LEFT JOIN (
  SELECT jd.job_id, count(*) AS n, string_agg(d.name, ', ' ORDER BY d.name, jd.device_id) AS names
  FROM job_devices jd LEFT JOIN devices d ON d.id = jd.device_id
  WHERE jd.status = 'assigned' GROUP BY jd.job_id) a ON a.job_id = j.id
WHERE lower(rtrim(j.status)) IN ('pending', 'active')
"""


def run_active_jobs(spark: SparkSession, base: str) -> DataFrame:
    jobs, job_devices, devices = load(spark, base, "jobs", "job_devices", "devices")
    return V.active_jobs(jobs, job_devices, devices)


DEVICE_STATUS_SQL = """
SELECT d.*, coalesce(j.jobID, '') AS current_job, coalesce(j.kunde, '') AS current_customer,
       r.last_scan_time, r.scan_count_today
FROM devices d
LEFT JOIN job_devices jd ON jd.device_id = d.id AND jd.status = 'assigned'
LEFT JOIN jobs j ON j.id = jd.job_id
LEFT JOIN (SELECT device_id, max(scan_timestamp) AS last_scan_time,
             count(DISTINCT CASE WHEN CAST(scan_timestamp AS DATE) = DATE '2024-06-30' THEN id END) AS scan_count_today
           FROM scans WHERE device_id IS NOT NULL GROUP BY 1) r ON r.device_id = d.id
"""


def run_device_status(spark: SparkSession, base: str) -> DataFrame:
    devices, job_devices, jobs, scans = load(spark, base, "devices", "job_devices", "jobs", "scans")
    return V.device_status(devices, job_devices, jobs, scans, P.AS_OF)


JOB_DEVICE_LINES_SQL = """
SELECT jd.id AS pair_id, jd.job_id, jd.device_id, d.name AS product,
       CAST(coalesce(jd.custom_price, r.itemcostperday) AS DECIMAL(10,2)) AS price, jd.custom_price
FROM job_devices jd JOIN devices d ON d.id = jd.device_id
LEFT JOIN device_rates r ON r.device_id = jd.device_id
WHERE jd.status = 'assigned'
"""


def run_job_device_lines(spark: SparkSession, base: str) -> DataFrame:
    job_devices, devices, rates = load(spark, base, "job_devices", "devices", "device_rates")
    return R.job_device_lines(job_devices, devices, rates)


JOB_REVENUE_SQL = f"""
SELECT j.id AS job_id, coalesce(l.n, 0) AS line_count, CAST(coalesce(l.rev, 0) AS DECIMAL(20,2)) AS daily_revenue
FROM jobs j LEFT JOIN (SELECT job_id, count(*) AS n, sum(coalesce(price, 0)) AS rev
                       FROM ({JOB_DEVICE_LINES_SQL}) GROUP BY job_id) l ON l.job_id = j.id
"""


def run_job_revenue(spark: SparkSession, base: str) -> DataFrame:
    jobs, job_devices, devices, rates = load(spark, base, "jobs", "job_devices", "devices", "device_rates")
    return R.job_revenue(jobs, R.job_device_lines(job_devices, devices, rates))


CUSTOMER_REVENUE_SQL = f"""
SELECT min(j.kunde) AS kunde, count(DISTINCT l.job_id) AS jobs, count(*) AS lines,
       CAST(sum(coalesce(l.price, 0)) AS DECIMAL(20,2)) AS daily_revenue
FROM ({JOB_DEVICE_LINES_SQL}) l JOIN jobs j ON j.id = l.job_id
GROUP BY lower(strip_accents(replace(rtrim(j.kunde), 'ß', 'ss')))
"""


def run_customer_revenue(spark: SparkSession, base: str) -> DataFrame:
    jobs, job_devices, devices, rates = load(spark, base, "jobs", "job_devices", "devices", "device_rates")
    return R.customer_revenue(jobs, R.job_device_lines(job_devices, devices, rates))


DEVICE_UTILIZATION_SQL = """
WITH spans AS (
  SELECT device_id,
         greatest(assigned_at, TIMESTAMP '2024-05-31 00:00:00') AS f,
         least(coalesce(returned_at, TIMESTAMP '2024-06-30 12:00:00'), TIMESTAMP '2024-07-01 00:00:00') AS t
  FROM job_devices WHERE assigned_at IS NOT NULL),
days AS (
  SELECT device_id, f, t, CAST(unnest(generate_series(CAST(f AS DATE), CAST(t AS DATE), INTERVAL 1 DAY)) AS DATE) AS date
  FROM spans WHERE f < t),
parts AS (
  SELECT device_id, date,
         date_diff('second', greatest(f, CAST(date AS TIMESTAMP)), least(t, CAST(date AS TIMESTAMP) + INTERVAL 1 DAY)) AS s
  FROM days)
SELECT device_id, date, round(sum(s) / 3600.0, 4) AS hours_out, round(sum(s) / 3600.0 / 24, 4) AS share
FROM parts WHERE s > 0 GROUP BY device_id, date
"""


def run_device_utilization(spark: SparkSession, base: str) -> DataFrame:
    (job_devices,) = load(spark, base, "job_devices")
    return U.device_utilization(job_devices, P.REPORT_START, P.REPORT_END, P.AS_OF)


CUSTOMER_ACTIVITY_SQL = f"""
WITH per_job AS (
  SELECT j.id, j.kunde, j.created_at {RANGE} AS created,
         (SELECT count(DISTINCT s.id) FROM scans s WHERE s.job_id = j.id AND s.scan_timestamp {RANGE}) AS sc,
         (SELECT count(*) FROM job_devices jd WHERE jd.job_id = j.id AND jd.status = 'assigned') AS op
  FROM jobs j)
SELECT min(kunde) AS kunde, count(*) FILTER (WHERE created) AS jobs_created,
       CAST(sum(op) AS BIGINT) AS open_assignments, CAST(sum(sc) AS BIGINT) AS scans
FROM per_job GROUP BY lower(strip_accents(replace(rtrim(kunde), 'ß', 'ss')))
HAVING count(*) FILTER (WHERE created) > 0 OR sum(op) > 0 OR sum(sc) > 0
"""


def run_customer_activity(spark: SparkSession, base: str) -> DataFrame:
    jobs, job_devices, scans = load(spark, base, "jobs", "job_devices", "scans")
    return U.customer_activity(jobs, job_devices, scans, P.REPORT_START, P.REPORT_END)


MAINTENANCE_BACKLOG_SQL = """
SELECT maintenance_type, count(*) AS open_records, count(DISTINCT device_id) AS devices, min(performed_at) AS oldest
FROM maintenance_log
WHERE lower(rtrim(status)) IN ('scheduled', 'in_progress') AND performed_at < TIMESTAMP '2024-06-16 12:00:00'
GROUP BY maintenance_type
"""


def run_maintenance_backlog(spark: SparkSession, base: str) -> DataFrame:
    (log,) = load(spark, base, "maintenance_log")
    return M.maintenance_backlog(log, P.AS_OF, P.BACKLOG_DAYS)
