"""Rental business jobs: reminders, invoices, equipment sets, availability and scan attribution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assetflow.config import materialize, new_run_dir
from assetflow.operators import rentals as R
from assetflow.operators import scans as S
from assetflow.operators.base import distinct_scans
from assetflow.operators.changes import detach_scans
from assetflow.plans import params as P
from assetflow.plans.common import load, requests_of
from assetflow.plans.ingest import store_for

OVERDUE_RETURNS_SQL = """
SELECT jd.id AS pair_id, jd.job_id, j.jobID, j.kunde, jd.device_id, d.name, j.endDate AS due,
       CAST(DATE '2024-06-30' - CAST(j.endDate AS DATE) AS INTEGER) AS days_late
FROM job_devices jd JOIN jobs j ON j.id = jd.job_id LEFT JOIN devices d ON d.id = jd.device_id
WHERE jd.status = 'assigned' AND j.endDate < TIMESTAMP '2024-06-30 12:00:00'
"""


def run_overdue_returns(spark: SparkSession, base: str) -> DataFrame:
    job_devices, jobs, devices = load(spark, base, "job_devices", "jobs", "devices")
    return R.overdue_returns(job_devices, jobs, devices, P.AS_OF)


MONTHLY_INVOICES_SQL = """
WITH days AS (SELECT CAST(unnest(generate_series(DATE '2024-06-01', DATE '2024-06-30', INTERVAL 1 DAY)) AS DATE) AS day),
out AS (
  SELECT jd.id, jd.job_id, coalesce(jd.custom_price, r.itemcostperday, 0) AS price, count(*) AS n
  FROM job_devices jd LEFT JOIN device_rates r ON r.device_id = jd.device_id
  JOIN days ON day >= CAST(jd.assigned_at AS DATE) AND (jd.status = 'assigned' OR day <= CAST(jd.returned_at AS DATE))
  GROUP BY ALL)
SELECT out.job_id, j.jobID, j.kunde, count(*) AS rentals, CAST(sum(n) AS BIGINT) AS device_days, sum(n * price) AS amount
FROM out JOIN jobs j ON j.id = out.job_id GROUP BY ALL
"""


def run_monthly_invoices(spark: SparkSession, base: str) -> DataFrame:
    """Publish the month's invoices and the rentals that need attention; a rerun replaces both."""
    job_devices, jobs, rates = load(spark, base, "job_devices", "jobs", "device_rates")
    first, last = P.INVOICE_MONTH
    rentals = materialize(R.month_rentals(job_devices, jobs, rates, first, last))
    store = store_for(spark, f"monthly_invoices/{first[:7]}", base)
    unbilled = rentals.where(F.col("problem").isNotNull())
    version = store.publish({"invoices": R.monthly_invoices(rentals), "unbilled": unbilled})
    return store.read("invoices", version)


RENTED_TOGETHER_SQL = """
WITH names AS (SELECT id, name, lower(strip_accents(replace(rtrim(name), 'ß', 'ss'))) AS k FROM devices WHERE name IS NOT NULL),
shown AS (SELECT k, min(name) AS product FROM names GROUP BY k),
uses AS (SELECT DISTINCT jd.job_id, s.product FROM job_devices jd JOIN names n ON n.id = jd.device_id JOIN shown s USING (k)
         WHERE jd.job_id IS NOT NULL),
per AS (SELECT product, count(*) AS n FROM uses GROUP BY product)
SELECT a.product AS product_a, b.product AS product_b, count(*) AS jobs,
       count(*) * (SELECT count(DISTINCT job_id) FROM uses) / (any_value(pa.n) * any_value(pb.n)) AS lift
FROM uses a JOIN uses b ON a.job_id = b.job_id AND a.product < b.product
JOIN per pa ON pa.product = a.product JOIN per pb ON pb.product = b.product
GROUP BY a.product, b.product
"""


def run_rented_together(spark: SparkSession, base: str) -> DataFrame:
    job_devices, devices = load(spark, base, "job_devices", "devices")
    return R.rented_together(job_devices, devices)


AVAILABILITY_FORECAST_SQL = """
WITH days AS (SELECT CAST(unnest(generate_series(DATE '2024-07-01', DATE '2024-07-30', INTERVAL 1 DAY)) AS DATE) AS day),
usable AS (SELECT id, type, lower(strip_accents(replace(rtrim(type), 'ß', 'ss'))) AS k FROM devices
           WHERE status IS NULL OR lower(rtrim(status)) NOT IN ('retired', 'maintenance')),
booked AS (
  SELECT DISTINCT day, jd.device_id FROM job_devices jd JOIN jobs j ON j.id = jd.job_id JOIN days
    ON (j.startDate IS NULL OR CAST(j.startDate AS DATE) <= day) AND (j.endDate IS NULL OR CAST(j.endDate AS DATE) >= day)
  WHERE jd.status = 'assigned' AND (j.status IS NULL OR lower(rtrim(j.status)) NOT IN ('completed', 'cancelled')))
SELECT days.day, min(u.type) AS type, count(*) AS usable, count(b.device_id) AS booked, count(*) - count(b.device_id) AS free
FROM usable u CROSS JOIN days LEFT JOIN booked b ON b.device_id = u.id AND b.day = days.day
GROUP BY days.day, u.k
"""


def run_availability_forecast(spark: SparkSession, base: str) -> DataFrame:
    devices, job_devices, jobs = load(spark, base, "devices", "job_devices", "jobs")
    return R.availability_forecast(devices, job_devices, jobs, *P.FORECAST_DAYS)


SCAN_JOB_ATTRIBUTION_SQL = """
WITH s AS (SELECT DISTINCT id, device_id, job_id, scan_timestamp FROM scans),
held AS (
  SELECT s.id, jd.job_id, row_number() OVER (PARTITION BY s.id ORDER BY jd.assigned_at DESC, jd.id DESC) AS rn
  FROM s JOIN job_devices jd ON jd.device_id = s.device_id AND jd.assigned_at <= s.scan_timestamp
   AND (jd.status = 'assigned' OR jd.returned_at >= s.scan_timestamp)
  WHERE s.job_id IS NULL)
SELECT s.id, coalesce(s.job_id, h.job_id) AS job_id,
       CASE WHEN s.job_id IS NOT NULL THEN 'stored' WHEN h.job_id IS NOT NULL THEN 'derived' ELSE 'none' END AS source
FROM s LEFT JOIN held h ON h.id = s.id AND h.rn = 1
"""


def run_scan_job_attribution(spark: SparkSession, base: str) -> DataFrame:
    """Write the scan log with missing job ids filled in; return where each scan's job comes from."""
    scans, job_devices = load(spark, base, "scans", "job_devices")
    found = materialize(R.jobs_of_scans(scans, job_devices))
    R.attribute_scans(scans, found).drop("source").write.parquet(new_run_dir(spark, "scan_job_attribution") + "/scans")
    return R.attribute_scans(scans.select("id", "job_id"), found)


def run_current_scans(spark: SparkSession, base: str) -> DataFrame:
    """Publish one scan log: stored and newly accepted scans, without references to deleted jobs and devices.

    The log is always derived from the stored tables, so a rerun publishes the same scans again
    under a new version instead of adding to the last one.
    """
    scans, requests, devices, jobs, changes = load(
        spark, base, "scans", "scan_requests", "devices", "jobs", "change_requests"
    )
    log = distinct_scans(scans).unionByName(S.record_scans(requests, devices, jobs, scans))
    gone_jobs = requests_of(changes, "job", "delete").select(F.col("target_id").alias("job_id"))
    gone_devices = requests_of(changes, "device", "delete").select(F.col("target_id").alias("device_id"))
    store = store_for(spark, "current_scans", base)
    version = store.publish({"scans": detach_scans(log, gone_jobs, gone_devices)})
    return store.read("scans", version).select("id", "device_id", "job_id", "barcode", "scan_timestamp")
