"""Report jobs: the statistics documents, the dated reports and the nightly publisher."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assetflow.config import new_run_dir
from assetflow.operators import pricing as R
from assetflow.operators import reports as RP
from assetflow.plans import params as P
from assetflow.plans.common import load

JOB_STATS_SQL = """
SELECT 'total_jobs' AS section, CAST(NULL AS VARCHAR) AS label, count(*) AS value FROM jobs
UNION ALL
SELECT 'status_breakdown', lower(rtrim(status)), count(*) FROM jobs GROUP BY 2
UNION ALL
SELECT 'recent_activity', strftime(CAST(created_at AS DATE), '%Y-%m-%d'), count(*) FROM jobs
WHERE created_at >= TIMESTAMP '2024-06-23 12:00:00' GROUP BY 2
"""


def run_job_stats(spark: SparkSession, base: str) -> DataFrame:
    (jobs,) = load(spark, base, "jobs")
    return RP.job_stats(jobs, P.AS_OF, P.TRAILING_DAYS)


def run_device_stats(spark: SparkSession, base: str) -> DataFrame:
    devices, scans = load(spark, base, "devices", "scans")
    return RP.long_form(RP.device_stats(devices, scans, P.TOP_N), RP.REPORT_KEYS)


def run_summary_report(spark: SparkSession, base: str) -> DataFrame:
    jobs, devices, scans = load(spark, base, "jobs", "devices", "scans")
    return RP.long_form(RP.summary_report(jobs, devices, scans, P.AS_OF, P.TRAILING_DAYS, P.TOP_N), RP.REPORT_KEYS)


def run_daily_report(spark: SparkSession, base: str) -> DataFrame:
    jobs, devices, scans = load(spark, base, "jobs", "devices", "scans")
    return RP.long_form(RP.daily_report(jobs, devices, scans, P.AS_OF, P.REPORT_DAY), RP.REPORT_KEYS)


def run_device_report(spark: SparkSession, base: str) -> DataFrame:
    devices, scans = load(spark, base, "devices", "scans")
    report = RP.device_report(devices, scans, P.AS_OF, P.REPORT_START, P.REPORT_END, P.TOP_N)
    return RP.long_form(report, RP.REPORT_KEYS)


def run_job_report(spark: SparkSession, base: str) -> DataFrame:
    (jobs,) = load(spark, base, "jobs")
    return RP.long_form(RP.job_report(jobs, P.AS_OF, P.REPORT_START, P.REPORT_END, P.TOP_N), RP.REPORT_KEYS)


def run_revenue_report(spark: SparkSession, base: str) -> DataFrame:
    jobs, job_devices, devices, rates = load(spark, base, "jobs", "job_devices", "devices", "device_rates")
    lines = R.job_device_lines(job_devices, devices, rates)
    return RP.long_form(RP.revenue_report(jobs, lines, P.REVENUE_FILTER), RP.REPORT_KEYS)


def publish_reports(spark: SparkSession, jobs, devices, scans, as_of, out: str) -> None:
    """Write the summary, daily, device and job reports for ``as_of`` as one folder per report."""
    reports = {
        "summary": RP.summary_report(jobs, devices, scans, as_of),
        "daily": RP.daily_report(jobs, devices, scans, as_of),
        "devices": RP.device_report(devices, scans, as_of),
        "jobs": RP.job_report(jobs, as_of),
    }
    for name, sections in reports.items():
        RP.long_form(sections, RP.REPORT_KEYS).write.mode("errorifexists").json(f"{out}/{name}")


def run_report_publish(spark: SparkSession, base: str) -> DataFrame:
    """Nightly publication; returns report, section and row count read back from the written folders."""
    jobs, devices, scans = load(spark, base, "jobs", "devices", "scans")
    out = new_run_dir(spark, "reports")
    publish_reports(spark, jobs, devices, scans, P.AS_OF, out)
    written = spark.read.schema("section string, row_key string, doc string").json(
        [f"{out}/{name}" for name in ("summary", "daily", "devices", "jobs")]
    )
    report = F.regexp_extract(F.input_file_name(), r"/([a-z]+)/part-[^/]*$", 1)
    return written.groupBy(report.alias("report"), "section").agg(F.count(F.lit(1)).alias("rows"))
