"""Export jobs: day-partitioned scan tables, JSON lines and CSV, each confirmed by reading back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assetflow.config import new_run_dir
from assetflow.operators.views import device_usage
from assetflow.plans import params as P
from assetflow.plans.common import load
from assetflow.schemas import schema_of
from assetflow.sources import sinks
from pyspark.sql.types import StructType

WRITE_TABLE_SQL = "SELECT CAST(scan_timestamp AS DATE) AS day, count(*) AS row_count FROM scans GROUP BY 1"


def run_write_table(spark: SparkSession, base: str) -> DataFrame:
    """Write scans with one folder per day under a new version, then count rows per day from the files."""
    (scans,) = load(spark, base, "scans")
    out = new_run_dir(spark, "scans_by_day")
    sinks.write_by_day(scans, out, "scan_timestamp")
    back = spark.read.schema(StructType(schema_of("scans").fields).add("day", "date")).parquet(out)
    return back.groupBy("day").agg(F.count(F.lit(1)).alias("row_count"))


def run_export_json(spark: SparkSession, base: str) -> DataFrame:
    (jobs,) = load(spark, base, "jobs")
    out = new_run_dir(spark, "jobs_json")
    sinks.export_json(jobs, out)
    return sinks.read_json_lines(spark, out)


EXPORT_CSV_SQL = """
SELECT d.id, d.name, d.type, d.status, d.location, coalesce(u.scan_count, 0) AS scan_count, u.last_scan
FROM devices d LEFT JOIN
 (SELECT device_id, count(DISTINCT id) AS scan_count, max(scan_timestamp) AS last_scan
  FROM scans WHERE scan_timestamp BETWEEN TIMESTAMP '2024-05-31 00:00:00' AND TIMESTAMP '2024-06-30 00:00:00'
  GROUP BY 1) u ON d.id = u.device_id
"""


def run_export_csv(spark: SparkSession, base: str) -> DataFrame:
    """Write the device usage report as CSV with a header and read it back with its types."""
    devices, scans = load(spark, base, "devices", "scans")
    report = device_usage(devices, scans, P.REPORT_START, P.REPORT_END)
    out = new_run_dir(spark, "device_usage_csv")
    sinks.export_csv(report, out)
    return sinks.read_csv(spark, out, report.schema)
