"""Joined views: device usage, active jobs with their devices, device status.

Each view aggregates the large side first and joins afterwards, so the join
sees one row per device or job instead of one per scan or assignment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assetflow.functions.text import code_in
from assetflow.operators.base import open_pairs
from assetflow.operators.metrics import device_scan_rollup, scan_usage


def device_usage(devices: DataFrame, scans: DataFrame, start, end, usage: DataFrame | None = None) -> DataFrame:
    """Every device with scan_count and last_scan inside the range (0 and NULL when idle).

    Scans are filtered in the Parquet scan, aggregated per device, and only then
    joined to devices, so idle devices survive and the join is device-sized.
    """
    usage = scan_usage(scans, start, end) if usage is None else usage
    return (
        devices.select("id", "name", "type", "status", "location")
        .join(usage.withColumnRenamed("device_id", "id"), "id", "left")
        .select(
            "id", "name", "type", "status", "location",
            F.coalesce(F.col("scan_count"), F.lit(0)).cast("bigint").alias("scan_count"),
            "last_scan",
        )
        .orderBy(F.desc("scan_count"), F.col("name"), F.col("id"))
    )


def active_jobs(jobs: DataFrame, job_devices: DataFrame, devices: DataFrame) -> DataFrame:
    """Pending and active jobs with assigned_devices and device_names (', '-joined, by name then id)."""
    named = open_pairs(job_devices).select("job_id", "device_id").join(
        devices.select(F.col("id").alias("device_id"), "name"), "device_id", "left"
    )
    per_job = named.groupBy("job_id").agg(
        F.count(F.lit(1)).alias("assigned_devices"),
        F.array_sort(F.collect_list(F.struct("name", "device_id"))).alias("_names"),
    )
    found = F.filter("_names", lambda x: x["name"].isNotNull())
    names = F.array_join(F.transform(found, lambda x: x["name"]), ", ")
    return (
        jobs.where(code_in("status", ("pending", "active")))
        .join(per_job.withColumnRenamed("job_id", "id"), "id", "left")
        .select(
            *jobs.columns,
            F.coalesce(F.col("assigned_devices"), F.lit(0)).cast("bigint").alias("assigned_devices"),
            F.when(F.size(found) > 0, names).alias("device_names"),
        )
    )


def device_status(devices: DataFrame, job_devices: DataFrame, jobs: DataFrame, scans: DataFrame, as_of) -> DataFrame:
    """Each device once per open pair (once when it has none), with its current job, customer and scan activity."""
    pairs = open_pairs(job_devices).select(F.col("device_id").alias("id"), "job_id")
    job_names = jobs.select(F.col("id").alias("job_id"), "jobID", "kunde")
    current = pairs.join(job_names, "job_id", "left")
    rollup = device_scan_rollup(scans, as_of).withColumnRenamed("device_id", "id")
    return (
        devices.join(current, "id", "left")
        .join(rollup, "id", "left")
        .select(
            *devices.columns,
            F.coalesce(F.col("jobID"), F.lit("")).alias("current_job"),
            F.coalesce(F.col("kunde"), F.lit("")).alias("current_customer"),
            "last_scan_time",
            "scan_count_today",
        )
    )
