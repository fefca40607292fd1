"""Utilization and customer activity figures.

``device_utilization`` splits each assignment interval into calendar days
(a bounded explode: at most the days of the report range per assignment) and
sums the overlapping hours per device and day.  ``customer_activity`` rolls
jobs, open assignments and scans up to customers, aggregating the scan log
per job before any join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assetflow.functions.text import loose
from assetflow.functions.time import in_range, parse_day, parse_moment, ts_lit
from assetflow.operators.base import open_pairs


def device_utilization(job_devices: DataFrame, start, end, as_of) -> DataFrame:
    """device_id, date, hours_out, share: assignment hours per device and day of the range.

    An assignment runs from assigned_at to returned_at, or to ``as_of`` while
    it has no return time.  Hours of overlapping assignments of one device
    add up, so a double-booked device can exceed 24 hours a day.
    """
    first, last = parse_day(start), parse_day(end)
    range_start = ts_lit(first)
    range_end = ts_lit(dt.datetime.combine(last + dt.timedelta(days=1), dt.time()))
    stop = F.coalesce(F.col("returned_at"), ts_lit(parse_moment(as_of)))
    spans = job_devices.where(F.col("assigned_at").isNotNull()).select(
        "device_id",
        F.greatest(F.col("assigned_at"), range_start).alias("_from"),
        F.least(stop, range_end).alias("_to"),
    ).where(F.col("_from") < F.col("_to"))
    days = spans.withColumn("date", F.explode(F.sequence(F.to_date("_from"), F.to_date("_to"))))
    day_start = F.col("date").cast("timestamp_ntz")
    day_end = F.date_add(F.col("date"), 1).cast("timestamp_ntz")
    seconds = F.expr("timestampdiff(SECOND, greatest(_from, date_start), least(_to, date_end))")
    per_day = (
        days.withColumn("date_start", day_start)
        .withColumn("date_end", day_end)
        .select("device_id", "date", seconds.alias("_s"))
        .where(F.col("_s") > 0)
        .groupBy("device_id", "date")
        .agg((F.sum("_s") / F.lit(3600.0)).alias("hours_out"))
    )
    return per_day.select(
        "device_id",
        "date",
        F.round("hours_out", 4).alias("hours_out"),
        F.round(F.col("hours_out") / 24, 4).alias("share"),
    )


def customer_activity(jobs: DataFrame, job_devices: DataFrame, scans: DataFrame, start, end) -> DataFrame:
    """Per customer (loose groups of kunde): jobs created in the range, open assignments, scans in the range."""
    scans_per_job = (
        scans.where(in_range("scan_timestamp", start, end) & F.col("job_id").isNotNull())
        .groupBy(F.col("job_id").alias("id"))
        .agg(F.count_distinct("id").alias("_scans"))
    )
    open_per_job = open_pairs(job_devices).groupBy(F.col("job_id").alias("id")).agg(F.count(F.lit(1)).alias("_open"))
    created = in_range("created_at", start, end)
    per_job = jobs.select("id", "kunde", created.alias("_created")).join(scans_per_job, "id", "left").join(
        open_per_job, "id", "left"
    )
    spellings = per_job.groupBy("kunde").agg(
        F.count(F.when(F.col("_created"), F.lit(1))).alias("c"),
        F.sum("_open").alias("o"),
        F.sum("_scans").alias("s"),
    )
    return (
        spellings.groupBy(loose("kunde").alias("_k"))
        .agg(
            F.min("kunde").alias("kunde"),
            F.sum("c").cast("bigint").alias("jobs_created"),
            F.coalesce(F.sum("o"), F.lit(0)).cast("bigint").alias("open_assignments"),
            F.coalesce(F.sum("s"), F.lit(0)).cast("bigint").alias("scans"),
        )
        .drop("_k")
        .where((F.col("jobs_created") > 0) | (F.col("open_assignments") > 0) | (F.col("scans") > 0))
    )
