"""Counts, sums and rollups over jobs, devices, scans and maintenance records.

Aggregations group on normalised keys (``code_key`` for codes, the loose
collation for free text) and let Spark run partial aggregation before the
shuffle, so a hot key costs one partial row per task, not one row per record.
Scan counts use ``count(DISTINCT id)``: redelivered copies share their id, and
the distinct rewrite shuffles on ``(key, id)``, which spreads even a hot device
over many tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assetflow.functions.text import code_key, loose
from assetflow.functions.time import calendar_days, day_of, in_range, on_day, parse_moment, since, ts_lit
from assetflow.operators.base import open_pairs



def status_counts(df: DataFrame) -> DataFrame:
    """status (lower-cased, trailing spaces trimmed; NULL a group of its own), count."""
    return df.groupBy(code_key("status").alias("status")).agg(F.count(F.lit(1)).alias("count"))


def job_status_counts(jobs: DataFrame) -> DataFrame:
    return status_counts(jobs)


def device_status_counts(devices: DataFrame) -> DataFrame:
    return status_counts(devices)


def device_type_counts(devices: DataFrame) -> DataFrame:
    """type (smallest stored spelling of its loose group), count.

    Counted per exact spelling first (a hash aggregate), then the few
    spellings are merged under the loose collation.
    """
    spellings = devices.groupBy("type").agg(F.count(F.lit(1)).alias("n"))
    return spellings.groupBy(loose("type").alias("_k")).agg(
        F.min("type").alias("type"), F.sum("n").cast("bigint").alias("count")
    ).drop("_k")


def totals(jobs: DataFrame, devices: DataFrame) -> DataFrame:
    """One row: total_jobs, total_devices (0 for an empty table).

    Both tables feed one global aggregate, so there is no join at all.
    """
    tagged = jobs.select(F.lit(1).alias("j"), F.lit(0).alias("d")).unionByName(
        devices.select(F.lit(0).alias("j"), F.lit(1).alias("d"))
    )
    return tagged.agg(
        F.coalesce(F.sum("j"), F.lit(0)).cast("bigint").alias("total_jobs"),
        F.coalesce(F.sum("d"), F.lit(0)).cast("bigint").alias("total_devices"),
    )


def jobs_per_day(jobs: DataFrame, as_of, days: int = 7) -> DataFrame:
    """date, count of jobs created at or after ``as_of - days`` (no upper bound), latest first."""
    return (
        jobs.where(since("created_at", as_of, days))
        .groupBy(day_of("created_at").alias("date"))
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.desc("date"))
    )


def scans_per_day(scans: DataFrame, as_of, days: int = 7) -> DataFrame:
    """date, scan_count of distinct scans at or after ``as_of - days``, unknown scans included."""
    return (
        scans.where(since("scan_timestamp", as_of, days))
        .groupBy(day_of("scan_timestamp").alias("date"))
        .agg(F.count_distinct("id").alias("scan_count"))
        .orderBy(F.desc("date"))
    )


def _avg4(c) -> F.Column:
    """Mean of an integer column as decimal arithmetic rounded to 4 places, returned as double."""
    return F.round(F.avg(c.cast("decimal(10,0)")), 4).cast("double")


def job_stats_by_status(jobs: DataFrame, start, end) -> DataFrame:
    """status, count, avg_devices, avg_duration for jobs created in the range."""
    return (
        jobs.where(in_range("created_at", start, end))
        .groupBy(code_key("status").alias("status"))
        .agg(
            F.count(F.lit(1)).alias("count"),
            _avg4(F.col("device_count")).alias("avg_devices"),
            _avg4(calendar_days("startDate", "endDate")).alias("avg_duration"),
        )
    )


def top_customers(jobs: DataFrame, start, end, n: int = 10) -> DataFrame:
    """The ``n`` customers (loose groups of kunde) with the most jobs created in the range.

    Jobs are counted per exact spelling first (a hash aggregate with map-side
    combining); only the distinct spellings meet the collation-aware grouping.
    """
    spellings = (
        jobs.where(in_range("created_at", start, end))
        .groupBy("kunde")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("device_count").alias("d"))
    )
    return (
        spellings.groupBy(loose("kunde").alias("_k"))
        .agg(
            F.min("kunde").alias("kunde"),
            F.sum("n").cast("bigint").alias("job_count"),
            F.sum("d").cast("bigint").alias("total_devices"),
        )
        .drop("_k")
        .orderBy(F.desc("job_count"), F.col("kunde"))
        .limit(n)
    )


def device_scan_rollup(scans: DataFrame, as_of) -> DataFrame:
    """Per device: all-time last_scan_time and scan_count_today (distinct scans on the date of as_of).

    One pass: only today's ids enter the distinct count, the rest collapse into
    one partial row per device and task.
    """
    today = on_day("scan_timestamp", parse_moment(as_of).date())
    return (
        scans.where(F.col("device_id").isNotNull())
        .groupBy("device_id")
        .agg(
            F.max("scan_timestamp").alias("last_scan_time"),
            F.count_distinct(F.when(today, F.col("id"))).alias("scan_count_today"),
        )
    )


def scan_usage(scans: DataFrame, start, end) -> DataFrame:
    """Per device: scan_count (distinct scans) and last_scan within the range."""
    return (
        scans.where(in_range("scan_timestamp", start, end) & F.col("device_id").isNotNull())
        .groupBy("device_id")
        .agg(F.count_distinct("id").alias("scan_count"), F.max("scan_timestamp").alias("last_scan"))
    )


def most_active_devices(
    devices: DataFrame, scans: DataFrame, start, end, n: int = 10, usage: DataFrame | None = None
) -> DataFrame:
    """The ``n`` most scanned existing devices in the range: id, name, type, scan_count."""
    usage = scan_usage(scans, start, end) if usage is None else usage
    return (
        usage.withColumnRenamed("device_id", "id")
        .join(devices.select("id", "name", "type"), "id")
        .select("id", "name", "type", "scan_count")
        .orderBy(F.desc("scan_count"), F.col("id"))
        .limit(n)
    )


def open_counts(job_devices: DataFrame) -> DataFrame:
    """job_id, actual = number of its assigned pairs."""
    return open_pairs(job_devices).groupBy("job_id").agg(F.count(F.lit(1)).alias("actual"))


def recount_job_devices(jobs: DataFrame, job_devices: DataFrame, job_ids: DataFrame) -> DataFrame:
    """id, device_count recomputed from open assignments, for the existing jobs in ``job_ids``."""
    touched = jobs.select("id").join(job_ids.select(F.col("job_id").alias("id")).distinct(), "id", "left_semi")
    counts = open_counts(job_devices).withColumnRenamed("job_id", "id")
    return touched.join(counts, "id", "left").select(
        "id", F.coalesce(F.col("actual"), F.lit(0)).cast("int").alias("device_count")
    )


def assignment_mismatch(jobs: DataFrame, job_devices: DataFrame) -> DataFrame:
    """Jobs whose stored device_count is NULL or differs from their open assignments."""
    counts = open_counts(job_devices).withColumnRenamed("job_id", "id")
    joined = jobs.select("id", F.col("device_count").alias("stored_count")).join(counts, "id", "left")
    actual = F.coalesce(F.col("actual"), F.lit(0)).cast("bigint")
    return joined.select("id", "stored_count", actual.alias("actual")).where(
        F.col("stored_count").isNull() | (F.col("stored_count") != F.col("actual"))
    )


def double_booked_devices(job_devices: DataFrame) -> DataFrame:
    """Devices open on two or more jobs: device_id, open_pairs, job_ids (ascending)."""
    return (
        open_pairs(job_devices)
        .groupBy("device_id")
        .agg(F.count(F.lit(1)).alias("open_pairs"), F.sort_array(F.collect_list("job_id")).alias("job_ids"))
        .where(F.col("open_pairs") >= 2)
    )


def job_scan_activity(jobs: DataFrame, scans: DataFrame, start, end) -> DataFrame:
    """Per job with scans in range: scan_count, last_scan and distinct_devices."""
    per_job = (
        scans.where(in_range("scan_timestamp", start, end) & F.col("job_id").isNotNull())
        .groupBy("job_id")
        .agg(
            F.count_distinct("id").alias("scan_count"),
            F.max("scan_timestamp").alias("last_scan"),
            F.count_distinct("device_id").alias("distinct_devices"),
        )
    )
    return per_job.withColumnRenamed("job_id", "id").join(jobs.select("id", "jobID", "kunde"), "id").select(
        "id", "jobID", "kunde", "scan_count", "last_scan", "distinct_devices"
    )


def approx_daily_distinct_devices(scans: DataFrame, rsd: float = 0.01) -> DataFrame:
    """date, distinct_devices: a HyperLogLog++ estimate of distinct devices scanned that date."""
    return (
        scans.where(F.col("device_id").isNotNull() & F.col("scan_timestamp").isNotNull())
        .groupBy(day_of("scan_timestamp").alias("date"))
        .agg(F.approx_count_distinct("device_id", rsd).cast("double").alias("distinct_devices"))
    )


def approx_rental_duration_quantiles(
    job_devices: DataFrame, probabilities=(0.5, 0.9, 0.99), accuracy: int = 10000
) -> DataFrame:
    """p, duration_hours: approximate quantiles of hours from assignment to return.

    ``percentile_approx`` keeps a mergeable sketch per task, so the global
    aggregate never gathers the durations themselves.
    """
    hours = F.expr("timestampdiff(SECOND, assigned_at, returned_at)") / F.lit(3600.0)
    durations = job_devices.where(
        (F.col("status") == "returned") & F.col("assigned_at").isNotNull() & F.col("returned_at").isNotNull()
    ).select(hours.alias("h"))
    probs = [float(p) for p in probabilities]
    qs = durations.agg(F.percentile_approx("h", probs, accuracy).alias("q"))
    empty = F.array(*[F.lit(None).cast("double") for _ in probs])
    zipped = F.arrays_zip(
        F.array(*[F.lit(p) for p in probs]).alias("p"), F.coalesce(F.col("q"), empty).alias("duration_hours")
    )
    return qs.select(F.explode(zipped).alias("z")).select(
        F.col("z.p").alias("p"), F.col("z.duration_hours").cast("double").alias("duration_hours")
    )


def maintenance_cost_per_device(maintenance_log: DataFrame) -> DataFrame:
    """device_id, records, total_cost (0.00 when all costs are NULL), last_performed_at."""
    return maintenance_log.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.coalesce(F.sum("cost"), F.lit(0).cast("decimal(20,2)")).cast("decimal(20,2)").alias("total_cost"),
        F.max("performed_at").alias("last_performed_at"),
    )


def maintenance_due(maintenance_log: DataFrame, devices: DataFrame, as_of) -> DataFrame:
    """Devices whose latest scheduled next_maintenance date is on or before ``as_of``."""
    latest = (
        maintenance_log.where(F.col("next_maintenance").isNotNull())
        .groupBy("device_id")
        .agg(
            F.max_by(
                F.struct("next_maintenance", "maintenance_type"), F.struct("performed_at", "id")
            ).alias("r")
        )
    )
    due_by = F.lit(parse_moment(as_of).date().isoformat()).cast("date")
    return (
        latest.where(F.col("r.next_maintenance") <= due_by)
        .join(devices.select(F.col("id").alias("device_id"), "name"), "device_id")
        .select(
            "device_id",
            "name",
            F.col("r.next_maintenance").alias("next_maintenance"),
            F.col("r.maintenance_type").alias("last_type"),
        )
    )


def last_seen(scans: DataFrame) -> DataFrame:
    """device_id, last_seen = latest scan time over all scans (copies do not change a maximum)."""
    return scans.where(F.col("device_id").isNotNull()).groupBy("device_id").agg(
        F.max("scan_timestamp").alias("last_seen")
    )


def stale_devices(devices: DataFrame, scans: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Devices never scanned or not scanned since ``as_of - days``."""
    cutoff = ts_lit(parse_moment(as_of) - dt.timedelta(days=days))
    seen = last_seen(scans).withColumnRenamed("device_id", "id")
    return (
        devices.select("id", "name", "status")
        .join(seen, "id", "left")
        .where(F.col("last_seen").isNull() | (F.col("last_seen") < cutoff))
    )


def unknown_barcodes(scans: DataFrame) -> DataFrame:
    """Barcodes scanned without a known device: spelling, scan_count, first_seen, last_seen."""
    return (
        scans.where(F.col("device_id").isNull())
        .groupBy(code_key("barcode").alias("_k"))
        .agg(
            F.min("barcode").alias("barcode"),
            F.count_distinct("id").alias("scan_count"),
            F.min("scan_timestamp").alias("first_seen"),
            F.max("scan_timestamp").alias("last_seen"),
        )
        .drop("_k")
    )


def maintenance_backlog(maintenance_log: DataFrame, as_of, days: int = 14) -> DataFrame:
    """Per maintenance type: scheduled or in-progress records whose date lies more than ``days`` before ``as_of``.

    maintenance_type, open_records, devices (distinct), oldest (earliest performed_at).
    """
    cutoff = ts_lit(parse_moment(as_of) - dt.timedelta(days=days))
    overdue = maintenance_log.where(
        code_key("status").isin("scheduled", "in_progress") & (F.col("performed_at") < cutoff)
    )
    return overdue.groupBy("maintenance_type").agg(
        F.count(F.lit(1)).alias("open_records"),
        F.count_distinct("device_id").alias("devices"),
        F.min("performed_at").alias("oldest"),
    )
