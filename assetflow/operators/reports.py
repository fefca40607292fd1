"""Composite reports built from the listing and metric operators.

A report is a dict of named sections, each a DataFrame.  ``long_form`` turns
one into a single flat table (section, row_key, doc) where ``doc`` is the row
as a JSON object, which is how reports are published and compared.  Bounded
sections stay small; no unbounded section is ever collected into one row.
Sections of one report are unioned into one plan, so a shared input (such as
the per-device usage aggregate of the device report) is computed once and its
exchange reused.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assetflow.functions.time import parse_moment, since
from assetflow.operators import listings as L
from assetflow.operators import metrics as M
from assetflow.operators import pricing as R
from assetflow.operators import views as V

JSON_OPTIONS = {"ignoreNullFields": "false", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss"}


def meta(spark_df: DataFrame, **values) -> DataFrame:
    """A one-row section of scalars, built from an existing frame's session."""
    spark = spark_df.sparkSession
    cols = [F.lit(v if not isinstance(v, (dt.date, dt.datetime)) else str(v)).alias(k) for k, v in values.items()]
    return spark.range(1).select(*cols)


def long_form(sections: dict[str, DataFrame], keys: dict[str, str] | None = None) -> DataFrame:
    """section, row_key, doc (the row as JSON) for every row of every section."""
    keys = keys or {}
    parts = []
    for name, df in sections.items():
        key = keys.get(name)
        row_key = F.col(key).cast("string") if key else F.lit(None).cast("string")
        parts.append(
            df.select(
                F.lit(name).alias("section"),
                row_key.alias("row_key"),
                F.to_json(F.struct(*[F.col(c) for c in df.columns]), JSON_OPTIONS).alias("doc"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def job_stats(jobs: DataFrame, as_of, days: int = 7) -> DataFrame:
    """section, label, value: total_jobs, status_breakdown and recent_activity (per created date)."""
    total = jobs.agg(F.count(F.lit(1)).alias("value")).select(
        F.lit("total_jobs").alias("section"), F.lit(None).cast("string").alias("label"), "value"
    )
    statuses = M.job_status_counts(jobs).select(
        F.lit("status_breakdown").alias("section"), F.col("status").alias("label"), F.col("count").alias("value")
    )
    recent = jobs.where(since("created_at", as_of, days)).groupBy(F.to_date("created_at").alias("d")).agg(
        F.count(F.lit(1)).alias("value")
    ).select(F.lit("recent_activity").alias("section"), F.date_format("d", "yyyy-MM-dd").alias("label"), "value")
    return total.unionByName(statuses).unionByName(recent)


def device_stats(devices: DataFrame, scans: DataFrame, n: int = 10) -> dict[str, DataFrame]:
    return {
        "total_devices": devices.agg(F.count(F.lit(1)).alias("total_devices")),
        "status_breakdown": M.device_status_counts(devices),
        "type_breakdown": M.device_type_counts(devices),
        "recent_scans": L.recent_scans(scans, devices, n),
    }


def summary_report(
    jobs: DataFrame, devices: DataFrame, scans: DataFrame, as_of, days: int = 7, n: int = 10
) -> dict[str, DataFrame]:
    return {
        "meta": meta(jobs, generated_at=parse_moment(as_of).isoformat()),
        "job_stats": M.job_status_counts(jobs),
        "device_stats": M.device_status_counts(devices),
        "recent_jobs": L.recent_jobs(jobs, n),
        "scan_activity": M.scans_per_day(scans, as_of, days),
    }


def daily_report(jobs: DataFrame, devices: DataFrame, scans: DataFrame, as_of, day=None) -> dict[str, DataFrame]:
    """That day's jobs and scans (with device names) and their counts; the day defaults to as_of's date."""
    day = parse_moment(day if day is not None else parse_moment(as_of).date()).date()
    todays_jobs = L.jobs_on_day(jobs, day)
    todays_scans = L.scans_on_day(scans, devices, day)
    counts = todays_jobs.agg(F.count(F.lit(1)).alias("job_count")).select(
        F.lit(day.isoformat()).alias("date"), "job_count",
        todays_scans.select(F.count(F.lit(1))).scalar().alias("scan_count"),
    )
    return {"meta": counts, "jobs": todays_jobs, "scans": todays_scans}


def default_range(as_of, start=None, end=None, days: int = 30):
    """The report range: ``end`` defaults to as_of's date, ``start`` to ``days`` before as_of."""
    moment = parse_moment(as_of)
    end = parse_moment(end).date() if end is not None else moment.date()
    start = parse_moment(start).date() if start is not None else (moment - dt.timedelta(days=days)).date()
    return start, end


def device_report(devices: DataFrame, scans: DataFrame, as_of, start=None, end=None, n: int = 10) -> dict[str, DataFrame]:
    start, end = default_range(as_of, start, end)
    usage = M.scan_usage(scans, start, end)
    return {
        "meta": meta(devices, start_date=start.isoformat(), end_date=end.isoformat()),
        "device_usage": V.device_usage(devices, scans, start, end, usage=usage),
        "most_active_devices": M.most_active_devices(devices, scans, start, end, n, usage=usage),
        "status_breakdown": M.device_status_counts(devices),
    }


def job_report(jobs: DataFrame, as_of, start=None, end=None, n: int = 10) -> dict[str, DataFrame]:
    start, end = default_range(as_of, start, end)
    in_range = L.jobs_in_range(jobs, start, end)
    return {
        "meta": in_range.agg(F.count(F.lit(1)).alias("total_jobs")).select(
            F.lit(start.isoformat()).alias("start_date"), F.lit(end.isoformat()).alias("end_date"), "total_jobs"
        ),
        "jobs": in_range,
        "job_statistics": M.job_stats_by_status(jobs, start, end),
        "customer_statistics": M.top_customers(jobs, start, end, n),
    }


def revenue_report(
    jobs: DataFrame, lines: DataFrame, filters: dict | None = None, job_ids: DataFrame | None = None
) -> dict[str, DataFrame]:
    """Filtered jobs with their daily revenue, their priced lines, and overall totals.

    With ``job_ids`` naming one job this is the per-job device report.
    """
    chosen = L.filter_jobs(jobs, **(filters or {}))
    if job_ids is not None:
        chosen = chosen.join(job_ids.select("id").distinct(), "id", "left_semi")
    revenue = R.job_revenue(chosen, lines)
    chosen_ids = chosen.select(F.col("id").alias("job_id"))
    chosen_lines = lines.join(chosen_ids, "job_id", "left_semi")
    totals = revenue.agg(
        F.count(F.lit(1)).alias("jobs"),
        F.coalesce(F.sum("line_count"), F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce(F.sum("daily_revenue"), F.lit(0)).cast("decimal(20,2)").alias("daily_revenue"),
    )
    jobs_with_revenue = chosen.join(revenue.withColumnRenamed("job_id", "id"), "id")
    return {"jobs": jobs_with_revenue, "lines": chosen_lines, "totals": totals}


REPORT_KEYS = {
    "jobs": "id",
    "scans": "id",
    "device_usage": "id",
    "most_active_devices": "id",
    "recent_jobs": "id",
    "recent_scans": "scan_id",
    "status_breakdown": "status",
    "job_stats": "status",
    "device_stats": "status",
    "type_breakdown": "type",
    "scan_activity": "date",
    "job_statistics": "status",
    "customer_statistics": "kunde",
    "lines": "pair_id",
}
