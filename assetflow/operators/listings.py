"""Listings: filtered, ordered and paged views of jobs, devices and scans.

Every ordering ends in a unique tie-breaker (``id``), so pages are stable.  A
limited ordering plans as ``TakeOrderedAndProject``: each task keeps only its
top rows and no full sort or shuffle of the table happens.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assetflow.functions.sizing import sized_broadcast
from assetflow.functions.text import code_is, loose, loose_contains, loose_equals
from assetflow.functions.time import calendar_days, in_range, on_day, parse_day, ts_lit
from assetflow.operators.base import distinct_scans, left_join_nullable_key, newest_scans

def newest_first() -> tuple[Column, Column]:
    return (F.desc("created_at"), F.desc("id"))


def scans_newest_first() -> tuple[Column, Column]:
    return (F.desc("scan_timestamp"), F.desc("id"))


def paginate(df: DataFrame, order: Sequence[Column], limit: int | None = None, offset: int = 0) -> DataFrame:
    """One page of ``df`` in ``order``.

    A limit of 0 or None means no limit, and the offset is then ignored.
    Negative values are errors.
    """
    if (limit is not None and limit < 0) or (offset is not None and offset < 0):
        raise ValueError("limit and offset must not be negative")
    ordered = df.orderBy(*order)
    if not limit:
        return ordered
    if offset:
        ordered = ordered.offset(offset)
    return ordered.limit(limit)


def list_jobs(jobs: DataFrame, status: str | None = None, limit: int | None = None, offset: int = 0) -> DataFrame:
    """Jobs with the given status (case and trailing spaces ignored), newest first, paged."""
    if status is not None:
        jobs = jobs.where(code_is("status", status))
    return paginate(jobs, newest_first(), limit, offset)


def get_jobs(jobs: DataFrame, ids: DataFrame) -> DataFrame:
    """Jobs whose numeric ``id`` is in ``ids`` (column ``id``); repeats and misses add nothing."""
    return jobs.join(sized_broadcast(ids.select("id").distinct()), "id", "left_semi")


def list_devices(
    devices: DataFrame,
    type: str | None = None,
    status: str | None = None,
    limit: int | None = None,
    offset: int = 0,
) -> DataFrame:
    """Devices filtered by type (loose) and status (code), ordered by name then id, paged."""
    if type is not None:
        devices = devices.where(loose_equals("type", type))
    if status is not None:
        devices = devices.where(code_is("status", status))
    return paginate(devices, (loose("name"), F.col("id")), limit, offset)


def get_devices(devices: DataFrame, ids: DataFrame) -> DataFrame:
    return devices.join(sized_broadcast(ids.select("id").distinct()), "id", "left_semi")


def search_devices(devices: DataFrame, q: str | None, limit: int = 20) -> DataFrame:
    """Devices whose name, barcode, type or location contains the trimmed term ``q``."""
    term = (q or "").strip()
    if not term:
        return devices.where(F.lit(False))
    hit = None
    for c in ("name", "barcode", "type", "location"):
        cond = F.coalesce(loose_contains(c, term), F.lit(False))
        hit = cond if hit is None else hit | cond
    return paginate(devices.where(hit), (loose("name"), F.col("id")), limit)


def jobs_on_day(jobs: DataFrame, day) -> DataFrame:
    """Jobs created on calendar date ``day``, newest first."""
    return jobs.where(on_day("created_at", day)).orderBy(*newest_first())


def jobs_in_range(jobs: DataFrame, start, end) -> DataFrame:
    """Jobs created in the report range with their booked duration in calendar days."""
    return (
        jobs.where(in_range("created_at", start, end))
        .select(
            "id", "jobID", "kunde", "title", "status", "startDate", "endDate", "device_count", "created_at",
            calendar_days("startDate", "endDate").cast("int").alias("duration_days"),
        )
        .orderBy(*newest_first())
    )


def filter_jobs(
    jobs: DataFrame,
    search: str | None = None,
    status: str | None = None,
    date_from=None,
    date_to=None,
) -> DataFrame:
    """Jobs matching a search text (jobID, kunde, title or description), a status and creation dates."""
    if search is not None and search.strip():
        term = search.strip()
        hit = None
        for c in ("jobID", "kunde", "title", "description"):
            cond = F.coalesce(loose_contains(c, term), F.lit(False))
            hit = cond if hit is None else hit | cond
        jobs = jobs.where(hit)
    if status:
        jobs = jobs.where(code_is("status", status))
    if date_from is not None:
        jobs = jobs.where(F.col("created_at") >= ts_lit(parse_day(date_from)))
    if date_to is not None:
        import datetime as dt

        jobs = jobs.where(F.col("created_at") < ts_lit(parse_day(date_to) + dt.timedelta(days=1)))
    return jobs


def recent_jobs(jobs: DataFrame, n: int = 10) -> DataFrame:
    return jobs.select("id", "jobID", "kunde", "title", "status", "created_at").orderBy(*newest_first()).limit(n)


def active_job_shortlist(jobs: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` newest active jobs and the length of that short list (at most ``n``)."""
    top = (
        jobs.where(code_is("status", "active"))
        .select("id", "jobID", "kunde", "title", "created_at")
        .orderBy(*newest_first())
        .limit(n)
    )
    # The window spans the limited rows only, at most n of them.
    return top.withColumn("list_size", F.count(F.lit(1)).over(Window.partitionBy()).cast("int"))


def classify_roles(accounts: DataFrame, users: DataFrame | None = None) -> DataFrame:
    """One application role per database user, from the row with the smallest Host."""
    if users is not None:
        accounts = accounts.join(users.select("User").distinct(), "User", "left_semi")
    first = accounts.groupBy("User").agg(
        F.min_by(
            F.struct("Host", "Super_priv", "Select_priv", "Insert_priv", "Update_priv", "Delete_priv"),
            F.col("Host"),
        ).alias("r")
    )
    y = F.lit("Y")
    r = F.col("r")
    role = (
        F.when(r["Super_priv"] == y, "admin")
        .when(
            (r["Select_priv"] == y) & (r["Insert_priv"] == y) & (r["Update_priv"] == y) & (r["Delete_priv"] == y),
            "manager",
        )
        .when(r["Select_priv"] == y, "viewer")
        .otherwise("limited")
    )
    return first.select(F.col("User").alias("username"), r["Host"].alias("host"), role.alias("role"))


def german_date(c: str) -> Column:
    """day.month.year without leading zeros, or 'N/A'."""
    return F.coalesce(F.date_format(F.col(c), "d.M.yyyy"), F.lit("N/A"))


def format_job_rows(jobs: DataFrame) -> DataFrame:
    """Export-ready labels: ``Job #<jobID> - <kunde>`` and German-style start and end dates.

    When the table also carries ``company``, ``first_name`` and ``last_name``
    (jobs joined to a customer table), ``customer_label`` is the company or
    else the person's name.
    """
    cols = [
        "id",
        F.concat(F.lit("Job #"), F.col("jobID"), F.lit(" - "), F.col("kunde")).alias("label"),
        german_date("startDate").alias("start_label"),
        german_date("endDate").alias("end_label"),
    ]
    if {"company", "first_name", "last_name"} <= set(jobs.columns):
        person = F.nullif(F.concat_ws(" ", "first_name", "last_name"), F.lit(""))
        cols.append(F.coalesce(F.nullif(F.col("company"), F.lit("")), person).alias("customer_label"))
    return jobs.select(*cols)


def scans_on_day(scans: DataFrame, devices: DataFrame, day) -> DataFrame:
    """One day's scans with the device's name and type; unknown scans are kept."""
    todays = distinct_scans(scans.where(on_day("scan_timestamp", day)))
    names = devices.select(
        F.col("id").alias("device_id"), F.col("name").alias("device_name"), F.col("type").alias("device_type")
    )
    named = left_join_nullable_key(todays, sized_broadcast(names), "device_id", ["device_name", "device_type"])
    return named.select(*scans.columns, "device_name", "device_type").orderBy(*scans_newest_first())


def recent_scans(scans: DataFrame, devices: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` latest scans of known devices with the device's name and stored barcode."""
    names = sized_broadcast(devices.select(F.col("id").alias("device_id"), "name", "barcode"))
    narrow = scans.select("id", "device_id", "scan_timestamp").where(F.col("device_id").isNotNull())
    known = newest_scans(narrow, n, lambda part: part.join(names, "device_id"))
    return distinct_scans(known).orderBy(*scans_newest_first()).limit(n).select(
        F.col("id").alias("scan_id"), "name", "barcode", "scan_timestamp"
    )


def paginate_scans(scans: DataFrame, limit: int | None = 50, offset: int = 1000) -> DataFrame:
    """One page of the scan log, newest first, each scan once."""
    if (limit is not None and limit < 0) or (offset is not None and offset < 0):
        raise ValueError("limit and offset must not be negative")
    if not limit:
        return distinct_scans(scans).orderBy(*scans_newest_first())
    newest = newest_scans(scans, (offset or 0) + limit)
    return paginate(distinct_scans(newest), scans_newest_first(), limit, offset)
