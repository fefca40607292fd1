"""Time ranges and day buckets over zone-less timestamps.

Report ranges compare a timestamp with two dates taken as midnight, both ends
inclusive, so rows after 00:00:00 of the end date fall outside.  Trailing
windows (\"the last 7 days\") have a lower bound only.  Bounds are computed in
Python and passed as ``timestamp_ntz`` literals, which Catalyst folds and
pushes into the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_moment(value: str | dt.datetime | dt.date) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    text = value.strip().replace("T", " ")
    if len(text) == 10:
        text += " 00:00:00"
    return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")


def parse_day(value: str | dt.date | dt.datetime) -> dt.date:
    return parse_moment(value).date()


def ts_lit(value: str | dt.datetime | dt.date) -> Column:
    """A ``timestamp_ntz`` literal."""
    return F.lit(parse_moment(value).strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def date_lit(value: str | dt.date | dt.datetime) -> Column:
    return F.lit(parse_day(value).isoformat()).cast("date")


def in_range(c: str | Column, start, end) -> Column:
    """``start <= c <= end`` with date bounds read as midnight."""
    col = F.col(c) if isinstance(c, str) else c
    return col.between(ts_lit(start), ts_lit(end))


def on_day(c: str | Column, day) -> Column:
    """``c`` falls on the calendar date ``day``; written as a half-open range so it prunes."""
    col = F.col(c) if isinstance(c, str) else c
    first = parse_moment(parse_day(day))
    return (col >= ts_lit(first)) & (col < ts_lit(first + dt.timedelta(days=1)))


def since(c: str | Column, as_of, days: int) -> Column:
    """``c >= as_of - days`` with no upper bound, as the trailing-week figures use."""
    col = F.col(c) if isinstance(c, str) else c
    return col >= ts_lit(parse_moment(as_of) - dt.timedelta(days=days))


def day_of(c: str | Column) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.to_date(col)


def calendar_days(start: str | Column, end: str | Column) -> Column:
    """Calendar-date difference from ``start`` to ``end`` (16:00 to 02:00 next day is 1)."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.datediff(F.to_date(e), F.to_date(s))


def session_zone(spark) -> str:
    return spark.conf.get("spark.sql.session.timeZone")


def as_utc_instant(c: Column, zone: str) -> Column:
    """A zone-less timestamp as the UTC instant with the same wall-clock time.

    Watermarks and event-time windows need instants; reading the wall clock as
    UTC keeps day windows aligned to calendar days whatever the session zone.
    """
    return F.from_utc_timestamp(c.cast("timestamp"), zone)


def as_wall_clock(c: Column, zone: str) -> Column:
    """Inverse of ``as_utc_instant``."""
    return F.to_utc_timestamp(c, zone).cast("timestamp_ntz")
