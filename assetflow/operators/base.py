"""Small building blocks shared by several operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assetflow.functions.time import ts_lit

OPEN = "assigned"


def distinct_scans(scans: DataFrame) -> DataFrame:
    """One row per scan id.

    Redelivered copies share every value, so dropping whole-row duplicates
    keeps one row per id; unlike ``dropDuplicates(["id"])`` this plans as a
    hash aggregate with map-side combining.  Apply filters and projections
    first, so the shuffle carries only the rows and columns the caller needs.
    """
    return scans.distinct()


def scan_day() -> Column:
    """Calendar day of a scan; scans without a time share one day of their own, before all others."""
    return F.coalesce(F.to_date("scan_timestamp"), F.lit("0001-01-01").cast("date"))


def newest_scans(
    scans: DataFrame, need: int, relevant: Callable[[DataFrame], DataFrame] = lambda part: part
) -> DataFrame:
    """Whole days of the scan log, from the newest on, that hold at least ``need`` distinct relevant scans.

    ``relevant`` filters or joins a part of the log, and the result is what it
    returns.  Row counts per day choose the first day to read; copies and
    irrelevant scans may ask for more days, up to the whole log.  Only the rows
    of those days are then joined, de-duplicated and sorted.
    """
    per_day = scans.where(F.col("scan_timestamp").isNotNull()).groupBy(F.to_date("scan_timestamp").alias("day"))
    counts = per_day.count().orderBy(F.desc("day")).collect()  # one small row per calendar day
    want = need
    while True:
        total = 0
        for day, rows in counts:
            total += rows
            if total >= want:
                break
        else:
            return relevant(scans)
        part = relevant(scans.where(F.col("scan_timestamp") >= ts_lit(day)))
        if part.select("id").distinct().limit(need).count() >= need:
            return part
        want = 4 * total


def open_pairs(job_devices: DataFrame) -> DataFrame:
    """Job-device pairs that are currently assigned."""
    return job_devices.where(F.col("status") == F.lit(OPEN))


def ids_of(df: DataFrame, column: str, alias: str = "id") -> DataFrame:
    """Distinct non-null values of ``column`` as a one-column id table."""
    return df.select(F.col(column).alias(alias)).where(F.col(alias).isNotNull()).distinct()


def left_join_nullable_key(
    left: DataFrame, right: DataFrame, key: str, select_right: Sequence[str]
) -> DataFrame:
    """Left join on a key that is NULL for many rows of ``left``.

    NULL keys never match, yet a shuffle join would still hash them all into one
    partition.  Rows with a NULL key bypass the join and are unioned back with
    NULL right-hand columns.
    """
    right_cols = [F.col(c) for c in select_right]
    with_key = left.where(F.col(key).isNotNull()).join(right.select(key, *right_cols), key, "left")
    right_types = dict(right.dtypes)
    without_key = left.where(F.col(key).isNull())
    for c in select_right:
        without_key = without_key.withColumn(c, F.lit(None).cast(right_types[c]))
    return with_key.unionByName(without_key)


def presence(rows: DataFrame) -> list[str]:
    """The columns that tell when rows were present, where a table has them."""
    return [c for c in ("since", "until") if c in rows.columns]


def left_join_present(left: DataFrame, right: DataFrame, key: str, select_right: Sequence[str]) -> DataFrame:
    """Left join on a nullable key to rows of ``right`` that were present at the time ``ts`` of the left row.

    ``right`` may tell with ``since`` and ``until`` (NULL where open) when its rows were present; without them all are.
    """
    if "since" not in right.columns:
        return left_join_nullable_key(left, right, key, select_right)
    rows = right.select(F.col(key).alias("_right_key"), "since", "until", *select_right)
    ts, since, until = F.col("ts"), F.col("since"), F.col("until")
    there = (since.isNull() | (since <= ts)) & (until.isNull() | (ts < until))
    joined = left.where(F.col(key).isNotNull()).join(rows, (F.col(key) == F.col("_right_key")) & there, "left")
    return joined.select(*left.columns, *select_right).unionByName(left.where(F.col(key).isNull()), allowMissingColumns=True)
