"""Where devices were seen."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assetflow.functions.text import loose


def _numbered(rows: DataFrame, keys: list[str], order: list[str], out: str) -> DataFrame:
    """Number runs of rows at one location, compared loosely, from 1 within ``keys``."""
    window = Window.partitionBy(*keys).orderBy(*order)
    moved: Column = F.coalesce(loose("location") != loose(F.lag("location").over(window)), F.lit(True))
    upto = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.withColumn("_moved", moved.cast("long")).withColumn(out, F.sum("_moved").over(upto)).drop("_moved")


def location_history(scans: DataFrame) -> DataFrame:
    """Each device's stays: runs of scans at one location, in order of time.

    Scans are first joined into stays within each day, so that a device scanned very often is spread over many tasks; then stays of
    neighbouring days at the same location become one.
    """
    seen = scans.where(
        F.col("device_id").isNotNull() & F.col("scan_timestamp").isNotNull() & (F.trim("location") != "")
    ).select("id", "device_id", "scan_timestamp", "location").distinct()
    daily = _numbered(seen.withColumn("day", F.to_date("scan_timestamp")), ["device_id", "day"], ["scan_timestamp", "id"], "part")
    first = F.min(F.struct("scan_timestamp", "id", "location"))
    parts = daily.groupBy("device_id", "day", "part").agg(
        first.alias("first"), F.max("scan_timestamp").alias("last_seen"), F.count(F.lit(1)).alias("scan_count")
    ).select("device_id", "day", "part", "first", F.col("first.location").alias("location"), "last_seen", "scan_count")
    stays = _numbered(parts, ["device_id"], ["day", "part"], "stay").groupBy("device_id", "stay").agg(
        F.min("first").alias("first"), F.max("last_seen").alias("last_seen"), F.sum("scan_count").alias("scan_count")
    )
    return stays.select(
        "device_id", "stay", F.col("first.location").alias("location"), F.col("first.scan_timestamp").alias("first_seen"), "last_seen", "scan_count"
    )
