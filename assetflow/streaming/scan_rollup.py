"""A stored table of scans per device and day that grows with each delivery of scans.

A delivery adds the counts of its scans that were not counted before, as rows of their own, and the ids of these scans.  Whether a
scan is known is looked up only among the scans of its own day, so a delivery of today's scans costs the same however long the
history is.  Counts and ids of a delivery are committed together: readers see all of it or nothing, and a repeated one adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assetflow.config import materialize
from assetflow.functions.sizing import sized_broadcast
from assetflow.sources.snapshots import SnapshotStore
from assetflow.streaming.runner import run_available

COUNTS_SCHEMA = "device_id bigint, day date, scan_count bigint, first_scan timestamp_ntz, last_scan timestamp_ntz"
KNOWN_SCHEMA = "day date, id bigint"


def take_in(store: SnapshotStore, scans: DataFrame) -> None:
    """Add a delivery of scans; those without a device or a time are left out, and copies count once."""
    dated = scans.where(F.col("device_id").isNotNull() & F.col("scan_timestamp").isNotNull())
    slim = materialize(dated.select("id", "device_id", "scan_timestamp", F.to_date("scan_timestamp").alias("day")).distinct())
    days = [day for (day,) in slim.select("day").distinct().collect()]  # calendar days
    if not days:
        return
    known = store.read_appended("known", KNOWN_SCHEMA).where(F.col("day").isin(days))
    fresh = materialize(slim.join(known, ["day", "id"], "left_anti"))
    if fresh.isEmpty():
        return
    counts = fresh.groupBy("device_id", "day").agg(
        F.count(F.lit(1)).alias("scan_count"), F.min("scan_timestamp").alias("first_scan"), F.max("scan_timestamp").alias("last_scan")
    )
    store.publish({}, appended={"counts": counts, "known": fresh.select("day", "id").repartitionByRange("day").sortWithinPartitions("day")})


def read_rollup(store: SnapshotStore) -> DataFrame:
    """device_id, day, scan_count, first_scan, last_scan over all deliveries."""
    counts = store.read_appended("counts", COUNTS_SCHEMA)
    return counts.groupBy("device_id", "day").agg(
        F.sum("scan_count").alias("scan_count"), F.min("first_scan").alias("first_scan"), F.max("last_scan").alias("last_scan")
    )


def last_scans(store: SnapshotStore, devices: DataFrame) -> DataFrame:
    """Devices with last_scan moved to their latest scan in the stored table, never backwards."""
    latest = store.read_appended("counts", COUNTS_SCHEMA).groupBy(F.col("device_id").alias("id")).agg(F.max("last_scan").alias("_latest"))
    moved = devices.join(sized_broadcast(latest), "id", "left").withColumn("last_scan", F.greatest("last_scan", "_latest"))
    return moved.select(*devices.columns)


def run_rollup_stream(scans_stream: DataFrame, store: SnapshotStore) -> None:
    """Take in every file of scans that is there and was not read before."""
    run_available(scans_stream, f"{store.root}/checkpoint", lambda batch, _: take_in(store, batch))
