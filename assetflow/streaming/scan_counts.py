"""Streaming scan counts per day and running last scan per device."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assetflow.functions.time import as_utc_instant, as_wall_clock, session_zone
from assetflow.streaming.runner import batch_path, run_available


def scans_per_day_stream(scans: DataFrame, lateness: str = "11 days") -> DataFrame:
    """Distinct scans per calendar day in tumbling one-day windows with a watermark of ``lateness``.

    Redelivered copies share id and time, so deduplicating on both lets the
    watermark clear the dedup state as days close.
    """
    zone = session_zone(scans.sparkSession)
    events = scans.select("id", as_utc_instant(F.col("scan_timestamp"), zone).alias("event_time"))
    unique = events.withWatermark("event_time", lateness).dropDuplicates(["id", "event_time"])
    return unique.groupBy(F.window("event_time", "1 day")).agg(F.count(F.lit(1)).alias("scan_count")).select(
        as_wall_clock(F.col("window.start"), zone).alias("window_start"), "scan_count"
    )


def run_scans_per_day(spark: SparkSession, scans_stream: DataFrame, out: str, lateness: str = "11 days") -> DataFrame:
    """Run the daily count to the end of the input in complete mode; return the last complete result."""
    counts = scans_per_day_stream(scans_stream, lateness)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(batch_path(f"{out}/results", batch_id))

    run_available(counts, f"{out}/checkpoint", write, output_mode="complete")
    results = spark.read.parquet(f"{out}/results")
    latest = results.select(F.max("batch")).scalar()
    return results.where(F.col("batch") == latest).drop("batch")


def last_scan_stream(scans: DataFrame) -> DataFrame:
    """Running latest scan time per device; order, lateness and copies do not change a maximum."""
    return scans.where(F.col("device_id").isNotNull()).groupBy("device_id").agg(
        F.max("scan_timestamp").alias("last_scan_time")
    )


def run_last_scan(spark: SparkSession, scans_stream: DataFrame, out: str) -> DataFrame:
    """Emit updated rows per micro-batch; the current value per device is the maximum over all updates."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(batch_path(f"{out}/updates", batch_id))

    run_available(last_scan_stream(scans_stream), f"{out}/checkpoint", write, output_mode="update")
    updates = spark.read.parquet(f"{out}/updates")
    return updates.groupBy("device_id").agg(F.max("last_scan_time").alias("last_scan_time"))
