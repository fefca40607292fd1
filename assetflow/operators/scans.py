"""Scan handling: barcode resolution, scan intake, last-scan upkeep and history retention.

``classify_scan_requests`` is the single definition of how a raw scan payload
becomes a stored scan.  Batch ingest, ``record_scans`` and the streaming
ingest all call it, so a stream and a batch over the same requests agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assetflow.config import materialize
from assetflow.functions import json_fields as J
from assetflow.functions.sizing import sized_broadcast
from assetflow.functions.text import code_key
from assetflow.operators.base import distinct_scans, left_join_nullable_key, left_join_present, presence, scan_day
from assetflow.operators.constraints import next_ids
from assetflow.sources.requests import parsed_scan_requests

UNKNOWN_NOTE_PREFIX = "Unknown device - "


def device_keys(devices: DataFrame) -> DataFrame:
    """_key (barcode without case or trailing spaces) and the device id; keys are unique."""
    return devices.select(code_key("barcode").alias("_key"), F.col("id").alias("device_id"), *presence(devices))


def resolve_barcodes(scan_requests: DataFrame, devices: DataFrame) -> DataFrame:
    """seq, barcode, device_id, success for payloads carrying a string barcode."""
    reqs = parsed_scan_requests(scan_requests).where(F.col("parsed") & F.col("barcode").isNotNull())
    matched = reqs.select("seq", "barcode", code_key("barcode").alias("_key")).join(
        sized_broadcast(device_keys(devices)), "_key", "left"
    )
    return matched.select("seq", "barcode", "device_id", F.col("device_id").isNotNull().alias("success"))


def _text_or(v: Column, key: str, absent, null) -> Column:
    """The key's value as text; ``absent`` when the key is missing, ``null`` when it is JSON null."""
    value = F.try_variant_get(v, f"$.{key}", "string")
    return (
        F.when(~J.is_present(v, key), F.lit(absent))
        .when(J.is_null_value(v, key), F.lit(null))
        .otherwise(value)
    )


def classify_scan_requests(scan_requests: DataFrame, devices: DataFrame, jobs: DataFrame) -> DataFrame:
    """One row per distinct seq with the intake decision.

    Columns: seq, ts, outcome ('known', 'unknown' or 'rejected'), reason,
    device_id, job_id, barcode, location, notes (the values a stored scan takes).  Devices and jobs with ``since`` and
    ``until`` are found only by scans in between.
    """
    reqs = parsed_scan_requests(scan_requests)
    v = F.col("_v")
    has_barcode = F.col("parsed") & F.col("barcode").isNotNull() & (F.col("barcode") != F.lit(""))
    job_given = F.col("parsed") & J.given(v, "job_id")
    shaped = reqs.select(
        "seq", "ts", "barcode", "job_id",
        has_barcode.alias("_has_barcode"),
        F.coalesce(job_given, F.lit(False)).alias("_job_given"),
        _text_or(v, "location", "", None).alias("location"),
        _text_or(v, "notes", "", None).alias("_notes"),
        _text_or(v, "notes", "", "None").alias("_unknown_notes"),
        code_key("barcode").alias("_key"),
    )
    matched = left_join_present(shaped, sized_broadcast(device_keys(devices)), "_key", ["device_id"])
    job_ids = jobs.select(F.col("id").alias("job_id"), F.lit(True).alias("_job_exists"), *presence(jobs))
    matched = left_join_present(matched, job_ids, "job_id", ["_job_exists"])
    known = F.col("device_id").isNotNull()
    bad_job = F.col("_job_given") & F.col("_job_exists").isNull()
    outcome = (
        F.when(~F.col("_has_barcode"), F.lit("rejected"))
        .when(~known, F.lit("unknown"))
        .when(bad_job, F.lit("rejected"))
        .otherwise(F.lit("known"))
    )
    reason = (
        F.when(~F.col("_has_barcode"), F.lit("no barcode in a JSON object body"))
        .when(known & bad_job, F.lit("job_id names no stored job"))
    )
    decided = matched.withColumn("outcome", outcome)
    is_known = F.col("outcome") == "known"
    return decided.select(
        "seq", "ts", "outcome", reason.alias("reason"),
        F.when(is_known, F.col("device_id")).alias("device_id"),
        F.when(is_known, F.col("job_id")).alias("job_id"),
        "barcode",
        "location",
        F.when(F.col("outcome") == "unknown", F.concat(F.lit(UNKNOWN_NOTE_PREFIX), F.col("_unknown_notes")))
        .otherwise(F.col("_notes"))
        .alias("notes"),
    )


def scans_from_decisions(decisions: DataFrame, scans: DataFrame | None, highest: DataFrame | None = None) -> DataFrame:
    """Stored scan rows for accepted decisions, with ids above the highest issued id in seq order.

    ``highest`` (one row, column ``highest``) spares a scan of the whole log for its largest id.
    """
    accepted = decisions.where(F.col("outcome") != "rejected")
    with_ids = next_ids(accepted, scans, highest=highest)
    return with_ids.select(
        "id", "device_id", "job_id", "barcode",
        F.lit("").alias("scanned_by"),
        F.col("ts").alias("scan_timestamp"),
        "location", "notes",
    )


def record_scans(scan_requests: DataFrame, devices: DataFrame, jobs: DataFrame, scans: DataFrame) -> DataFrame:
    """New scan rows for the requests; unknown barcodes are kept with a marked note.

    The decisions are materialised once, since numbering the stored scans reads
    them twice (bucket counts, then ranks).
    """
    decisions = materialize(classify_scan_requests(scan_requests, devices, jobs))
    return scans_from_decisions(decisions, scans)


def latest_scan_per_device(scans: DataFrame) -> DataFrame:
    return scans.where(F.col("device_id").isNotNull()).groupBy("device_id").agg(
        F.max("scan_timestamp").alias("_latest")
    )


def update_last_scan(devices: DataFrame, new_scans: DataFrame) -> DataFrame:
    """Devices with last_scan moved to their latest scan, never backwards; other columns unchanged."""
    latest = latest_scan_per_device(new_scans).withColumnRenamed("device_id", "id")
    moved = devices.join(latest, "id", "left").withColumn("last_scan", F.greatest("last_scan", "_latest"))
    return moved.select(*devices.columns)


def retain_scan_history(scans: DataFrame, keep: int = 1000) -> DataFrame:
    """Each device's ``keep`` newest scans (by time, then id); scans without a device are all kept.

    Counts per device and day find the day that holds a device's ``keep``-th
    newest scan, and only the scans of that day are ranked.  The cutoff, one
    row per device, is joined back, so the scan log is never sorted per device,
    and copies are dropped only from the rows that survive.
    """
    with_device = scans.where(F.col("device_id").isNotNull()).select(
        "device_id", "scan_timestamp", "id", scan_day().alias("_day")
    )
    per_day = with_device.groupBy("device_id", "_day").agg(F.count_distinct("id").alias("_n"))
    newest_day = Window.partitionBy("device_id").orderBy(F.desc("_day"))
    covered = F.sum("_n").over(newest_day.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    boundary = (
        per_day.withColumn("_covered", covered)
        .where((F.col("_covered") >= keep) & (F.col("_covered") - F.col("_n") < keep))
        .select("device_id", "_day", (keep - F.col("_covered") + F.col("_n")).alias("_rank"))
    )
    newest = Window.partitionBy("device_id").orderBy(F.desc("scan_timestamp"), F.desc("id"))
    cutoff = (
        with_device.join(sized_broadcast(boundary), ["device_id", "_day"])
        .distinct()
        .withColumn("_position", F.row_number().over(newest))
        .where(F.col("_position") == F.col("_rank"))
        .select("device_id", F.col("scan_timestamp").alias("_cut_ts"), F.col("id").alias("_cut_id"))
    )
    joined = left_join_nullable_key(scans, sized_broadcast(cutoff), "device_id", ["_cut_ts", "_cut_id"])
    ts, cut_ts = F.col("scan_timestamp"), F.col("_cut_ts")
    newer_or_equal = (
        F.when(cut_ts.isNull(), ts.isNotNull() | (F.col("id") >= F.col("_cut_id")))
        .when(ts.isNull(), F.lit(False))
        .otherwise((ts > cut_ts) | ((ts == cut_ts) & (F.col("id") >= F.col("_cut_id"))))
    )
    keep_row = F.col("device_id").isNull() | F.col("_cut_id").isNull() | newer_or_equal
    return distinct_scans(joined.where(keep_row).select(*scans.columns))
