"""Raw request logs parsed into typed rows.

Request tables arrive as ``(seq, ts, body)`` rows in arrival order, and may be
delivered more than once; copies share ``seq``.  ``parsed_scan_requests`` turns
scan payloads into typed columns plus ``present``, the sorted list of keys the
payload carried, so later steps can tell an absent key from an explicit null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assetflow.functions import json_fields as J


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per ``seq``: copies of a request share every value, so whole-row duplicates are dropped
    (a hash aggregate with map-side combining)."""
    return requests.distinct()


def with_body(requests: DataFrame, body: str = "body") -> DataFrame:
    """Add ``_v`` (the parsed VARIANT body) and ``parsed`` (it is a JSON object)."""
    v = J.parse_body(body)
    return requests.withColumn("_v", v).withColumn("parsed", J.is_object(F.col("_v")))


def parsed_scan_requests(scan_requests: DataFrame) -> DataFrame:
    """seq, ts, parsed, barcode, job_id, location, notes, present (plus ``_v`` for later rules)."""
    df = with_body(distinct_requests(scan_requests))
    v = F.col("_v")
    ok = F.col("parsed")
    return df.select(
        "seq",
        "ts",
        "parsed",
        F.when(ok, J.string_value(v, "barcode")).alias("barcode"),
        F.when(ok, J.integer_or_digits(v, "job_id")).alias("job_id"),
        F.when(ok, J.string_value(v, "location")).alias("location"),
        F.when(ok, J.string_value(v, "notes")).alias("notes"),
        J.present_keys(v).alias("present"),
        "_v",
    )


def read_requests(scan_requests: DataFrame) -> DataFrame:
    """Parsed scan payloads with the key-presence list, one row per distinct seq."""
    return parsed_scan_requests(scan_requests).drop("_v")
