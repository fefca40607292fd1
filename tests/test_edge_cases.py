"""Hand-checked answers on the edge tables: range ends, trailing weeks, loose text, duplicates."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from assetflow.operators import listings as L
from assetflow.operators import metrics as M
from assetflow.operators import views as V
from tests.edge_tables import edge_tables

AS_OF = "2024-01-30 12:00:00"
START, END = "2024-01-01", "2024-01-30"


@pytest.fixture(scope="module")
def t(spark):
    return edge_tables(spark)


def test_range_stops_at_midnight_of_end_date(t):
    rows = V.device_usage(t["devices"], t["scans"], START, END).collect()
    assert [(r["id"], r["scan_count"]) for r in rows] == [(1, 3), (2, 1), (4, 0), (3, 0)]
    assert rows[0]["last_scan"] == dt.datetime(2024, 1, 30)
    assert rows[2]["last_scan"] is None


def test_trailing_week_has_no_upper_bound(t):
    jobs = [(r["date"].isoformat(), r["count"]) for r in M.jobs_per_day(t["jobs"], AS_OF).collect()]
    assert jobs == [("2024-01-30", 2), ("2024-01-23", 1)]
    scans = [(r["date"].isoformat(), r["scan_count"]) for r in M.scans_per_day(t["scans"], AS_OF).collect()]
    assert scans == [("2024-01-30", 3), ("2024-01-29", 1), ("2024-01-23", 1)]


def test_averages_per_status(t):
    rows = {r["status"]: r for r in M.job_stats_by_status(t["jobs"], START, END).collect()}
    assert (rows["active"]["count"], rows["active"]["avg_devices"], rows["active"]["avg_duration"]) == (3, 1.6667, 2.0)
    assert (rows["completed"]["count"], rows["completed"]["avg_devices"], rows["completed"]["avg_duration"]) == (1, 8.0, -1.0)


def test_customers_compare_loosely(t):
    rows = [(r["kunde"], r["job_count"], r["total_devices"]) for r in M.top_customers(t["jobs"], START, END).collect()]
    assert rows == [("MULLER AG", 2, 3), ("", 1, 8), ("Nord KG", 1, 2)]


def test_search_ignores_accents_and_honours_wildcards(t):
    assert [r["id"] for r in L.search_devices(t["devices"], "buro").collect()] == [3]
    assert sorted(r["id"] for r in L.search_devices(t["devices"], "A_D").collect()) == [1, 3]
    assert L.search_devices(t["devices"], "   ").count() == 0


def test_active_jobs_join_names(t):
    rows = {r["id"]: (r["assigned_devices"], r["device_names"]) for r in V.active_jobs(t["jobs"], t["job_devices"], t["devices"]).collect()}
    assert rows == {1: (2, "Mixer, Panel"), 2: (1, "Mixer"), 3: (0, None), 5: (0, None)}


def test_device_status_repeats_double_booked_devices(t):
    rows = sorted((r["id"], r["scan_count_today"]) for r in V.device_status(t["devices"], t["job_devices"], t["jobs"], t["scans"], AS_OF).collect())
    assert rows == sorted([(1, 2), (1, 2), (2, 0), (3, None), (4, None)])


def test_paging_rules(t):
    assert L.list_jobs(t["jobs"], "active", limit=0, offset=5).count() == 3
    assert [r["id"] for r in L.list_jobs(t["jobs"], "ACTIVE ", limit=1, offset=1).collect()] == [2]
    with pytest.raises(ValueError):
        L.list_jobs(t["jobs"], limit=-1)


def test_unknown_barcodes_count_each_scan_once(t):
    rows = [(r["barcode"], r["scan_count"]) for r in M.unknown_barcodes(t["scans"]).collect()]
    assert rows == [("ZZZ", 1)]


def test_labels_use_german_dates(t):
    rows = {r["id"]: (r["label"], r["start_label"], r["end_label"]) for r in L.format_job_rows(t["jobs"]).collect()}
    assert rows[1] == ("Job #JOB20240105001 - Müller AG", "5.1.2024", "6.1.2024")
    assert rows[3][1:] == ("N/A", "N/A")


def test_customer_label_when_customer_columns_exist(t):
    jobs = t["jobs"].withColumn("company", F.when(F.col("id") == 1, "ACME GmbH").otherwise("")).withColumn(
        "first_name", F.lit("Ada")
    ).withColumn("last_name", F.lit("Lovelace"))
    rows = {r["id"]: r["customer_label"] for r in L.format_job_rows(jobs).collect()}
    assert rows[1] == "ACME GmbH" and rows[2] == "Ada Lovelace"
    assert "customer_label" not in L.format_job_rows(t["jobs"]).columns


def test_defaults_for_device_and_scan_bodies(spark):
    from assetflow.operators.constraints import apply_defaults
    from assetflow.sources.requests import with_body

    # Made-up request bodies for the test.
    reqs = with_body(spark.createDataFrame([(1, '{"name": "A"}'), (2, '{"type": null, "location": "X"}')], "seq long, body string"))
    devices = {r["seq"]: r for r in apply_defaults(reqs, "devices").collect()}
    assert (devices[1]["type"], devices[1]["status"], devices[1]["location"]) == ("equipment", "available", "")
    assert (devices[2]["type"], devices[2]["location"]) == (None, "X")
    scans = {r["seq"]: r for r in apply_defaults(reqs, "scans").collect()}
    assert (scans[1]["location"], scans[1]["notes"]) == ("", "")
