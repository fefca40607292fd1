"""Checks for jobs without reference SQL: accuracy bounds, round trips and brute-force counts."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from assetflow.operators import changes as CH
from assetflow.operators import metrics as M
from assetflow.operators import quality as Q
from assetflow.plans import exports, ingest
from assetflow.plans.common import load
from assetflow.schemas import DEFAULT_SETTINGS
from tests import request_models as RM


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_distinct_devices_within_five_percent(spark, data_dir, scale):
    base = f"{data_dir}/{scale}"
    exact = {}
    for r in RM.rows(base, "scans"):
        if r["device_id"] is not None and r["scan_timestamp"] is not None:
            exact.setdefault(r["scan_timestamp"].date(), set()).add(r["device_id"])
    got = {r["date"]: r["distinct_devices"] for r in M.approx_daily_distinct_devices(*load(spark, base, "scans")).collect()}
    assert set(got) == set(exact)
    for day, devices in exact.items():
        assert abs(got[day] - len(devices)) <= 0.05 * len(devices)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_duration_quantiles_have_close_ranks(spark, data_dir, scale):
    base = f"{data_dir}/{scale}"
    hours = sorted(
        (r["returned_at"] - r["assigned_at"]).total_seconds() / 3600
        for r in RM.rows(base, "job_devices")
        if r["status"] == "returned" and r["assigned_at"] is not None and r["returned_at"] is not None
    )
    n = len(hours)
    got = {r["p"]: r["duration_hours"] for r in M.approx_rental_duration_quantiles(*load(spark, base, "job_devices")).collect()}
    assert sorted(got) == [0.5, 0.9, 0.99]
    for p, value in got.items():
        ranks = [i for i, h in enumerate(hours, start=1) if abs(h - value) < 1e-9]
        assert ranks, value
        assert min(abs(rank - p * n) for rank in ranks) <= 0.01 * n + 1


def test_seed_settings_keeps_stored_values(spark, data_dir):
    base = f"{data_dir}/odd"
    (settings,) = load(spark, base, "settings")
    stored = {RM.code(r["setting_key"]): r["setting_value"] for r in settings.collect()}
    got = CH.seed_settings(spark, settings, DEFAULT_SETTINGS).outcome.collect()
    assert len(got) == len(stored) + sum(1 for k, _ in DEFAULT_SETTINGS if RM.code(k) not in stored)
    by_key = {RM.code(r["setting_key"]): r["setting_value"] for r in got}
    for key, value in DEFAULT_SETTINGS:
        assert by_key[RM.code(key)] == stored.get(RM.code(key), value)


def test_update_settings_last_change_wins(spark, data_dir):
    base = f"{data_dir}/odd"
    changes, settings = load(spark, base, "change_requests", "settings")
    want = {r["id"]: (r["setting_value"], r["updated_at"]) for r in settings.collect()}
    keys = {RM.code(r["setting_key"]): r["id"] for r in settings.collect()}
    for r in sorted(RM.rows(base, "change_requests"), key=lambda r: r["seq"]):
        if r["entity"] != "setting" or r["op"] != "update":
            continue
        b = RM.parse(r["body"])
        if b is None or not isinstance(b.get("setting_key"), str) or "setting_value" not in b:
            continue
        if b["setting_value"] is not None and not isinstance(b["setting_value"], str):
            continue
        sid = keys.get(RM.code(b["setting_key"]))
        if sid is not None:
            want[sid] = (b["setting_value"], r["ts"])
    got = {r["id"]: (r["setting_value"], r["updated_at"]) for r in CH.update_settings(changes, settings).outcome.collect()}
    assert got == want


def test_audit_lists_only_changed_devices(spark, data_dir):
    base = f"{data_dir}/odd"
    devices, scans = load(spark, base, "devices", "scans")
    latest = {}
    for r in RM.rows(base, "scans"):
        if r["device_id"] is not None and r["scan_timestamp"] is not None:
            latest[r["device_id"]] = max(latest.get(r["device_id"], r["scan_timestamp"]), r["scan_timestamp"])
    changed = set()
    for d in RM.rows(base, "devices"):
        new = max([t for t in (d["last_scan"], latest.get(d["id"])) if t is not None], default=None)
        if new != d["last_scan"]:
            changed.add(d["id"])
    from assetflow.operators.scans import update_last_scan

    rows = CH.audit_changes(devices, update_last_scan(devices, scans), "devices", "etl", "2024-07-01 00:00:00").collect()
    assert {r["record_id"] for r in rows} == changed
    for r in rows:
        old, new = json.loads(r["old_values"]), json.loads(r["new_values"])
        assert {k for k in old if old[k] != new[k]} == {"last_scan"}
        assert r["action"] == "UPDATE" and r["changed_by"] == "etl"


def test_json_export_round_trips(spark, data_dir):
    base = f"{data_dir}/odd"
    got = {r["id"]: json.loads(r["json"]) for r in exports.run_export_json(spark, base).collect()}
    jobs = RM.rows(base, "jobs")
    assert len(got) == len({j["id"] for j in jobs})
    for j in jobs:
        doc = got[j["id"]]
        assert set(doc) == set(j)
        for k, v in j.items():
            if hasattr(v, "isoformat"):
                assert doc[k] == v.strftime("%Y-%m-%dT%H:%M:%S")
            else:
                assert doc[k] == v


def test_load_validation_counts_every_broken_rule(spark, data_dir):
    base = f"{data_dir}/odd"
    got = ingest.run_table_load_validate(spark, base)
    counts = {(r["table_name"], r["rule"]): r["n"] for r in got.groupBy("table_name", "rule").agg(F.count(F.lit(1)).alias("n")).collect()}
    ids = {}
    for r in RM.rows(base, "scans"):
        ids[r["id"]] = ids.get(r["id"], 0) + 1
    assert counts.get(("scans", "duplicate"), 0) == sum(n - 1 for n in ids.values())
    null_titles = sum(1 for j in RM.rows(base, "jobs") for c in ("jobID", "kunde", "title") if j[c] is None)
    assert counts.get(("jobs", "not_null"), 0) == null_titles
    bad_status = sum(
        1 for d in RM.rows(base, "devices")
        if d["status"] is not None and RM.code(d["status"]) not in RM.DEVICE_STATUSES
    )
    assert counts.get(("devices", "enum"), 0) == bad_status
    assert Q.LOAD_LENGTH_LIMITS["jobs"]["jobID"] == 50


def test_deletes_clear_scan_references(spark, data_dir):
    base = f"{data_dir}/odd"
    changes, jobs, job_devices, scans = load(spark, base, "change_requests", "jobs", "job_devices", "scans")
    change = CH.delete_jobs(changes, jobs, job_devices, scans)
    gone = {r["id"] for r in change.outcome.collect()}
    seen = CH.current_scans(scans, change.tables["scans"])
    assert seen.count() == scans.count()
    assert seen.where(F.col("job_id").isin(list(gone))).count() == 0
    assert change.tables["job_devices"].where(F.col("job_id").isin(list(gone))).count() == 0
    kept = scans.where(~F.col("job_id").isin(list(gone)) | F.col("job_id").isNull()).count()
    assert seen.where(F.col("job_id").isNotNull()).count() == kept - scans.where(F.col("job_id").isNull()).count()


def test_write_table_modes(spark, data_dir):
    import tempfile

    from assetflow.sources.sinks import write_table

    (scans,) = load(spark, f"{data_dir}/odd", "scans")
    target = tempfile.mkdtemp(prefix="write-table-")
    path = write_table(scans, "scans", target, day_of="scan_timestamp")
    assert spark.read.parquet(path).count() == scans.count()
    write_table(scans.limit(5), "scans", target, mode="append", day_of="scan_timestamp")
    assert spark.read.parquet(path).count() == scans.count() + 5
    with pytest.raises(Exception):
        write_table(scans, "scans", target)


def test_scan_ingest_rerun_stores_nothing_twice(spark, data_dir):
    from assetflow.plans.ingest import INGEST_LOG_SCHEMA, ingest_scans
    from assetflow.schemas import schema_of
    from assetflow.sources.snapshots import SnapshotStore

    base = f"{data_dir}/odd"
    requests, devices, jobs, scans = load(spark, base, "scan_requests", "devices", "jobs", "scans")
    import tempfile

    store = SnapshotStore(spark, tempfile.mkdtemp(prefix="ingest-store-"))
    first = {r["seq"]: tuple(r) for r in ingest_scans(spark, store, requests, devices, jobs, scans).collect()}
    stored_once = store.read_appended("scans", schema_of("scans")).count()
    second = {r["seq"]: tuple(r) for r in ingest_scans(spark, store, requests, devices, jobs, scans).collect()}
    assert first == second
    assert store.read_appended("scans", schema_of("scans")).count() == stored_once
    assert store.read_appended("ingest_log", INGEST_LOG_SCHEMA).count() == len(first)
    assert stored_once == sum(1 for o, *_ in (v[1:] for v in first.values()) if o != "rejected")
    latest = store.read("devices")
    assert latest.where(F.col("last_scan").isNotNull()).count() >= devices.where(F.col("last_scan").isNotNull()).count()


def test_job_change_ingest_publishes_consistent_jobs(spark, data_dir):
    from assetflow.plans.ingest import store_for

    base = f"{data_dir}/odd"
    log = ingest.run_job_change_ingest(spark, base)
    counts = {(r["op"], r["accepted"]): r["n"] for r in log.groupBy("op", "accepted").agg(F.count(F.lit(1)).alias("n")).collect()}
    (jobs,) = load(spark, base, "jobs")
    published = store_for(spark, "job_change_ingest", base).read("jobs")
    assert published.count() == jobs.count() + counts.get(("create", True), 0) - counts.get(("delete", True), 0)
    assert published.select("id").distinct().count() == published.count()
    assert log.select("seq").distinct().count() == log.count()
    assert log.count() == sum(1 for r in RM.rows(base, "change_requests") if r["entity"] == "job")


def test_day_partitioned_scans_prune_folders(spark, data_dir):
    import tempfile

    from assetflow.operators.metrics import scan_usage
    from assetflow.sources.sinks import write_table
    from assetflow.sources.tables import read_scans_by_day

    (scans,) = load(spark, f"{data_dir}/sf0.01", "scans")
    path = write_table(scans, "scans", tempfile.mkdtemp(prefix="by-day-"), day_of="scan_timestamp")
    pruned = read_scans_by_day(spark, path, "2024-05-31", "2024-06-30")
    plan = pruned._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan
    want = sorted(map(tuple, scan_usage(scans, "2024-05-31", "2024-06-30").collect()))
    assert sorted(map(tuple, scan_usage(pruned.drop("day"), "2024-05-31", "2024-06-30").collect())) == want
