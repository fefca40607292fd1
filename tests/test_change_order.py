"""Change requests apply in the order they were sent: deletes free barcodes and never reach rows created later."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

import pytest

from assetflow.plans import ingest, rentals
from assetflow.plans.common import load
from assetflow.schemas import schema_of
from tests import request_models as RM

T0 = dt.datetime(2024, 7, 1, 8)
INGEST_TABLES = ("jobs", "devices", "job_devices", "maintenance_log", "scans", "settings", "change_requests")


def device_log_model(base: str) -> dict[int, bool]:
    """Whether each device request is accepted when requests apply one by one."""
    alive = {d["id"]: None if d["barcode"] is None else RM.code(d["barcode"]) for d in RM.rows(base, "devices")}
    highest = max(alive)
    accepted = {}
    for r in sorted(RM.rows(base, "change_requests"), key=lambda r: r["seq"]):
        if r["entity"] != "device" or r["seq"] in accepted:
            continue
        if r["op"] == "create":
            body = RM.parse(r["body"])
            ok = RM.device_create_valid(body) and RM.code(body["barcode"]) not in alive.values()
            if ok:
                highest += 1
                alive[highest] = RM.code(body["barcode"])
        else:
            ok = r["target_id"] in alive
            alive.pop(r["target_id"], None)
        accepted[r["seq"]] = ok
    return accepted


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_device_requests_match_one_by_one(spark, data_dir, scale):
    base = f"{data_dir}/{scale}"
    log = ingest.run_device_change_ingest(spark, base).where("entity = 'device'").collect()
    assert {r["seq"]: r["accepted"] for r in log} == device_log_model(base)


def made_up_tables(spark, requests) -> str:
    """A folder with one job, one device and one setting, all made up, and the given change requests."""
    rows = {
        "jobs": [(1, "J-1", "Nord KG", "Gala", None, "active", None, None, 0, T0, T0)],
        "devices": [(1, "Mixer", "audio", "AUD1", "available", "", None, T0, T0)],
        "settings": [(1, "locale", "de-DE", None, None, None)],
        "scans": [(1, 1, 1, "AUD1", None, T0, None, None), (2, 1, None, "AUD1", None, T0 - dt.timedelta(days=9), None, None)],
        "change_requests": [
            (i + 1, T0 + dt.timedelta(minutes=i), entity, op, target, None if body is None else json.dumps(body))
            for i, (entity, op, target, body) in enumerate(requests)
        ],
    }
    base = tempfile.mkdtemp(prefix="change-order-")
    for name in INGEST_TABLES:
        spark.createDataFrame(rows.get(name, []), schema_of(name)).write.parquet(f"{base}/{name}.parquet")
    return base


def test_delete_sent_before_a_create_leaves_the_new_row(spark):
    requests = [
        ("job", "delete", 2, None),
        ("job", "create", None, {"title": "Fair"}),
        ("job", "update", 2, {"title": "Trade fair"}),
        ("job", "delete", 1, None),
        ("job", "update", 1, {"title": "too late"}),
    ]
    base = made_up_tables(spark, requests)
    log = {r["seq"]: r["accepted"] for r in ingest.run_job_change_ingest(spark, base).collect()}
    assert log == {1: False, 2: True, 3: True, 4: True, 5: False}
    store = ingest.store_for(spark, "job_change_ingest", base)
    assert [(r["id"], r["title"]) for r in store.read("jobs").collect()] == [(2, "Trade fair")]
    # Scan 2 lies on a day of its own, which is not rewritten.
    scans = ingest.published_scans(spark, "job_change_ingest", base).collect()
    assert sorted((r["id"], r["job_id"]) for r in scans) == [(1, None), (2, None)]


def test_freed_keys_are_used_again(spark):
    requests = [
        ("job", "delete", 1, None),
        ("job", "create", None, {"title": "Fair", "jobID": "j-1"}),
        ("device", "create", None, {"name": "Lamp", "barcode": "LED1"}),
        ("device", "delete", 2, None),
        ("device", "create", None, {"name": "Lamp", "barcode": "led1"}),
    ]
    base = made_up_tables(spark, requests)
    assert all(r["accepted"] for r in ingest.run_job_change_ingest(spark, base).collect())
    assert all(r["accepted"] for r in ingest.run_device_change_ingest(spark, base).collect())
    devices = ingest.store_for(spark, "device_change_ingest", base).read("devices")
    assert sorted((r["id"], r["barcode"]) for r in devices.collect()) == [(1, "AUD1"), (3, "led1")]


def test_deleted_barcode_is_free_and_settings_log_their_outcome(spark):
    requests = [
        ("device", "create", None, {"name": "Mixer 2", "barcode": "aud1"}),
        ("device", "delete", 2, None),
        ("device", "delete", 1, None),
        ("device", "create", None, {"name": "Mixer 3", "barcode": "aud1 "}),
        ("setting", "update", None, {"setting_key": "LOCALE", "setting_value": "en-GB"}),
        ("setting", "update", None, {"setting_key": "unknown", "setting_value": "x"}),
        ("setting", "update", None, ["not an object"]),
    ]
    base = made_up_tables(spark, requests)
    log = {r["seq"]: r["accepted"] for r in ingest.run_device_change_ingest(spark, base).collect()}
    assert log == {1: False, 2: False, 3: True, 4: True, 5: True, 6: False, 7: False}
    store = ingest.store_for(spark, "device_change_ingest", base)
    assert [(r["id"], r["name"]) for r in store.read("devices").collect()] == [(2, "Mixer 3")]
    assert [r["setting_value"] for r in store.read("settings").collect()] == ["en-GB"]


def test_current_scans_clear_deleted_references_and_store_nothing_twice(spark, data_dir):
    base = f"{data_dir}/odd"
    first = sorted(map(str, rentals.run_current_scans(spark, base).collect()))
    log = rentals.run_current_scans(spark, base).collect()
    assert sorted(map(str, log)) == first
    assert len({r["id"] for r in log}) == len(log)
    deletes = [r for r in RM.rows(base, "change_requests") if r["op"] == "delete" and r["target_id"] is not None]
    gone = {(r["entity"], r["target_id"]) for r in deletes}
    assert not [r for r in log if ("job", r["job_id"]) in gone or ("device", r["device_id"]) in gone]
    (scans,) = load(spark, base, "scans")
    assert {r["id"] for r in scans.select("id").collect()} < {r["id"] for r in log}
