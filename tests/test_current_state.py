"""The shared current state equals one-by-one application of all logs, and takes in every request once."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

from assetflow.plans import state
from assetflow.plans.common import load
from assetflow.schemas import schema_of
from tests import request_models as RM

T0 = dt.datetime(2024, 7, 1, 8)


def state_model(base: str) -> dict[str, set]:
    """Jobs, devices, pairs and scans after all logs, applied one by one.  Logs meet by the times of their requests."""
    jobs = {r["id"]: dict(r, since=None, until=None) for r in RM.rows(base, "jobs")}
    devices = {r["id"]: dict(r, since=None, until=None) for r in RM.rows(base, "devices")}
    tables = {"job": jobs, "device": devices}
    patched: dict[int, dt.datetime] = {}

    def there(row, ts=None):
        return row is not None and (row["until"] is None if ts is None else (row["since"] or ts) <= ts < (row["until"] or dt.datetime.max))

    for r in sorted(RM.rows(base, "change_requests"), key=lambda r: r["seq"]):
        if r["entity"] not in tables:
            continue
        rows, body = tables[r["entity"]], RM.parse(r["body"])
        if r["op"] == "delete":
            if there(rows.get(r["target_id"])):
                row = rows[r["target_id"]]
                row["until"] = max(r["ts"], row["since"] or r["ts"])
        elif r["op"] == "create":
            key = "jobID" if r["entity"] == "job" else "barcode"
            if not (RM.job_create_valid if r["entity"] == "job" else RM.device_create_valid)(body):
                continue
            present = [row for row in rows.values() if there(row)]
            day = r["ts"].date()
            number = body.get(key) or f"JOB{day:%Y%m%d}{sum(p['created_at'] is not None and p['created_at'].date() == day for p in present) + 1:03d}"
            if RM.code(number) in {RM.code(p[key]) for p in present}:
                continue
            new = {"id": max(rows) + 1, key: number, "created_at": r["ts"], "updated_at": r["ts"], "since": r["ts"], "until": None}
            defaults = {"status": "pending", "device_count": 0} if key == "jobID" else {"status": "available", "last_scan": None}
            rows[new["id"]] = new | {k: body.get(k, v) for k, v in defaults.items()}
        elif r["entity"] == "job" and there(jobs.get(r["target_id"])):
            job = jobs[r["target_id"]]
            if not RM.patch_valid(body):
                continue
            job.update({k: body[k] for k in ("status", "device_count") if k in body}, updated_at=r["ts"])
            if "device_count" in body:
                patched[job["id"]] = r["ts"]
    pairs = {(p["job_id"], p["device_id"]): p["status"] for p in RM.rows(base, "job_devices")}
    applied: dict[int, dt.datetime] = {}
    seen = set()
    for c in sorted(RM.rows(base, "assign_commands"), key=lambda c: c["seq"]):
        job, device, act = jobs.get(c["job_id"]), devices.get(c["device_id"]), c["action"].strip().lower()
        if c["seq"] in seen or act not in ("assign", "return"):
            continue
        seen.add(c["seq"])
        key, ts = (c["job_id"], c["device_id"]), c["ts"]
        if act == "assign":
            if not (there(job, ts) and there(device, ts)) or device["status"] not in (None, "available") or key in pairs:
                continue
            pairs[key] = "assigned"
        elif key in pairs:
            pairs[key] = "returned"
        if there(device, ts):
            device.update(status="in_use" if act == "assign" else "available", updated_at=ts)
        if there(job, ts):
            applied[job["id"]] = max(ts, applied.get(job["id"], ts))
    for i, ts in applied.items():
        if i not in patched or ts >= patched[i]:
            jobs[i]["device_count"] = sum(
                s == "assigned" and j == i and (devices[d]["until"] or dt.datetime.max) > ts for (j, d), s in pairs.items()
            )
        jobs[i]["updated_at"] = max(ts, jobs[i]["updated_at"] or ts)
    scans = {r["id"]: (r["device_id"], r["job_id"]) for r in RM.rows(base, "scans")}
    seen = set()
    for r in sorted(RM.rows(base, "scan_requests"), key=lambda r: r["seq"]):
        body = RM.parse(r["body"])
        if r["seq"] in seen or body is None or not isinstance(body.get("barcode"), str) or not body["barcode"]:
            continue
        seen.add(r["seq"])
        device = next((d for d in devices.values() if there(d, r["ts"]) and RM.code(d["barcode"]) == RM.code(body["barcode"])), None)
        job = body.get("job_id")
        job = int(job) if RM.is_int(job) or (isinstance(job, str) and job.isascii() and job.isdigit()) else job
        if device and job is not None and not (isinstance(job, int) and there(jobs.get(job), r["ts"])):
            continue
        scans[max(scans) + 1] = (device and device["id"], job if device else None)
        if device:
            device["last_scan"] = max(r["ts"], device["last_scan"] or r["ts"])
    kept_jobs, kept_devices = ({i for i, r in rows.items() if r["until"] is None} for rows in (jobs, devices))
    return {
        "jobs": {tuple(jobs[i][k] for k in ("id", "jobID", "status", "device_count", "updated_at")) for i in kept_jobs},
        "devices": {tuple(devices[i][k] for k in ("id", "barcode", "status", "last_scan", "updated_at")) for i in kept_devices},
        "job_devices": {(*k, s) for k, s in pairs.items() if k[0] in kept_jobs and k[1] in kept_devices},
        "scans": {(i, d if d in kept_devices else None, j if j in kept_jobs else None) for i, (d, j) in scans.items()},
    }


def found_state(spark, base: str) -> dict[str, set]:
    columns = {
        "jobs": ("id", "jobID", "status", "device_count", "updated_at"), "devices": ("id", "barcode", "status", "last_scan", "updated_at"),
        "job_devices": ("job_id", "device_id", "status"), "scans": ("id", "device_id", "job_id"),
    }
    return {n: set(map(tuple, f.select(*columns[n]).collect())) for n, f in zip(columns, state.load_current(spark, base, *columns), strict=True)}


def test_given_tables(spark, data_dir):
    base = f"{data_dir}/odd"
    record = state.run_current_state(spark, base)
    got, want = found_state(spark, base), state_model(base)
    for name in want:
        assert got[name] == want[name], (name, sorted(map(str, got[name] ^ want[name]))[:6])
    audit = state.state_store(spark, base).read_appended("audit", state.AUDIT_SCHEMA)
    rows, versions = audit.count(), state.state_store(spark, base).versions()
    assert state.run_current_state(spark, base).count() == record.count() == record.select("log", "seq").distinct().count()
    assert state.state_store(spark, base).versions() == versions and rows > 0


def test_deliveries_continue_the_state(spark):
    """Made-up requests in two deliveries, the second of which repeats the first."""
    tables = {
        "jobs": [(1, "J-1", "", "Gala", None, "active", None, None, 0, T0, T0)],
        "devices": [(1, "Mixer", "audio", "AUD1", "available", "", None, T0, T0)],
        "scans": [(1, 1, 1, "AUD1", None, T0, None, None)],
    }
    base = tempfile.mkdtemp(prefix="current-state-")
    for name in (*state.TABLES, "scans", *state.LOGS):
        spark.createDataFrame(tables.get(name, []), schema_of(name)).write.parquet(f"{base}/{name}.parquet")

    def at(minute: int) -> dt.datetime:
        return T0 + dt.timedelta(minutes=minute)

    changes = [
        (1, at(1), "job", "create", None, json.dumps({"title": "Fair"})),
        (2, at(20), "device", "delete", 1, None),
        (3, at(21), "device", "create", None, json.dumps({"name": "Mixer 2", "barcode": "aud1"})),
    ]
    commands = [(1, at(2), "assign", 2, 1, "kim", None), (2, at(30), "assign", 2, 2, "kim", None)]
    scans = [(1, at(5), '{"barcode": "AUD1", "job_id": 2}'), (2, at(25), '{"barcode": "AUD1"}')]
    for upto in (1, 3):
        rows = dict(zip(state.LOGS, (changes[:upto], commands[: (upto + 1) // 2], scans[: (upto + 1) // 2]), strict=True))
        frames = {name: spark.createDataFrame(own, schema_of(name)) for name, own in rows.items()}
        record = state.update_state(spark, base, frames)
        assert record.where("accepted").count() == record.count() == sum(map(len, rows.values()))
        found = found_state(spark, base)
        if upto == 1:  # the new job has the device at once
            assert found["job_devices"] == {(2, 1, "assigned")} and found["scans"] == {(1, 1, 1), (2, 1, 2)}
    assert found["job_devices"] == {(2, 2, "assigned")}
    assert found["scans"] == {(1, None, 1), (2, None, 2), (3, 2, None)}
    audit = state.state_store(spark, base).read_appended("audit", state.AUDIT_SCHEMA).where("table_name = 'devices'")
    assert sorted((r.record_id, r.action) for r in audit.collect()) == [(1, "DELETE"), (1, "UPDATE"), (2, "INSERT")]
    (before,) = load(spark, base, "devices")
    assert before.count() == 1
