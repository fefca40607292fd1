"""Plain-Python, one-request-at-a-time models of the request rules, for checking the Spark jobs."""

from __future__ import annotations

import datetime as dt
import json
import re

import duckdb

JOB_STATUSES = ("pending", "active", "completed", "cancelled")
DEVICE_STATUSES = ("available", "in_use", "maintenance", "retired")
TS = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}")
MISSING = object()


def rows(base: str, table: str) -> list[dict]:
    cur = duckdb.connect().execute(f"SELECT * FROM read_parquet('{base}/{table}.parquet')")
    names = [d[0] for d in cur.description]
    return [dict(zip(names, r)) for r in cur.fetchall()]


def parse(body):
    if body is None:
        return None
    try:
        value = json.loads(body, object_pairs_hook=_no_duplicates)
    except (ValueError, TypeError):
        return None
    return value if isinstance(value, dict) else None


def _no_duplicates(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("duplicate key")
    return dict(pairs)


def is_int(x) -> bool:
    return isinstance(x, int) and not isinstance(x, bool)


def is_ts(x) -> bool:
    if not isinstance(x, str) or not TS.fullmatch(x):
        return False
    try:
        dt.datetime.strptime(x.replace("T", " "), "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return False
    return True


def code(x: str) -> str:
    return x.rstrip(" ").lower()


def given(b: dict, k: str) -> bool:
    return k in b and b[k] is not None


def job_create_valid(b) -> bool:
    if b is None:
        return False
    title = b.get("title", MISSING)
    if not isinstance(title, str) or title == "":
        return False
    if "kunde" in b and b["kunde"] is None:
        return False
    if given(b, "status") and b["status"] not in JOB_STATUSES:
        return False
    for k in ("startDate", "endDate"):
        if given(b, k) and not is_ts(b[k]):
            return False
    if given(b, "device_count") and not is_int(b["device_count"]):
        return False
    if given(b, "jobID") and not isinstance(b["jobID"], str):
        return False
    for k, n in (("jobID", 50), ("kunde", 255), ("title", 255)):
        if isinstance(b.get(k), str) and len(b[k]) > n:
            return False
    return True


def device_create_valid(b) -> bool:
    if b is None:
        return False
    for k in ("name", "barcode"):
        if not isinstance(b.get(k), str) or b[k] == "":
            return False
    if given(b, "status") and b["status"] not in DEVICE_STATUSES:
        return False
    for k, n in (("type", 100), ("name", 255), ("barcode", 255), ("location", 255)):
        if isinstance(b.get(k), str) and len(b[k]) > n:
            return False
    return True


def create_jobs_model(base: str) -> dict[int, tuple]:
    return create_jobs_rows(rows(base, "jobs"), rows(base, "change_requests"))


def create_jobs_rows(jobs: list[dict], change_rows: list[dict]) -> dict[int, tuple]:
    taken = {code(j["jobID"]) for j in jobs if j["jobID"] is not None}
    per_day = {}
    for j in jobs:
        if j["created_at"] is not None:
            d = j["created_at"].date()
            per_day[d] = per_day.get(d, 0) + 1
    next_id = max((j["id"] for j in jobs), default=0)
    out = {}
    reqs = sorted((r for r in change_rows if r["entity"] == "job" and r["op"] == "create"), key=lambda r: r["seq"])
    for r in reqs:
        b = parse(r["body"])
        if not job_create_valid(b):
            out[r["seq"]] = (False, None, None)
            continue
        day = r["ts"].date()
        own = b.get("jobID")
        if isinstance(own, str) and own != "":
            number = own
        else:
            number = "JOB" + day.strftime("%Y%m%d") + f"{per_day.get(day, 0) + 1:03d}"
        if code(number) in taken:
            out[r["seq"]] = (False, None, None)
            continue
        taken.add(code(number))
        per_day[day] = per_day.get(day, 0) + 1
        next_id += 1
        out[r["seq"]] = (True, next_id, number)
    return out


def create_devices_model(base: str) -> dict[int, tuple]:
    devices = rows(base, "devices")
    taken = {code(d["barcode"]) for d in devices if d["barcode"] is not None}
    next_id = max(d["id"] for d in devices)
    out = {}
    reqs = sorted((r for r in rows(base, "change_requests") if r["entity"] == "device" and r["op"] == "create"), key=lambda r: r["seq"])
    for r in reqs:
        b = parse(r["body"])
        if not device_create_valid(b) or code(b["barcode"]) in taken:
            out[r["seq"]] = (False, None, None)
            continue
        taken.add(code(b["barcode"]))
        next_id += 1
        out[r["seq"]] = (True, next_id, b["barcode"])
    return out


PATCH_FIELDS = ("kunde", "title", "description", "status", "startDate", "endDate", "device_count")


def patch_valid(b) -> bool:
    if b is None or not any(k in b for k in PATCH_FIELDS):
        return False
    if ("kunde" in b and b["kunde"] is None) or ("title" in b and b["title"] is None):
        return False
    if given(b, "status") and b["status"] not in JOB_STATUSES:
        return False
    if any(given(b, k) and not is_ts(b[k]) for k in ("startDate", "endDate")):
        return False
    if given(b, "device_count") and not is_int(b["device_count"]):
        return False
    return not any(isinstance(b.get(k), str) and len(b[k]) > 255 for k in ("kunde", "title"))


def update_jobs_model(base: str) -> dict[int, dict]:
    jobs = {j["id"]: dict(j) for j in rows(base, "jobs")}
    changed = {}
    reqs = sorted((r for r in rows(base, "change_requests") if r["entity"] == "job" and r["op"] == "update"), key=lambda r: r["seq"])
    for r in reqs:
        b = parse(r["body"])
        if r["target_id"] not in jobs or not patch_valid(b):
            continue
        job = jobs[r["target_id"]]
        for k in PATCH_FIELDS:
            if k in b:
                value = b[k]
                if k in ("startDate", "endDate") and value is not None:
                    value = dt.datetime.strptime(value.replace("T", " "), "%Y-%m-%d %H:%M:%S")
                elif k not in ("startDate", "endDate", "device_count") and value is not None and not isinstance(value, str):
                    value = json.dumps(value)
                job[k] = value
        job["updated_at"] = r["ts"]
        changed[r["target_id"]] = job
    return changed


def scan_ingest_model(base: str) -> dict[int, tuple]:
    devices = {code(d["barcode"]): d["id"] for d in rows(base, "devices") if d["barcode"] is not None}
    jobs = {j["id"] for j in rows(base, "jobs")}
    out = {}
    for r in sorted(rows(base, "scan_requests"), key=lambda r: r["seq"]):
        if r["seq"] in out:
            continue
        b = parse(r["body"])
        bc = None if b is None else b.get("barcode")
        if not isinstance(bc, str) or bc == "":
            out[r["seq"]] = ("rejected", None, None)
            continue
        dev = devices.get(code(bc))
        if dev is None:
            out[r["seq"]] = ("unknown", None, None)
            continue
        job = None
        if given(b, "job_id"):
            j = b["job_id"]
            if is_int(j):
                job = j
            elif isinstance(j, str) and re.fullmatch("[0-9]+", j):
                job = int(j)
            if job is None or job not in jobs:
                out[r["seq"]] = ("rejected", None, None)
                continue
        out[r["seq"]] = ("known", dev, job)
    return out


def record_scans_model(base: str) -> dict[int, tuple]:
    """Stored scan rows keyed by their new id."""
    decisions = scan_ingest_model(base)
    next_id = max(r["id"] for r in rows(base, "scans"))
    first = {}
    for r in sorted(rows(base, "scan_requests"), key=lambda r: r["seq"]):
        first.setdefault(r["seq"], r)
    out = {}
    for seq in sorted(decisions):
        outcome, dev, job = decisions[seq]
        if outcome == "rejected":
            continue
        r = first[seq]
        b = parse(r["body"])
        location = b.get("location", "")
        notes = b.get("notes", MISSING)
        if outcome == "unknown":
            text = "" if notes is MISSING else ("None" if notes is None else notes)
            notes = "Unknown device - " + text
        else:
            notes = "" if notes is MISSING else notes
        next_id += 1
        out[next_id] = (dev, job, b["barcode"], "", r["ts"], location, notes)
    return out
