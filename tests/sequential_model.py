"""A one-request-at-a-time model of the assignment rules, used to check the parallel replay."""

from __future__ import annotations

import duckdb


def _rows(base: str, table: str) -> list[dict]:
    con = duckdb.connect()
    cur = con.execute(f"SELECT * FROM read_parquet('{base}/{table}.parquet')")
    names = [d[0] for d in cur.description]
    return [dict(zip(names, r)) for r in cur.fetchall()]


def replay_model(base: str, actions=("assign", "return")):
    return replay_rows(
        _rows(base, "jobs"), _rows(base, "devices"), _rows(base, "job_devices"), _rows(base, "assign_commands"), actions
    )


def replay_rows(job_rows, device_rows, pair_rows, command_rows, actions=("assign", "return")):
    jobs = {r["id"]: dict(r) for r in job_rows}
    devices = {r["id"]: dict(r) for r in device_rows}
    pairs = {}
    for r in pair_rows:
        pairs[(r["job_id"], r["device_id"])] = dict(r)
    seen = set()
    commands = []
    for c in sorted(command_rows, key=lambda c: c["seq"]):
        if c["seq"] in seen:
            continue
        seen.add(c["seq"])
        commands.append(c)
    def recount(job, ts):
        """Store a job's open pairs; its updated_at moves only when the number changes."""
        count = sum(1 for (j, _), p in pairs.items() if j == job and p["status"] == "assigned")
        if jobs[job]["device_count"] != count:
            jobs[job].update(device_count=count, updated_at=ts)

    outcomes = {}
    touched_devices = set()
    touched_jobs = set()
    for c in commands:
        act = (c["action"] or "").strip().lower()
        job, dev = c["job_id"], c["device_id"]
        if act not in actions:
            outcomes[c["seq"]] = ("rejected", None)
            if dev in devices:
                touched_devices.add(dev)
            continue
        if dev in devices:
            touched_devices.add(dev)
        if act == "assign":
            ok = (
                job in jobs
                and dev in devices
                and devices[dev]["status"] in (None, "available")
                and (job, dev) not in pairs
            )
            if ok:
                pairs[(job, dev)] = {"status": "assigned", "notes": None if c["actor"] is None else "Assigned by " + c["actor"]}
                devices[dev]["status"] = "in_use"
                touched_jobs.add(job)
                recount(job, c["ts"])
                outcomes[c["seq"]] = ("assigned", None)
            else:
                outcomes[c["seq"]] = ("rejected", None)
        else:
            matched = (job, dev) in pairs
            if matched:
                p = pairs[(job, dev)]
                p["status"] = "returned"
                p["notes"] = None if c["actor"] is None else (p["notes"] or "") + " - Returned by " + c["actor"]
            if dev in devices:
                devices[dev]["status"] = "available"
            if job in jobs:
                touched_jobs.add(job)
                recount(job, c["ts"])
            outcomes[c["seq"]] = ("returned", matched)
    open_per_device = {}
    for (_, dev), p in pairs.items():
        if p["status"] == "assigned":
            open_per_device[dev] = open_per_device.get(dev, 0) + 1
    state = {d: (devices[d]["status"], open_per_device.get(d, 0)) for d in touched_devices}
    counts = {j: (jobs[j]["device_count"], jobs[j]["updated_at"]) for j in touched_jobs}
    return outcomes, state, counts, pairs
