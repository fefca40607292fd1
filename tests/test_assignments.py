"""The parallel replay gives the same outcomes and final state as applying commands one by one."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from assetflow.operators import assignments as A
from assetflow.plans.common import load
from assetflow.schemas import columns_of, schema_of
from tests.edge_tables import edge_tables
from tests.sequential_model import replay_model, replay_rows

TABLES = ("assign_commands", "jobs", "devices", "job_devices")


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_replay_matches_sequential_model(spark, data_dir, scale):
    base = f"{data_dir}/{scale}"
    outcomes, state, counts, pairs = replay_model(base)
    result = A.replay(*load(spark, base, *TABLES))
    got = {r["seq"]: (r["outcome"], r["matched"]) for r in result.decisions.collect()}
    assert got == outcomes
    got_state = {r["device_id"]: (r["status"], r["open_pairs"]) for r in result.device_state.collect()}
    assert got_state == state
    touched = result.jobs.where(F.col("id").isin(list(counts))).collect()
    jobs = {r["id"]: (r["device_count"], r["updated_at"]) for r in touched}
    assert jobs == counts
    notes = {(r["job_id"], r["device_id"]): (r["status"], r["notes"]) for r in result.job_devices.collect()}
    for key, p in pairs.items():
        if p["status"] in ("assigned", "returned") and "notes" in p:
            assert notes[key][0] == p["status"]


def test_long_chain_of_returns_matches_sequential_model(spark):
    """Made-up log: each round asks for the previous round's job first, so every winner depends on the one before."""
    start = dt.datetime(2024, 7, 1)
    rounds = 1000
    jobs = [(j, f"J{j}", "", "t", None, "active", None, None, 0, start, start) for j in range(rounds + 1)]
    devices = [(1, "Mixer", "audio", "AUD1", "available", "", None, start, start)]
    log = []
    for j in range(1, rounds + 1):
        log += [("assign", j - 1), ("assign", j), ("return", j)]
    commands = [
        (i + 1, start + dt.timedelta(minutes=i), action, job, 1, "alice", None) for i, (action, job) in enumerate(log)
    ]
    names = ("assign_commands", "jobs", "devices", "job_devices")
    data = dict(zip(names, (commands, jobs, devices, [])))
    dicts = {n: [dict(zip(columns_of(n), r)) for r in rows] for n, rows in data.items()}
    outcomes, state, _, _ = replay_rows(dicts["jobs"], dicts["devices"], [], dicts["assign_commands"])
    result = A.replay(*[spark.createDataFrame(data[n], schema_of(n)) for n in names])
    assert {r["seq"]: (r["outcome"], r["matched"]) for r in result.decisions.collect()} == outcomes
    assert {r["device_id"]: (r["status"], r["open_pairs"]) for r in result.device_state.collect()} == state


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_assign_only_matches_model(spark, data_dir, scale):
    base = f"{data_dir}/{scale}"
    outcomes, _, _, _ = replay_model(base, actions=("assign",))
    result = A.assign_devices(*load(spark, base, *TABLES))
    got = {r["seq"]: r["outcome"] for r in result.decisions.collect()}
    assert got == {s: o for s, (o, _) in outcomes.items() if s in got}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_remove_job_devices_tidies_jobs_and_devices(spark, data_dir, scale):
    from tests.request_models import rows

    base = f"{data_dir}/{scale}"
    pairs = {(r["job_id"], r["device_id"]) for r in rows(base, "job_devices")}
    asked = {
        (c["job_id"], c["device_id"])
        for c in rows(base, "assign_commands")
        if (c["action"] or "").strip().lower() == "return"
    }
    outcome, tables = A.remove_job_devices(*load(spark, base, *TABLES))
    got = {(r["job_id"], r["device_id"]): r["removed"] for r in outcome.collect()}
    assert got == {p: p in pairs for p in asked}
    removed = {p for p in asked if p in pairs}
    kept = [r for r in rows(base, "job_devices") if (r["job_id"], r["device_id"]) not in removed]
    assert tables["job_devices"].count() == len(kept)
    open_jobs, open_devices = {}, set()
    for r in kept:
        if r["status"] == "assigned":
            open_jobs[r["job_id"]] = open_jobs.get(r["job_id"], 0) + 1
            open_devices.add(r["device_id"])
    lost_jobs = {j for j, _ in removed}
    counts = {r["id"]: r["device_count"] for r in tables["jobs"].collect()}
    for job in lost_jobs:
        if job in counts:
            assert counts[job] == open_jobs.get(job, 0)
    before = {r["id"]: r["status"] for r in rows(base, "devices")}
    after = {r["id"]: r["status"] for r in tables["devices"].collect()}
    lost_devices = {d for _, d in removed}
    for dev, status in before.items():
        freed = dev in lost_devices and status == "in_use" and dev not in open_devices
        assert after[dev] == ("available" if freed else status)


def test_removals_move_their_jobs(spark):
    """Made-up commands: the first removes an open pair of job 1, the second a returned pair of job 4, whose stored count is stale."""
    t = edge_tables(spark)
    at = dt.datetime(2024, 2, 1, 9)
    commands = spark.createDataFrame([(1, at, "return", 1, 1, None, None), (2, at, "return", 4, 4, None, None)], schema_of("assign_commands"))
    outcome, tables = A.remove_job_devices(commands, t["jobs"], t["devices"], t["job_devices"])
    assert outcome.where("removed").count() == 2
    jobs = {r["id"]: (r["device_count"], r["updated_at"]) for r in tables["jobs"].collect()}
    assert jobs[1] == (1, at) and jobs[4] == (0, at)
