"""Random command logs: the parallel replay equals applying commands one by one."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import assetflow.functions.ranking as ranking
from assetflow.operators import assignments as A
from assetflow.schemas import schema_of
from tests.sequential_model import replay_rows

T0 = dt.datetime(2024, 7, 1)

# Small id ranges make repeated pairs, returns of unknown pairs and re-assigns after returns likely.
command = st.tuples(
    st.sampled_from(["assign", "return", "Assign ", " RETURN", "swap"]),
    st.one_of(st.none(), st.integers(1, 4)),
    st.one_of(st.none(), st.integers(1, 4)),
    st.sampled_from(["alice", "bob", None]),
)
device_status = st.sampled_from(["available", "in_use", "maintenance", None])


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    commands=st.lists(command, min_size=1, max_size=30),
    statuses=st.lists(device_status, min_size=3, max_size=3),
    stored=st.lists(st.tuples(st.integers(1, 4), st.integers(1, 4), st.sampled_from(["assigned", "returned", None])), max_size=4),
    copies=st.lists(st.integers(0, 29), max_size=3),
)
def test_random_logs_match_one_by_one(spark, monkeypatch, commands, statuses, stored, copies):
    monkeypatch.setattr(ranking, "DEFAULT_BUCKET_WIDTH", 4)
    jobs = [(j, f"J{j}", "", "t", None, "active", None, None, 0, T0, T0) for j in (1, 2, 3)]
    devices = [(d, f"D{d}", "audio", f"B{d}", statuses[d - 1], "", None, T0, T0) for d in (1, 2, 3)]
    unique_pairs = {(j, d): s for j, d, s in stored}
    pairs = [(i + 1, j, d, T0, None, s, None, None) for i, ((j, d), s) in enumerate(sorted(unique_pairs.items()))]
    log = [(i + 1, T0 + dt.timedelta(minutes=i), a, j, d, actor, None) for i, (a, j, d, actor) in enumerate(commands)]
    log += [log[i] for i in copies if i < len(log)]  # redelivered copies share their seq

    names = ("jobs", "devices", "job_devices", "assign_commands")
    frames = [spark.createDataFrame(rows, schema_of(n)) for rows, n in zip((jobs, devices, pairs, log), names)]
    result = A.replay(frames[3], frames[0], frames[1], frames[2])

    def as_dicts(rows, name):
        cols = [f.name for f in schema_of(name).fields]
        return [dict(zip(cols, r)) for r in rows]

    outcomes, state, counts, _ = replay_rows(
        as_dicts(jobs, "jobs"), as_dicts(devices, "devices"), as_dicts(pairs, "job_devices"), as_dicts(log, "assign_commands")
    )
    assert {r["seq"]: (r["outcome"], r["matched"]) for r in result.decisions.collect()} == outcomes
    assert {r["device_id"]: (r["status"], r["open_pairs"]) for r in result.device_state.collect()} == state
    got_counts = {r["id"]: (r["device_count"], r["updated_at"]) for r in result.jobs.collect() if r["id"] in counts}
    assert got_counts == counts
