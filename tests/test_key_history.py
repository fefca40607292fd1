"""Booking numbers and barcodes over time equal a log applied one by one, with keys freed and given out again."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest

from assetflow.operators import changes as CH
from assetflow.operators.lifetimes import HeldNumbers
from assetflow.plans import changes as plans
from assetflow.plans.common import requests_of
from assetflow.schemas import schema_of
from tests import request_models as RM


def history_model(stored: list[dict], requests: list[dict], entity: str) -> set[tuple]:
    """(id, key, created_seq, deleted_seq) of every row ever present."""
    key = "jobID" if entity == "job" else "barcode"
    present, ever = {}, {}
    for r in stored:
        present[r["id"]] = (RM.code(r[key]), r["created_at"] and r["created_at"].date())
        ever[r["id"]] = [r[key], None, None]
    highest = max(present, default=0)
    for r in sorted(requests, key=lambda r: r["seq"]):
        if r["entity"] != entity or r["op"] not in ("create", "delete"):
            continue
        if r["op"] == "delete":
            if r["target_id"] in present:
                del present[r["target_id"]]
                ever[r["target_id"]][2] = r["seq"]
            continue
        body, day = RM.parse(r["body"]), r["ts"].date()
        if not (RM.job_create_valid if entity == "job" else RM.device_create_valid)(body):
            continue
        number = body.get(key)
        if not number:
            number = f"JOB{day:%Y%m%d}{sum(d == day for _, d in present.values()) + 1:03d}"
        if RM.code(number) in {k for k, _ in present.values()}:
            continue
        highest += 1
        present[highest] = (RM.code(number), day)
        ever[highest] = [number, r["seq"], None]
    return {(i, *row) for i, row in ever.items()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_given_tables(spark, data_dir, scale):
    base = f"{data_dir}/{scale}"
    requests = RM.rows(base, "change_requests")
    for run, table, entity in ((plans.run_booking_number_history, "jobs", "job"), (plans.run_barcode_history, "devices", "device")):
        assert set(map(tuple, run(spark, base).collect())) == history_model(RM.rows(base, table), requests, entity)


@pytest.mark.parametrize("seed", range(4))
def test_made_up_logs_that_reuse_keys(spark, seed):
    rng = random.Random(seed)
    days = [dt.datetime(2024, 7, d, 8) for d in (1, 2, 3)]
    jobs, devices = [], []
    for i in range(1, 13):
        day = rng.choice(days)
        number = rng.choice([f"JOB{day:%Y%m%d}{rng.randrange(1, 9):03d}", f"X-{i % 4}"])
        jobs.append((i, number, "", "t", None, "active", None, None, 0, rng.choice([day, day, None]), None))
        devices.append((i, "d", "audio", f"B{i}", "available", "", None, None, None))
    requests = []
    for seq in range(1, 260):
        day = rng.choice(days)
        entity = rng.choice(["job", "device"])
        if rng.random() < 0.4:
            requests.append((seq, day, entity, "delete", rng.choice([None, rng.randrange(1, 13), rng.randrange(1, 70)]), None))
            continue
        if entity == "device":
            body = {"name": "d", "barcode": rng.choice(["b1", "B2 ", "new", "NEW", f"c{rng.randrange(9)}"])}
        else:
            other = rng.choice(days)
            named = rng.choice([f"job{other:%Y%m%d}{rng.randrange(1, 12):03d}", f"x-{rng.randrange(5)} ", "JOB20240701"])
            body = {"title": "t"} | ({"jobID": named} if rng.random() < (0.3, 0.3, 0.05, 0.7)[seed] else {})
        requests.append((seq, day, entity, "create", None, json.dumps(body)))
    log = spark.createDataFrame(requests, schema_of("change_requests"))
    asked = [dict(zip(schema_of("change_requests").fieldNames(), r)) for r in requests]
    for rows, table, entity, create, key in (
        (jobs, "jobs", "job", CH.create_jobs, "jobID"), (devices, "devices", "device", CH.create_devices, "barcode"),
    ):
        stored = spark.createDataFrame(rows, schema_of(table))
        deletes = requests_of(log, entity, "delete")
        got = CH.key_history(stored, deletes, create(log, stored, deletes), key).collect()
        want = history_model([dict(zip(schema_of(table).fieldNames(), r)) for r in rows], asked, entity)
        assert len(got) == len(want) and set(map(tuple, got)) == want


def test_held_numbers():
    held = HeldNumbers()
    held.add(4, 9)
    assert held.free_after(0) == 3 and held.free_after(3) == 0 and held.free_after(5) == 0
    held.remove(6)
    assert 6 not in held and 5 in held and 7 in held and held.free_after(5) == 1
    for number in (4, 5, 7, 8, 9):
        held.remove(number)
    assert held.free_after(0) > 10**9 and not held.starts


def test_a_busy_day_is_read_as_runs(spark, monkeypatch):
    """20,000 creates of one day with one number taken: few events are read in order."""
    from assetflow.operators import lifetimes

    day = dt.datetime(2024, 7, 1, 8)
    jobs = spark.createDataFrame([(1, "JOB2024070115000", "", "t", None, "active", None, None, 0, None, None)], schema_of("jobs"))
    log = spark.range(1, 20_001).selectExpr("id AS seq", f"TIMESTAMP_NTZ '{day}' AS ts", "'job' AS entity", "'create' AS op", "CAST(NULL AS BIGINT) AS target_id", "'{\"title\": \"t\"}' AS body")
    read = spark.sparkContext.accumulator(0)
    real = lifetimes.number_days

    def counting(events):
        read.add(len(events))
        return real(events)

    monkeypatch.setattr(lifetimes, "number_days", counting)
    outcome = CH.create_jobs(log, jobs).outcome
    assert outcome.where("accepted").count() == 14_999
    assert outcome.where("accepted").selectExpr("max_by(jobID, seq)").first()[0] == "JOB2024070114999"
    assert read.value <= 4
