"""The plan of coming bookings keeps its promises: checked pair by pair, on given and made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from assetflow.operators.booking_plan import booking_plan
from assetflow.plans.common import load
from assetflow.plans.products import run_booking_plan
from assetflow.schemas import schema_of

TODAY = dt.date(2024, 7, 1)


def broken_promises(plan, job_devices, jobs, devices):
    """All ways in which the planned rows differ from what the plan promises; names are compared as written."""
    jobs, devices = {j.id: j for j in jobs}, {d.id: d for d in devices}
    days = {}
    for p in job_devices:
        job = jobs.get(p.job_id)
        if p.status != "assigned" or p.device_id not in devices or job is None or job.status in ("completed", "cancelled"):
            continue
        first = job.startDate.date() if job.startDate else dt.date.min
        last = job.endDate.date() if job.endDate else dt.date.max
        if last >= max(TODAY, first):
            days[p.id] = (first, last)
    rows = {r.pair_id: r for r in plan}
    wrong = [("rows", set(rows) ^ set(days))] if set(rows) != set(days) or len(plan) != len(rows) else []
    share = lambda a, b: a != b and days[a][0] <= days[b][1] and days[b][0] <= days[a][1]
    usable = defaultdict(set)
    for d in devices.values():
        if d.status not in ("maintenance", "retired"):
            usable[d.name.rstrip().lower()].add(d.id)
    booked, planned = defaultdict(list), defaultdict(list)
    for r in plan:
        booked[r.booked_device].append(r.pair_id)
        planned[r.planned_device].append(r.pair_id)
    for r in plan:
        choice = usable[devices[r.booked_device].name.rstrip().lower()]
        alone = not any(share(r.pair_id, o) for o in booked[r.booked_device])
        if alone and r.booked_device in choice and r.planned_device != r.booked_device:
            wrong.append(("not kept", r))
        if r.planned_device is None:
            if not all(any(share(r.pair_id, o) for o in planned[d]) for d in choice):
                wrong.append(("left without", r))
        elif r.planned_device not in choice or any(share(r.pair_id, o) for o in planned[r.planned_device]):
            wrong.append(("promised twice", r))
    return wrong


@pytest.mark.parametrize("cell_devices", [1000, 2])
def test_made_up_bookings(spark, cell_devices):
    rng = random.Random(7)
    day = lambda: rng.choice([None, *[dt.datetime(2024, 6, 25) + dt.timedelta(days=rng.randrange(30), hours=9)] * 8])
    status = lambda *s: rng.choice(s)
    jobs = [(i, day(), day(), status("pending", "active", None, "completed")) for i in range(60)]
    devices = [(i, rng.choice(["Mixer", "mixer ", "Lamp"]), status("available", "in_use", None, "retired")) for i in range(14)]
    pairs = [(k, rng.randrange(62), rng.randrange(15), status("assigned", "assigned", "returned", None)) for k in range(150)]
    tables = [
        spark.createDataFrame(pairs, "id long, job_id long, device_id long, status string"),
        spark.createDataFrame(jobs, "id long, startDate timestamp_ntz, endDate timestamp_ntz, status string"),
        spark.createDataFrame(devices, "id long, name string, status string"),
    ]
    plan = booking_plan(*tables, TODAY, cell_devices).collect()
    assert any(r.planned_device is None for r in plan) and any(r.planned_device not in (None, r.booked_device) for r in plan)
    assert broken_promises(plan, *[t.collect() for t in tables]) == []


def test_given_bookings(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    plan = run_booking_plan(spark, base).collect()
    assert plan and broken_promises(plan, *[t.collect() for t in load(spark, base, "job_devices", "jobs", "devices")]) == []


def test_without_bookings(spark):
    tables = [spark.createDataFrame([], schema_of(name)) for name in ("job_devices", "jobs", "devices")]
    assert booking_plan(*tables, TODAY).collect() == []
