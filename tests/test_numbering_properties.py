"""Random job-create logs: booking numbers and ids equal applying requests one by one."""

from __future__ import annotations

import datetime as dt
import json

from hypothesis import HealthCheck, example, given, settings
from hypothesis import strategies as st

from assetflow.operators import changes as CH
from assetflow.schemas import schema_of
from tests.request_models import create_jobs_rows

DAYS = (dt.date(2024, 7, 1), dt.date(2024, 7, 2))


def _number(day: dt.date, n: int) -> str:
    return "JOB" + day.strftime("%Y%m%d") + f"{n:03d}"


# Made-up requests: titles may be missing, and given numbers often hit the days' own sequences.
request = st.tuples(
    st.integers(0, 1),
    st.sampled_from(["ok", "ok", "ok", "no-title"]),
    st.one_of(st.none(), st.just(""), st.tuples(st.integers(0, 1), st.integers(1, 6))),
)
stored_number = st.tuples(st.integers(0, 1), st.integers(1, 6), st.booleans())


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(requests=st.lists(request, min_size=1, max_size=14), stored=st.lists(stored_number, max_size=4))
@example(
    # A request on one day names a number generated earlier on the next day; its rejection keeps
    # its own day's count, so the numbers handed out later that day do not shift.
    requests=[(0, "ok", None)] * 7 + [(1, "ok", ""), (0, "ok", (1, 1)), (0, "ok", None), (0, "ok", ""), (0, "ok", None)],
    stored=[(1, 6, False), (0, 1, False), (1, 2, False)],
)
def test_random_create_logs_match_one_by_one(spark, requests, stored):
    jobs = []
    seen = set()
    for i, (d, n, same_day) in enumerate(stored):
        number = _number(DAYS[d], n)
        if number in seen:
            continue
        seen.add(number)
        created = dt.datetime.combine(DAYS[d] if same_day else DAYS[d] - dt.timedelta(days=3), dt.time(6))
        jobs.append((i + 1, number, "", "t", None, "active", None, None, 0, created, None))
    rows = []
    for i, (d, kind, own) in enumerate(requests):
        body = {} if kind == "no-title" else {"title": f"t{i}"}
        if own == "":
            body["jobID"] = ""
        elif isinstance(own, tuple):
            body["jobID"] = _number(DAYS[own[0]], own[1])
        ts = dt.datetime.combine(DAYS[d], dt.time(8)) + dt.timedelta(minutes=i)
        rows.append((i + 1, ts, "job", "create", None, json.dumps(body)))
    jobs_df = spark.createDataFrame(jobs, schema_of("jobs"))
    changes_df = spark.createDataFrame(rows, schema_of("change_requests"))
    want = create_jobs_rows(
        [dict(zip(schema_of("jobs").fieldNames(), r)) for r in jobs],
        [dict(zip(schema_of("change_requests").fieldNames(), r)) for r in rows],
    )
    got = CH.create_jobs(changes_df, jobs_df).outcome.collect()
    assert {r["seq"]: (r["accepted"], r["id"], r["jobID"]) for r in got} == want
