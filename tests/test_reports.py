"""Report sections and assignment changes on the hand-made tables, with values worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from assetflow.operators import assignments as A
from assetflow.operators import reports as R
from assetflow.schemas import schema_of
from tests.edge_tables import edge_tables

AS_OF = "2024-01-30 12:00:00"


@pytest.fixture(scope="module")
def t(spark):
    return edge_tables(spark)


def pairs(df) -> dict:
    return {str(r[0]): r[1] for r in df.collect()}


def ids(df, column="id") -> list:
    return [r[column] for r in df.collect()]


def test_device_stats(t):
    got = R.device_stats(t["devices"], t["scans"])
    assert got["total_devices"].first()[0] == 4
    assert pairs(got["status_breakdown"]) == {"in_use": 2, "maintenance": 1, "available": 1}
    assert pairs(got["type_breakdown"]) == {"audio": 2, "lighting": 1, "video": 1}
    assert ids(got["recent_scans"], "scan_id") == [5, 4, 3, 2, 1]


def test_summary_report(t):
    got = R.summary_report(t["jobs"], t["devices"], t["scans"], AS_OF)
    assert pairs(got["job_stats"]) == {"active": 3, "completed": 1, "pending": 1}
    assert ids(got["recent_jobs"]) == [5, 4, 3, 2, 1]
    assert pairs(got["scan_activity"]) == {"2024-01-23": 1, "2024-01-29": 1, "2024-01-30": 3}


def test_daily_report(t):
    got = R.daily_report(t["jobs"], t["devices"], t["scans"], AS_OF)
    assert tuple(got["meta"].first()) == ("2024-01-30", 2, 3)
    assert ids(got["jobs"]) == [5, 4]
    assert [(r["id"], r["device_name"]) for r in got["scans"].collect()] == [(6, None), (5, "Mixer"), (4, "Mixer")]


def test_device_report(t):
    got = R.device_report(t["devices"], t["scans"], AS_OF)
    assert tuple(got["meta"].first()) == ("2023-12-31", "2024-01-30")
    assert {r["id"]: r["scan_count"] for r in got["device_usage"].collect()} == {1: 3, 2: 1, 3: 0, 4: 0}
    assert ids(got["most_active_devices"])[:2] == [1, 2]


def test_job_report(t):
    got = R.job_report(t["jobs"], AS_OF)
    assert tuple(got["meta"].first()) == ("2023-12-31", "2024-01-30", 4)
    assert ids(got["jobs"]) == [4, 3, 2, 1]
    assert {r["status"]: r["count"] for r in got["job_statistics"].collect()} == {"active": 3, "completed": 1}
    assert tuple(got["customer_statistics"].first())[:2] == ("MULLER AG", 2)


def test_returned_and_added_pairs(spark, t):
    at = dt.datetime(2024, 1, 30, 12)
    commands = spark.createDataFrame(
        [
            (1, at, "return", 1, 1, "alice", None),
            (2, at, "return", 3, 9, "alice", None),
            (3, at, "assign", 3, 4, "bob", Decimal("7.00")),
            (4, at, "assign", 3, 2, "bob", None),
        ],
        schema_of("assign_commands"),
    )
    tables = (t["jobs"], t["devices"], t["job_devices"])
    returned = A.return_devices(commands, *tables)
    assert {r["seq"]: (r["matched"], r["device_exists"]) for r in returned.decisions.collect()} == {
        1: (True, True), 2: (False, False),
    }
    assert {r["id"]: r["status"] for r in returned.job_devices.collect()} == {
        1: "returned", 2: "assigned", 3: "assigned", 4: "returned",
    }
    assert {r["id"]: r["status"] for r in returned.devices.collect()}[1] == "available"
    assert {r["id"]: (r["device_count"], r["updated_at"]) for r in returned.jobs.collect()}[1] == (1, at)
    added = A.added_pairs(A.assign_devices(commands, *tables)).collect()
    assert [tuple(r) for r in added] == [(3, 4, Decimal("7.00"), "assigned", at, "Assigned by bob")]
