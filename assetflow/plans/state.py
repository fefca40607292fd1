"""One current state of all tables, kept up to date from the request logs.

The first run starts from the stored tables, every later one from the last committed version.  Each version records the
requests it applied, so requests that are delivered again change nothing, and its audit rows join one trail.  Other jobs read the
state with ``load_current``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assetflow.config import materialize
from assetflow.operators.changes import audit_changes
from assetflow.operators.constraints import highest_id
from assetflow.operators.timeline import apply_requests, whole_scan_log
from assetflow.plans.common import job_dir, load
from assetflow.plans.ingest import not_applied
from assetflow.schemas import schema_of
from assetflow.sources.snapshots import SnapshotStore

LOGS = ("change_requests", "assign_commands", "scan_requests")
TABLES = ("jobs", "devices", "job_devices", "maintenance_log", "settings")
OUTCOME_SCHEMA = "log string, seq bigint, ts timestamp_ntz, entity string, op string, accepted boolean, reason string"
AUDIT_SCHEMA = (
    "table_name string, record_id bigint, action string, old_values string, new_values string, changed_by string, changed_at timestamp_ntz"
)
GONE_SCHEMA = "entity string, id bigint"


def state_store(spark: SparkSession, base: str) -> SnapshotStore:
    return SnapshotStore(spark, job_dir(spark, "current_state", base))


def load_current(spark: SparkSession, base: str, *names: str) -> list[DataFrame]:
    """Tables as all applied requests left them; the stored tables before the first run.

    Scans are the whole log: stored and new ones, without references to deleted jobs and devices.
    """
    store = state_store(spark, base)
    version = store.latest()
    if version is None:
        return load(spark, base, *names)
    tables = []
    for name in names:
        if name == "scans":
            (stored,) = load(spark, base, "scans")
            tables.append(whole_scan_log(stored, store.read_appended("scans", schema_of("scans")), store.read_appended("gone", GONE_SCHEMA)))
        else:
            tables.append(store.read(name, version) if name in TABLES else load(spark, base, name)[0])
    return tables


def update_state(spark: SparkSession, base: str, requests: dict[str, DataFrame]) -> DataFrame:
    """Apply the requests not applied before and commit a new version; returns the record of all applied requests."""
    store = state_store(spark, base)
    version = store.latest()
    applied = store.read_appended("outcome", OUTCOME_SCHEMA)
    fresh = {log: materialize(not_applied(requests[log], applied.where(F.col("log") == log))) for log in LOGS}
    if all(frame.isEmpty() for frame in fresh.values()):
        return applied
    before = dict(zip(TABLES, load_current(spark, base, *TABLES), strict=True))
    highest = materialize(highest_id(load(spark, base, "scans")[0])) if version is None else store.read("highest_scan_id", version)
    after, outcome = apply_requests(before | {"highest_scan_id": highest}, *fresh.values())
    outcome = materialize(outcome)
    after = {name: materialize(frame) for name, frame in after.items()}
    last = outcome.agg(F.max("ts")).first()[0]
    audit = [audit_changes(before[name], after[name], name, "requests", last) for name in TABLES]
    store.publish(
        {name: after[name] for name in (*TABLES, "highest_scan_id")},
        appended={
            "scans": after["scans"],
            "gone": after["gone"].select("entity", "id"),
            "outcome": outcome.sort("log", "seq"),
            "audit": reduce(DataFrame.unionByName, audit),
        },
    )
    return store.read_appended("outcome", OUTCOME_SCHEMA)


def run_current_state(spark: SparkSession, base: str) -> DataFrame:
    """Bring the current state up to date; returns what became of every request."""
    return update_state(spark, base, dict(zip(LOGS, load(spark, base, *LOGS), strict=True)))
