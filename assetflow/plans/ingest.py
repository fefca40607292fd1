"""Ingest jobs: apply request logs to the stored tables and publish consistent new versions.

Each job keeps its own snapshot store under the session's output folder, keyed
by the input folder.  A version is committed only after all of its tables are
written, so readers never see a half-applied batch, and each job records the
requests it has applied so that a rerun over the same input changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assetflow.config import materialize, new_run_dir
from assetflow.functions.sizing import sized_broadcast
from assetflow.operators import changes as CH
from assetflow.operators import quality as Q
from assetflow.operators import scans as S
from assetflow.operators.constraints import highest_id
from assetflow.operators.timeline import device_changes, job_changes, setting_changes
from assetflow.plans.common import job_dir, load
from assetflow.sources.snapshots import SnapshotStore, write_all

INGEST_LOG_SCHEMA = "seq bigint, outcome string, device_id bigint, job_id bigint"


def store_for(spark: SparkSession, job: str, base: str) -> SnapshotStore:
    return SnapshotStore(spark, job_dir(spark, job, base))


def not_applied(requests: DataFrame, applied: DataFrame) -> DataFrame:
    """The requests whose seq the record ``applied`` does not hold.

    Only the part of the record within the requests' range of seq is read, so a delivery of new requests costs the same
    however many came before.
    """
    low, high = requests.agg(F.min("seq"), F.max("seq")).first()
    if low is None:
        return requests
    known = applied.where(F.col("seq").between(low, high)).select("seq")
    return requests.join(sized_broadcast(known), "seq", "left_anti").select(*requests.columns)


def ingest_scans(spark: SparkSession, store: SnapshotStore, requests, devices, jobs, base_scans) -> DataFrame:
    """Apply scan requests not applied before; publish new scans, devices and the ingest log together."""
    previous = store.latest()
    log = store.read_appended("ingest_log", INGEST_LOG_SCHEMA)
    if previous is not None:
        devices = store.read("devices", previous)
        highest = store.read("highest_scan_id", previous)
    else:
        # Only the first run reads the whole log's ids; later runs keep the high-water mark.
        highest = highest_id(base_scans)
    fresh = not_applied(requests, log)
    decisions = materialize(S.classify_scan_requests(fresh, devices, jobs))
    new_scans = materialize(S.scans_from_decisions(decisions, None, highest=highest))
    bodies = fresh.distinct().select("seq", "body")
    quarantine = decisions.where(F.col("outcome") == "rejected").select("seq", "ts", "reason").join(bodies, "seq")
    store.publish(
        {
            "devices": S.update_last_scan(devices, new_scans),
            "quarantine": quarantine,
            "highest_scan_id": highest_id(new_scans.select("id").unionByName(highest.select(F.col("highest").alias("id")))),
        },
        appended={"scans": new_scans, "ingest_log": decisions.select("seq", "outcome", "device_id", "job_id").sort("seq")},
    )
    return store.read_appended("ingest_log", INGEST_LOG_SCHEMA)


def run_scan_ingest(spark: SparkSession, base: str) -> DataFrame:
    requests, devices, jobs, scans = load(spark, base, "scan_requests", "devices", "jobs", "scans")
    return ingest_scans(spark, store_for(spark, "scan_ingest", base), requests, devices, jobs, scans)


def published_scans(spark: SparkSession, job: str, base: str) -> DataFrame:
    """The whole scan log after the last run of a change ingest.

    Such a run rewrites only the days on which a deleted job or device was scanned; they stand in place of the stored ones.
    """
    (scans,) = load(spark, base, "scans")
    return CH.current_scans(scans, store_for(spark, job, base).read("rewritten_scan_days"))


def _publish_changes(spark: SparkSession, job: str, base: str, tables: dict[str, DataFrame], outcome: DataFrame) -> DataFrame:
    outcome = materialize(outcome)
    store = store_for(spark, job, base)
    rejected = outcome.where(~F.col("accepted")).select("seq", "ts", "reason")
    version = store.publish({**tables, "outcome": outcome.drop("ts"), "rejected": rejected})
    return store.read("outcome", version)


def run_job_change_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Apply job creates, updates and deletes in seq order; publish jobs, job_devices and the scans they change.

    An update or delete applies only to a job that is present at its seq, and a deleted job's number is free again.  Deletes
    remove the job with its assignments and detach its scans (``published_scans`` reads the whole log).  Returns one row per
    request: seq, entity, op, accepted, reason.
    """
    changes, jobs, job_devices, scans = load(spark, base, "change_requests", "jobs", "job_devices", "scans")
    applied = job_changes(changes, jobs)
    gone = materialize(applied.gone("job_id"))
    tables = {
        "jobs": applied.present,
        "job_devices": job_devices.join(sized_broadcast(gone), "job_id", "left_anti").select(*job_devices.columns),
        "rewritten_scan_days": CH.detached_days(scans, detached_jobs=gone),
    }
    return _publish_changes(spark, "job_change_ingest", base, tables, applied.outcome)


def run_device_change_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Apply device creates and deletes and setting updates; publish devices, settings and cascaded tables.

    A delete removes only a device that is present at its seq, and frees its barcode for later requests.  Scans are
    published as by ``run_job_change_ingest``.
    """
    changes, devices, job_devices, log_table, scans, settings = load(
        spark, base, "change_requests", "devices", "job_devices", "maintenance_log", "scans", "settings"
    )
    applied = device_changes(changes, devices)
    new_settings, setting_outcome = setting_changes(changes, settings)
    gone = materialize(applied.gone("device_id"))
    tables = {
        "devices": applied.present,
        "settings": new_settings,
        **{
            name: table.join(sized_broadcast(gone), "device_id", "left_anti").select(*table.columns)
            for name, table in (("job_devices", job_devices), ("maintenance_log", log_table))
        },
        "rewritten_scan_days": CH.detached_days(scans, detached_devices=gone),
    }
    return _publish_changes(spark, "device_change_ingest", base, tables, applied.outcome.unionByName(setting_outcome))


VALIDATED_TABLES = ("jobs", "devices", "scans", "job_devices", "maintenance_log", "settings")


def run_table_load_validate(spark: SparkSession, base: str) -> DataFrame:
    """List rule violations of the base tables; write clean snapshots and the quarantined rows."""
    tables = dict(zip(VALIDATED_TABLES, load(spark, base, *VALIDATED_TABLES)))
    violations = materialize(Q.rule_violations(tables))
    out = new_run_dir(spark, "table_load_validate")
    writes = [(violations, f"{out}/quarantine_rules")]
    for name, df in tables.items():
        bad = violations.where(F.col("table_name") == name).groupBy("row_id").agg(
            F.collect_set(F.concat_ws(":", "column_name", "rule")).alias("rules")
        )
        writes.append((Q.clean_rows(df, name, violations), f"{out}/clean/{name}"))
        writes.append((df.join(bad.withColumnRenamed("row_id", "id"), "id"), f"{out}/quarantine/{name}"))
    write_all(writes)
    return spark.read.parquet(f"{out}/quarantine_rules")
