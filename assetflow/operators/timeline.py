"""All request logs applied to one set of tables, on one timeline.

Within a log, ``seq`` gives the order.  Requests of different logs meet by their times: a command or a scan
finds a job, a device or a barcode if that was present at its ``ts``.  So a device can be assigned to a job that was created in
the same log, and a scan of a reused label finds the device that had the label then.

Rows that were ever present carry ``since`` and ``until`` (times, NULL where open) until everything is applied.  Only then
do deletes take effect on what depends on the deleted rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assetflow.config import materialize
from assetflow.functions.sizing import sized_broadcast
from assetflow.operators.assignments import replay
from assetflow.operators.base import distinct_scans, left_join_nullable_key
from assetflow.operators.changes import Change, create_devices, create_jobs, detach_scans, update_jobs, update_settings
from assetflow.operators.lifetimes import NEVER, stored_rows
from assetflow.operators.scans import classify_scan_requests, scans_from_decisions, update_last_scan

OUTCOME = ("seq", "ts", "entity", "op", "accepted", "reason")


@dataclass
class EntityChanges:
    """``rows``: every job or device ever present, with since, until and gone (it is deleted); ``outcome``: one row per request."""

    rows: DataFrame
    outcome: DataFrame

    @property
    def present(self) -> DataFrame:
        return self.rows.where(~F.col("gone")).drop("since", "until", "gone")

    def gone(self, alias: str = "id") -> DataFrame:
        return self.rows.where("gone").select(F.col("id").alias(alias))


def _entity_changes(changes: DataFrame, stored: DataFrame, entity: str, created: Change, deletes: DataFrame) -> EntityChanges:
    old = stored_rows(stored.select("id"), deletes).select("id", F.lit(None).cast("long").alias("born"), "until")
    spans = materialize(old.unionByName(created.lifetimes.select("id", F.col("seq").alias("born"), "until")))
    rows, refused = created.tables[entity + "s"], created.rejected.select("seq", "ts", F.lit("create").alias("op"), "reason")
    if entity == "job":
        asked = changes.where((F.col("entity") == "job") & (F.col("op") == "update"))
        timed = left_join_nullable_key(asked, sized_broadcast(spans.withColumnRenamed("id", "target_id")), "target_id", ["born", "until"])
        there = F.coalesce((F.col("seq") < F.col("until")) & F.coalesce(F.col("born") < F.col("seq"), F.lit(True)), F.lit(False))
        updated = update_jobs(timed.where(there).select(*changes.columns), rows)
        rows = updated.tables["jobs"]
        absent = timed.where(~there).select("seq", "ts", F.lit("job does not exist at this point").alias("reason"))
        refused = refused.unionByName(updated.rejected.unionByName(absent).withColumn("op", F.lit("update")))
    hits = spans.where(F.col("until") < NEVER).select(F.col("until").alias("seq"), F.lit(True).alias("hit"))
    missed = deletes.join(sized_broadcast(hits), "seq", "left").where(F.col("hit").isNull())
    refused = refused.unionByName(
        missed.select("seq", "ts", F.lit("delete").alias("op"), F.lit(f"{entity} does not exist at this point").alias("reason"))
    )
    known = ("create", "update", "delete") if entity == "job" else ("create", "delete")
    own = changes.where((F.col("entity") == entity) & F.col("op").isin(*known))
    outcome = own.join(sized_broadcast(materialize(refused.select("seq", "reason"))), "seq", "left")
    times = own.select("seq", "ts")
    born, end = (times.select(F.col("seq").alias(c), F.col("ts").alias(t)) for c, t in (("born", "since"), ("died", "end")))
    spans = spans.withColumn("died", F.when(F.col("until") < NEVER, F.col("until"))).drop("until")
    spans = left_join_nullable_key(left_join_nullable_key(spans, born, "born", ["since"]), end, "died", ["end"])
    # The times of a log may lag behind its order, but no row ends before it begins.
    spans = spans.select("id", "since", F.when(F.col("end").isNotNull(), F.greatest("since", "end")).alias("until"), F.col("died").isNotNull().alias("gone"))
    return EntityChanges(
        materialize(rows.join(spans, "id")), outcome.withColumn("accepted", F.col("reason").isNull()).select(*OUTCOME)
    )


def job_changes(changes: DataFrame, jobs: DataFrame) -> EntityChanges:
    """Apply job creates, updates and deletes in ``seq`` order; freed booking numbers can be given out again."""
    deletes = changes.where((F.col("entity") == "job") & (F.col("op") == "delete"))
    return _entity_changes(changes, jobs, "job", create_jobs(changes, jobs, deletes), deletes)


def device_changes(changes: DataFrame, devices: DataFrame) -> EntityChanges:
    """Apply device creates and deletes in ``seq`` order; freed barcodes can be used again."""
    deletes = changes.where((F.col("entity") == "device") & (F.col("op") == "delete"))
    return _entity_changes(changes, devices, "device", create_devices(changes, devices, deletes), deletes)


def setting_changes(changes: DataFrame, settings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """New settings, and one row per setting update with its outcome."""
    change = update_settings(changes, settings)
    own = changes.where((F.col("entity") == "setting") & (F.col("op") == "update"))
    outcome = own.join(sized_broadcast(change.rejected.select("seq", "reason").distinct()), "seq", "left")
    return change.tables["settings"], outcome.withColumn("accepted", F.col("reason").isNull()).select(*OUTCOME)


def _job_counts(jobs: DataFrame, patched: DataFrame, applied: DataFrame, pairs: DataFrame, devices: DataFrame) -> DataFrame:
    """Jobs with device_count recounted by the last command that names them, unless a later patch sets it."""
    last = applied.groupBy(F.col("job_id").alias("id")).agg(F.max("ts").alias("_command"))
    ends = devices.where("gone").select(F.col("id").alias("device_id"), F.col("until").alias("_end"))
    held = (
        pairs.where(F.col("status") == "assigned")
        .join(sized_broadcast(ends), "device_id", "left")
        .join(last.withColumnRenamed("id", "job_id"), "job_id")
        .where(F.col("_end").isNull() | (F.col("_end") > F.col("_command")))
        .groupBy(F.col("job_id").alias("id"))
        .agg(F.count(F.lit(1)).cast("int").alias("_count"))
    )
    counted = jobs.join(last, "id", "left").join(held, "id", "left").join(patched, "id", "left")
    recount = F.col("_command").isNotNull() & F.coalesce(F.col("_command") >= F.col("_patch"), F.lit(True))
    values = {
        "device_count": F.when(recount, F.coalesce("_count", F.lit(0))).otherwise(F.col("device_count")),
        "updated_at": F.greatest("updated_at", "_command"),
    }
    return counted.select(*[values.get(c, F.col(c)).alias(c) for c in jobs.columns])


def apply_requests(
    tables: dict[str, DataFrame], changes: DataFrame, commands: DataFrame, scan_requests: DataFrame
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Apply change requests, assignment commands and scan requests to the tables.

    ``tables`` holds jobs, devices, job_devices, maintenance_log, settings and highest_scan_id (one row).  Returns the
    new ones, with ``scans`` (new scans only) and ``gone`` (entity, id of deleted rows), and the outcome of every request:
    log, seq, ts, entity, op, accepted, reason.  A job's and a device's ``updated_at`` is the time of the last applied
    request that names it.
    """
    jobs, devices = job_changes(changes, tables["jobs"]), device_changes(changes, tables["devices"])
    settings, setting_outcome = setting_changes(changes, tables["settings"])

    played = replay(commands, jobs.rows, devices.rows, tables["job_devices"])
    applied = played.decisions.where(F.col("job_exists") & F.col("outcome").isin("assigned", "returned"))
    accepted = jobs.outcome.where((F.col("op") == "update") & F.col("accepted")).select("seq")
    patches = changes.join(accepted, "seq", "left_semi").where(F.try_variant_get(F.try_parse_json("body"), "$.device_count", "variant").isNotNull())
    patched = patches.groupBy(F.col("target_id").alias("id")).agg(F.max_by("ts", "seq").alias("_patch"))
    new_jobs = _job_counts(jobs.rows, patched, applied, played.job_devices, devices.rows)
    pairs = played.job_devices
    for column, entity in (("job_id", jobs), ("device_id", devices)):
        pairs = pairs.join(sized_broadcast(entity.gone(column)), column, "left_anti")

    decisions = materialize(classify_scan_requests(scan_requests, devices.rows, jobs.rows))
    found = materialize(scans_from_decisions(decisions, None, highest=tables["highest_scan_id"]))
    new_devices = update_last_scan(played.devices.where(~F.col("gone")).drop("since", "until", "gone"), found)
    highest = found.agg(F.max("id").alias("highest")).unionByName(tables["highest_scan_id"]).agg(F.max("highest").alias("highest"))

    def outcomes(frame: DataFrame, log: str) -> DataFrame:
        return frame.select(F.lit(log).alias("log"), *OUTCOME)

    command_outcome = played.decisions.select(
        "seq", "ts", F.lit("job_device").alias("entity"), F.col("act").alias("op"), (F.col("outcome") != "rejected").alias("accepted"), "reason"
    )
    scan_outcome = decisions.select(
        "seq", "ts", F.lit("scan").alias("entity"), F.lit("create").alias("op"), (F.col("outcome") != "rejected").alias("accepted"), "reason"
    )
    outcome = (
        outcomes(jobs.outcome.unionByName(devices.outcome).unionByName(setting_outcome), "change_requests")
        .unionByName(outcomes(command_outcome, "assign_commands"))
        .unionByName(outcomes(scan_outcome, "scan_requests"))
    )
    gone = jobs.gone().withColumn("entity", F.lit("job")).unionByName(devices.gone().withColumn("entity", F.lit("device")))
    return {
        "jobs": new_jobs.where(~F.col("gone")).drop("since", "until", "gone"),
        "devices": new_devices,
        "job_devices": pairs.select(*tables["job_devices"].columns),
        "maintenance_log": tables["maintenance_log"].join(sized_broadcast(devices.gone("device_id")), "device_id", "left_anti").select(
            *tables["maintenance_log"].columns
        ),
        "settings": settings,
        "highest_scan_id": highest,
        "scans": found,
        "gone": gone,
    }, outcome


def whole_scan_log(stored: DataFrame, added: DataFrame, gone: DataFrame) -> DataFrame:
    """Stored and added scans as one log, each once, without references to deleted jobs and devices."""
    ids = {e: gone.where(F.col("entity") == e).select(F.col("id").alias(e + "_id")) for e in ("job", "device")}
    return detach_scans(distinct_scans(stored.unionByName(added)), ids["job"], ids["device"])
