"""Create, update and delete requests applied to table snapshots.

Each operator takes snapshots and a request log (``seq`` gives arrival order,
``ts`` the request time) and returns a ``Change``: the per-request outcome,
the new snapshots of the tables it touched, and the rejected requests with a
reason.  Results equal applying the requests one by one in ``seq`` order.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assetflow.config import materialize
from assetflow.functions import json_fields as J
from assetflow.functions.sizing import sized_broadcast
from assetflow.functions.text import code_key
from assetflow.operators.base import left_join_nullable_key, scan_day
from assetflow.operators.constraints import (
    DEVICE_FIELDS,
    JOB_FIELDS,
    device_create_reason,
    device_create_requests,
    highest_id,
    job_create_reason,
    next_ids,
)
from assetflow.operators.lifetimes import NEVER, free_keys, number_jobs, settle, stored_rows
from assetflow.schemas import DEVICE_DEFAULTS, JOB_DEFAULTS, JOB_STATUSES, LENGTH_LIMITS, columns_of
from assetflow.sources.requests import with_body


@dataclass
class Change:
    outcome: DataFrame
    tables: dict[str, DataFrame] = field(default_factory=dict)
    rejected: DataFrame | None = None
    lifetimes: DataFrame | None = None


def _text_or_default(v: Column, key: str, default) -> Column:
    """Absent key: the default.  Present: its value as text (an explicit null stays null)."""
    return F.when(J.is_present(v, key), F.try_variant_get(v, f"$.{key}", "string")).otherwise(F.lit(default))


# ---------------------------------------------------------------- devices


def no_deletes(change_requests: DataFrame) -> DataFrame:
    return change_requests.select("seq", "target_id").limit(0)


def create_devices(change_requests: DataFrame, devices: DataFrame, deletes: DataFrame | None = None) -> Change:
    """Validate, default and append device create requests, rejecting barcodes that a present device has.

    With ``deletes`` (requests of the same log), a deleted device's barcode is free again for requests sent after
    its delete.  ``lifetimes`` of the change then tells when each new device was created and deleted.
    """
    v = F.col("_v")
    reqs = DEVICE_FIELDS.extract(device_create_requests(change_requests))
    shaped = materialize(
        reqs.select(
            "seq", "ts", "_v",
            device_create_reason(F.col("parsed")).alias("_invalid"),
            DEVICE_FIELDS.string("barcode").alias("barcode"),
        )
    )
    deletes = no_deletes(change_requests) if deletes is None else deletes
    holders = stored_rows(devices.select("id", code_key("barcode").alias("key")), deletes)
    valid = shaped.where(F.col("_invalid").isNull()).select("seq", code_key("barcode").alias("key"))
    accepted = settle(valid, lambda creates: free_keys(creates, holders), deletes, highest_id(devices))
    decided = materialize(
        shaped.join(sized_broadcast(accepted), "seq", "left").withColumn(
            "reason", F.coalesce("_invalid", F.when(F.col("id").isNull(), F.lit("a present device has this barcode")))
        )
    )
    new_rows = decided.where(F.col("id").isNotNull()).select(
        "id",
        J.string_value(v, "name").alias("name"),
        _text_or_default(v, "type", DEVICE_DEFAULTS["type"]).alias("type"),
        "barcode",
        _text_or_default(v, "status", DEVICE_DEFAULTS["status"]).alias("status"),
        _text_or_default(v, "location", DEVICE_DEFAULTS["location"]).alias("location"),
        F.lit(None).cast("timestamp_ntz").alias("last_scan"),
        F.col("ts").alias("created_at"),
        F.col("ts").alias("updated_at"),
    )
    outcome = decided.select(
        "seq", F.col("id").isNotNull().alias("accepted"), "id", F.when(F.col("id").isNotNull(), F.col("barcode")).alias("barcode")
    )
    rejected = decided.where(F.col("id").isNull()).select("seq", "ts", "reason")
    lifetimes = decided.where(F.col("id").isNotNull()).select("id", "barcode", "seq", "until")
    return Change(outcome, {"devices": devices.unionByName(new_rows)}, rejected, lifetimes)


def delete_devices(
    change_requests: DataFrame,
    devices: DataFrame,
    job_devices: DataFrame,
    maintenance_log: DataFrame,
    scans: DataFrame,
) -> Change:
    """Delete devices with their assignments and maintenance records; detach their scans.

    As in ``delete_jobs``, ``scans`` in the change holds the days with such scans.
    """
    asked = change_requests.where((F.col("entity") == "device") & (F.col("op") == "delete"))
    ids = asked.select(F.col("target_id").alias("id")).where(F.col("id").isNotNull()).distinct()
    doomed = devices.select("id").join(ids, "id", "left_semi")
    pairs = job_devices.groupBy(F.col("device_id").alias("id")).agg(F.count(F.lit(1)).alias("removed_assignments"))
    records = maintenance_log.groupBy(F.col("device_id").alias("id")).agg(F.count(F.lit(1)).alias("removed_maintenance"))
    cleared = (
        scans.where(F.col("device_id").isNotNull())
        .join(doomed.select(F.col("id").alias("device_id")), "device_id", "left_semi")
        .groupBy(F.col("device_id").alias("id"))
        .agg(F.count_distinct("id").alias("cleared_scans"))
    )
    outcome = doomed.join(pairs, "id", "left").join(records, "id", "left").join(cleared, "id", "left").select(
        "id",
        *[
            F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
            for c in ("removed_assignments", "removed_maintenance", "cleared_scans")
        ],
    )
    gone = doomed.select(F.col("id").alias("device_id"))
    tables = {
        "devices": devices.join(doomed, "id", "left_anti"),
        "job_devices": job_devices.join(gone, "device_id", "left_anti"),
        "maintenance_log": maintenance_log.join(gone, "device_id", "left_anti"),
        "scans": detached_days(scans, detached_devices=gone),
    }
    return Change(outcome, tables)


# ---------------------------------------------------------------- jobs


def create_jobs(change_requests: DataFrame, jobs: DataFrame, deletes: DataFrame | None = None) -> Change:
    """Validate, number and append job create requests.

    A request with its own jobID is rejected while a present job has that number; one without gets
    ``JOB<yyyyMMdd><n>`` where n is one more than the present jobs created that day, and a number that a
    present job has rejects the request.  With ``deletes`` (requests of the same log), deleted jobs no longer count from
    their delete on; ``lifetimes`` of the change then tells when each new job was created and deleted.
    """
    v = F.col("_v")
    reqs = JOB_FIELDS.extract(with_body(change_requests.where((F.col("entity") == "job") & (F.col("op") == "create"))))
    given = JOB_FIELDS.string("jobID")
    shaped = materialize(
        reqs.select(
            "seq", "ts", "_v",
            F.coalesce(
                job_create_reason(F.col("parsed")),
                F.when(F.col("parsed") & JOB_FIELDS.given("jobID") & given.isNull(), F.lit("jobID is not a string")),
            ).alias("_invalid"),
            F.when(given != "", given).alias("_given"),
        )
    )
    deletes = no_deletes(change_requests) if deletes is None else deletes
    stored = stored_rows(jobs.select("id", F.to_date("created_at").alias("day"), code_key("jobID").alias("key")), deletes)
    valid = shaped.where(F.col("_invalid").isNull()).select(
        "seq", F.to_date("ts").alias("day"), F.col("_given").alias("given"), code_key("_given").alias("key")
    )
    accepted = settle(valid, lambda creates: number_jobs(creates, stored), deletes, highest_id(jobs))
    taken = F.when(F.col("_given").isNotNull(), F.lit("a present job has this jobID")).otherwise(F.lit("booking number already exists"))
    decided = materialize(
        shaped.join(sized_broadcast(accepted), "seq", "left").withColumn("reason", F.coalesce("_invalid", F.when(F.col("id").isNull(), taken)))
    )
    new_rows = decided.where(F.col("id").isNotNull()).select(
        "id", "jobID",
        _text_or_default(v, "kunde", JOB_DEFAULTS["kunde"]).alias("kunde"),
        J.string_value(v, "title").alias("title"),
        _text_or_default(v, "description", JOB_DEFAULTS["description"]).alias("description"),
        _text_or_default(v, "status", JOB_DEFAULTS["status"]).alias("status"),
        J.timestamp_value(v, "startDate").alias("startDate"),
        J.timestamp_value(v, "endDate").alias("endDate"),
        F.when(J.is_present(v, "device_count"), J.int_value(v, "device_count"))
        .otherwise(F.lit(JOB_DEFAULTS["device_count"])).cast("int").alias("device_count"),
        F.col("ts").alias("created_at"),
        F.col("ts").alias("updated_at"),
    )
    outcome = decided.select("seq", F.col("id").isNotNull().alias("accepted"), "id", "jobID")
    rejected = decided.where(F.col("id").isNull()).select("seq", "ts", "reason")
    lifetimes = decided.where(F.col("id").isNotNull()).select("id", "jobID", "seq", "until")
    return Change(outcome, {"jobs": jobs.unionByName(new_rows.select(*columns_of("jobs")))}, rejected, lifetimes)


def key_history(stored: DataFrame, deletes: DataFrame, created: Change, key: str) -> DataFrame:
    """Which row had each value of ``key`` over time: id, key, created_seq (null if stored), deleted_seq (null if none).

    ``created`` is the change that ``create_jobs`` or ``create_devices`` made of the same log.
    """
    old = stored_rows(stored.select("id", key), deletes).withColumn("seq", F.lit(None).cast("long"))
    return old.unionByName(created.lifetimes).select(
        "id", key, F.col("seq").alias("created_seq"), F.when(F.col("until") < NEVER, F.col("until")).alias("deleted_seq")
    )


PATCH_FIELDS = ("kunde", "title", "description", "status", "startDate", "endDate", "device_count")
PATCH_BODY = J.BodyFields(PATCH_FIELDS, integer_keys=("device_count",))


def _patch_value(f: J.BodyFields, key: str) -> Column:
    if key in ("startDate", "endDate"):
        return f.timestamp(key)
    if key == "device_count":
        return f.integer(key)
    return f.text(key)


def update_jobs(change_requests: DataFrame, jobs: DataFrame) -> Change:
    """Apply field patches in seq order; each accepted patch overwrites exactly the fields it carries."""
    f = PATCH_BODY
    patches = f.extract(with_body(change_requests.where((F.col("entity") == "job") & (F.col("op") == "update"))))
    known = jobs.select(F.col("id").alias("target_id"), F.lit(True).alias("_exists"))
    patches = left_join_nullable_key(patches, sized_broadcast(known), "target_id", ["_exists"])
    limits = LENGTH_LIMITS["jobs"]
    any_field = None
    for key in PATCH_FIELDS:
        any_field = f.present(key) if any_field is None else any_field | f.present(key)
    rules = [
        (F.col("target_id").isNull() | F.col("_exists").isNull(), "no stored job with this id"),
        (~any_field, "no known field to change"),
        (f.null("kunde"), "kunde must not be null"),
        (f.null("title"), "title must not be null"),
        (
            f.given("status") & ~F.coalesce(f.string("status").isin(*JOB_STATUSES), F.lit(False)),
            "status is not a job status",
        ),
        (f.given("startDate") & f.timestamp("startDate").isNull(), "startDate is not a timestamp"),
        (f.given("endDate") & f.timestamp("endDate").isNull(), "endDate is not a timestamp"),
        (f.given("device_count") & f.integer("device_count").isNull(), "device_count is not an integer"),
        (F.char_length(f.string("kunde")) > limits["kunde"], "kunde is longer than 255 characters"),
        (F.char_length(f.string("title")) > limits["title"], "title is longer than 255 characters"),
    ]
    reason = F.when(~F.col("parsed"), F.lit("body is not a JSON object")).otherwise(
        F.coalesce(*[F.when(F.coalesce(c, F.lit(False)), F.lit(m)) for c, m in rules])
    )
    decided = materialize(patches.withColumn("reason", reason))
    good = decided.where(F.col("reason").isNull())
    merged = good.groupBy(F.col("target_id").alias("id")).agg(
        *[
            F.max_by(F.struct(_patch_value(f, key).alias("value")), F.when(f.present(key), F.col("seq"))).alias(key)
            for key in PATCH_FIELDS
        ],
        F.max_by("ts", "seq").alias("updated_at"),
    )
    renamed = merged.select(
        "id", *[F.col(k).alias("_p_" + k) for k in PATCH_FIELDS], F.col("updated_at").alias("_p_updated_at")
    )
    patched = jobs.join(renamed, "id", "left")
    new_jobs = patched.select(
        *[
            F.when(F.col("_p_" + c).isNotNull(), F.col("_p_" + c)["value"]).otherwise(F.col(c)).alias(c)
            if c in PATCH_FIELDS
            else (F.coalesce(F.col("_p_updated_at"), F.col(c)).alias(c) if c == "updated_at" else F.col(c))
            for c in jobs.columns
        ]
    )
    outcome = new_jobs.join(merged.select("id"), "id", "left_semi").select("id", *PATCH_FIELDS, "updated_at")
    rejected = decided.where(F.col("reason").isNotNull()).select("seq", "ts", "reason")
    return Change(outcome, {"jobs": new_jobs}, rejected)


def delete_jobs(change_requests: DataFrame, jobs: DataFrame, job_devices: DataFrame, scans: DataFrame) -> Change:
    """Delete jobs with their assignments and detach their scans; devices keep their status.

    Of the scan log, the largest table, only days that hold scans of deleted jobs
    are rewritten: ``scans`` in the change holds those days whole, and
    ``current_scans`` puts them in place of the stored ones.
    """
    asked = change_requests.where((F.col("entity") == "job") & (F.col("op") == "delete"))
    ids = asked.select(F.col("target_id").alias("id")).where(F.col("id").isNotNull()).distinct()
    doomed = jobs.select("id").join(ids, "id", "left_semi")
    pairs = job_devices.groupBy(F.col("job_id").alias("id")).agg(F.count(F.lit(1)).alias("removed_assignments"))
    cleared = (
        scans.where(F.col("job_id").isNotNull())
        .join(doomed.select(F.col("id").alias("job_id")), "job_id", "left_semi")
        .groupBy(F.col("job_id").alias("id"))
        .agg(F.count_distinct("id").alias("cleared_scans"))
    )
    outcome = doomed.join(pairs, "id", "left").join(cleared, "id", "left").select(
        "id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("removed_assignments", "cleared_scans")]
    )
    gone = doomed.select(F.col("id").alias("job_id"))
    tables = {
        "jobs": jobs.join(doomed, "id", "left_anti"),
        "job_devices": job_devices.join(gone, "job_id", "left_anti"),
        "scans": detached_days(scans, detached_jobs=gone),
    }
    return Change(outcome, tables)


def detached_days(
    scans: DataFrame, detached_jobs: DataFrame | None = None, detached_devices: DataFrame | None = None
) -> DataFrame:
    """All scans of the days on which a deleted job or device was scanned, with those references cleared."""
    days = None
    for ids in (detached_jobs, detached_devices):
        if ids is not None:
            hit = scans.join(ids, ids.columns[0], "left_semi").select(scan_day().alias("_day"))
            days = hit if days is None else days.unionByName(hit)
    affected = scans.withColumn("_day", scan_day()).join(sized_broadcast(days.distinct()), "_day", "left_semi")
    return detach_scans(affected.select(*scans.columns), detached_jobs, detached_devices)


def current_scans(scans: DataFrame, rewritten: DataFrame) -> DataFrame:
    """The stored scan log with the days of ``rewritten`` in place of its own."""
    days = rewritten.select(scan_day().alias("_day")).distinct()
    kept = scans.withColumn("_day", scan_day()).join(sized_broadcast(days), "_day", "left_anti").select(*scans.columns)
    return kept.unionByName(rewritten)


def detach_scans(
    scans: DataFrame, detached_jobs: DataFrame | None = None, detached_devices: DataFrame | None = None
) -> DataFrame:
    """The scan log with references to deleted jobs and devices set to NULL (ON DELETE SET NULL).

    Scans without a reference skip the join, so the many NULL keys never meet
    in one task; the id lists are broadcast when their size allows.
    """
    out = scans
    for key, ids in (("job_id", detached_jobs), ("device_id", detached_devices)):
        if ids is None:
            continue
        gone = ids.select(F.col(ids.columns[0]).alias(key)).distinct().withColumn("_gone", F.lit(True))
        out = left_join_nullable_key(out, sized_broadcast(gone), key, ["_gone"]).withColumn(
            key, F.when(F.col("_gone").isNull(), F.col(key))
        ).select(*scans.columns)
    return out


# ---------------------------------------------------------------- settings


def seed_settings(spark: SparkSession, settings: DataFrame, defaults) -> Change:
    """Insert default settings whose keys are absent (case and trailing spaces ignored); stored values win."""
    wanted = spark.createDataFrame(
        [(i + 1, k, val) for i, (k, val) in enumerate(defaults)], "seq long, setting_key string, setting_value string"
    ).withColumn("_key", code_key("setting_key"))
    missing = wanted.join(settings.select(code_key("setting_key").alias("_key")), "_key", "left_anti")
    added = next_ids(missing, settings).select(
        "id", "setting_key", "setting_value",
        F.lit(None).cast("string").alias("description"),
        F.lit(None).cast("timestamp_ntz").alias("updated_at"),
        F.lit(None).cast("string").alias("updated_by"),
    )
    new_settings = settings.unionByName(added)
    return Change(new_settings.select("setting_key", "setting_value"), {"settings": new_settings})


def update_settings(change_requests: DataFrame, settings: DataFrame) -> Change:
    """Overwrite setting values by key; the change with the highest seq wins; unknown keys change nothing."""
    changes = with_body(change_requests.where((F.col("entity") == "setting") & (F.col("op") == "update")))
    v = F.col("_v")
    value_ok = J.field_type(v, "setting_value").isin("STRING", "VOID")
    well_formed = F.col("parsed") & J.string_value(v, "setting_key").isNotNull() & F.coalesce(value_ok, F.lit(False))
    keyed = changes.withColumn("_key", F.when(well_formed, code_key(J.string_value(v, "setting_key"))))
    known = settings.select(code_key("setting_key").alias("_key")).distinct().withColumn("_known", F.lit(True))
    decided = left_join_nullable_key(keyed, sized_broadcast(known), "_key", ["_known"])
    reason = F.when(F.col("_key").isNull(), "no setting key and text value in a JSON object body").when(
        F.col("_known").isNull(), "unknown setting key"
    )
    rejected = decided.select("seq", "ts", reason.alias("reason")).where(F.col("reason").isNotNull())
    latest = keyed.where(F.col("_key").isNotNull()).groupBy("_key").agg(
        F.max_by(F.struct(J.string_value(v, "setting_value").alias("value"), F.col("ts").alias("ts")), F.col("seq")).alias("_c")
    )
    joined = settings.withColumn("_key", code_key("setting_key")).join(sized_broadcast(latest), "_key", "left")
    new_settings = joined.select(
        *[
            F.when(F.col("_c").isNotNull(), F.col("_c.value")).otherwise(F.col(c)).alias(c) if c == "setting_value"
            else F.when(F.col("_c").isNotNull(), F.col("_c.ts")).otherwise(F.col(c)).alias(c) if c == "updated_at"
            else F.col(c)
            for c in settings.columns
        ]
    )
    return Change(new_settings.select("id", "setting_key", "setting_value", "updated_at"), {"settings": new_settings}, rejected)


# ---------------------------------------------------------------- audit


def audit_changes(before: DataFrame, after: DataFrame, table: str, changed_by: str, changed_at, key: str = "id") -> DataFrame:
    """One audit row per record that differs between two snapshots (NULLs compare equal).

    A full outer join on the key finds inserts, deletes and updates in one
    shuffle; old and new rows are stored whole as JSON objects.
    """
    from assetflow.functions.time import ts_lit

    cols = before.columns
    old = before.select(F.col(key).alias("_k"), F.struct(*cols).alias("_old"))
    new = after.select(F.col(key).alias("_k"), F.struct(*cols).alias("_new"))
    joined = old.join(new, "_k", "full_outer")
    same = None
    for c in cols:
        eq = F.col("_old")[c].eqNullSafe(F.col("_new")[c])
        same = eq if same is None else same & eq
    action = (
        F.when(F.col("_old").isNull(), F.lit("INSERT"))
        .when(F.col("_new").isNull(), F.lit("DELETE"))
        .when(~same, F.lit("UPDATE"))
    )
    options = {"ignoreNullFields": "false", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss"}
    return joined.withColumn("action", action).where(F.col("action").isNotNull()).select(
        F.lit(table).alias("table_name"),
        F.col("_k").alias("record_id"),
        "action",
        F.when(F.col("_old").isNotNull(), F.to_json("_old", options)).alias("old_values"),
        F.when(F.col("_new").isNotNull(), F.to_json("_new", options)).alias("new_values"),
        F.lit(changed_by).alias("changed_by"),
        ts_lit(changed_at).alias("changed_at"),
    )
