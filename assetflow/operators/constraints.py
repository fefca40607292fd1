"""Constraint checks and key issuing for incoming requests.

These replace what a database enforces on insert: required fields, value
domains and lengths (``validate_*``), defaults for absent keys
(``apply_job_defaults``), foreign keys (``check_references``), unique keys
(``check_unique_barcodes``), booking numbers and surrogate ids.

Requests carry ``seq``, their unique arrival order.  Rules that depend on
earlier requests ("already came earlier in the batch") use per-key minima of
``seq`` computed by a grouped aggregate, which stays parallel however hot a key
is, and join the result back on ``seq``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assetflow.functions import json_fields as J
from assetflow.functions.ranking import rank_by
from assetflow.functions.sizing import sized_broadcast
from assetflow.functions.text import code_key
from assetflow.schemas import DEVICE_DEFAULTS, DEVICE_STATUSES, JOB_DEFAULTS, JOB_STATUSES, LENGTH_LIMITS, SCAN_DEFAULTS
from assetflow.operators.base import left_join_nullable_key
from assetflow.sources.requests import with_body


def _first_reason(rules: list[tuple[Column, str]]) -> Column:
    """The message of the first failing rule, NULL when all pass."""
    return F.coalesce(*[F.when(F.coalesce(failed, F.lit(False)), F.lit(message)) for failed, message in rules])


JOB_FIELDS = J.BodyFields(
    ("title", "kunde", "description", "status", "startDate", "endDate", "device_count", "jobID"),
    integer_keys=("device_count",),
)
DEVICE_FIELDS = J.BodyFields(("name", "type", "barcode", "status", "location"))


def _too_long(f: J.BodyFields, key: str, limit: int) -> Column:
    return F.char_length(f.string(key)) > F.lit(limit)


def _missing_text(f: J.BodyFields, key: str) -> Column:
    """Absent, null, not a string, or empty."""
    value = f.string(key)
    return value.isNull() | (value == F.lit(""))


def _bad_enum(f: J.BodyFields, key: str, allowed) -> Column:
    return f.given(key) & ~F.coalesce(f.string(key).isin(*allowed), F.lit(False))


def job_create_reason(parsed: Column, f: J.BodyFields = JOB_FIELDS) -> Column:
    """Why a job create body is invalid, or NULL (``JOB_FIELDS`` must be extracted)."""
    limits = LENGTH_LIMITS["jobs"]
    return F.when(~parsed, F.lit("body is not a JSON object")).otherwise(
        _first_reason(
            [
                (_missing_text(f, "title"), "title is required"),
                (f.null("kunde"), "kunde must not be null"),
                (_bad_enum(f, "status", JOB_STATUSES), "status is not a job status"),
                (f.given("startDate") & f.timestamp("startDate").isNull(), "startDate is not a timestamp"),
                (f.given("endDate") & f.timestamp("endDate").isNull(), "endDate is not a timestamp"),
                (f.given("device_count") & f.integer("device_count").isNull(), "device_count is not an integer"),
                (_too_long(f, "jobID", limits["jobID"]), "jobID is longer than 50 characters"),
                (_too_long(f, "kunde", limits["kunde"]), "kunde is longer than 255 characters"),
                (_too_long(f, "title", limits["title"]), "title is longer than 255 characters"),
            ]
        )
    )


def device_create_reason(parsed: Column, f: J.BodyFields = DEVICE_FIELDS) -> Column:
    """Why a device create body is invalid, or NULL (``DEVICE_FIELDS`` must be extracted)."""
    limits = LENGTH_LIMITS["devices"]
    return F.when(~parsed, F.lit("body is not a JSON object")).otherwise(
        _first_reason(
            [
                (_missing_text(f, "name"), "name is required"),
                (_missing_text(f, "barcode"), "barcode is required"),
                (_bad_enum(f, "status", DEVICE_STATUSES), "status is not a device status"),
                (_too_long(f, "type", limits["type"]), "type is longer than 100 characters"),
                (_too_long(f, "name", limits["name"]), "name is longer than 255 characters"),
                (_too_long(f, "barcode", limits["barcode"]), "barcode is longer than 255 characters"),
                (_too_long(f, "location", limits["location"]), "location is longer than 255 characters"),
            ]
        )
    )


def validate_records(change_requests: DataFrame) -> DataFrame:
    """seq, entity, valid, reason for every job or device create request."""
    creates = with_body(
        change_requests.where((F.col("op") == "create") & F.col("entity").isin("job", "device"))
    )
    fields = J.BodyFields(
        sorted(set(JOB_FIELDS.keys) | set(DEVICE_FIELDS.keys)), integer_keys=JOB_FIELDS.integer_keys
    )
    creates = fields.extract(creates)
    parsed = F.col("parsed")
    reason = F.when(F.col("entity") == "job", job_create_reason(parsed, fields)).otherwise(
        device_create_reason(parsed, fields)
    )
    return creates.select("seq", "entity", reason.alias("reason")).select(
        "seq", "entity", F.col("reason").isNull().alias("valid"), "reason"
    )


def _value_or_default(v: Column, key: str, value: Column, default) -> Column:
    """The body's value when the key is present (an explicit null stays null), else the default."""
    return F.when(J.is_present(v, key), value).otherwise(F.lit(default))


def job_fields_with_defaults(v: Column) -> list[Column]:
    """kunde, description, status, device_count with defaults for absent keys."""
    def text(key: str) -> Column:
        return F.try_variant_get(v, f"$.{key}", "string")

    return [
        _value_or_default(v, "kunde", text("kunde"), JOB_DEFAULTS["kunde"]).alias("kunde"),
        _value_or_default(v, "description", text("description"), JOB_DEFAULTS["description"]).alias("description"),
        _value_or_default(v, "status", text("status"), JOB_DEFAULTS["status"]).alias("status"),
        _value_or_default(
            v, "device_count", J.int_value(v, "device_count"), JOB_DEFAULTS["device_count"]
        ).cast("int").alias("device_count"),
    ]


def apply_defaults(requests: DataFrame, table: str) -> DataFrame:
    """Fill defaults for keys absent from parsed create bodies (``_v``), keeping explicit nulls.

    ``table`` is 'jobs', 'devices' or 'scans'; the result has ``seq`` and the
    defaulted fields as text (device_count as an integer).
    """
    v = F.col("_v")

    def text(key: str) -> Column:
        return F.try_variant_get(v, f"$.{key}", "string")

    if table == "jobs":
        return requests.select("seq", *job_fields_with_defaults(v))
    defaults = {"devices": DEVICE_DEFAULTS, "scans": SCAN_DEFAULTS}[table]
    return requests.select("seq", *[_value_or_default(v, k, text(k), d).alias(k) for k, d in defaults.items()])


def apply_job_defaults(change_requests: DataFrame) -> DataFrame:
    """seq and the defaulted fields of job create requests whose body is a JSON object."""
    creates = with_body(change_requests.where((F.col("entity") == "job") & (F.col("op") == "create")))
    return apply_defaults(creates.where("parsed"), "jobs")


def reference_flag(rows: DataFrame, key: str, parent: DataFrame, parent_key: str = "id", flag: str = "ok") -> DataFrame:
    """Add ``flag``: ``key`` is NULL (a nullable reference passes) or names an existing ``parent`` row.

    The parent's keys are broadcast when their size allows; rows with a NULL key
    skip the join altogether.
    """
    keys = parent.select(F.col(parent_key).alias(key)).where(F.col(key).isNotNull()).distinct()
    hit = "__hit_" + flag
    joined = left_join_nullable_key(rows, sized_broadcast(keys.withColumn(hit, F.lit(True))), key, [hit])
    return joined.withColumn(flag, F.col(key).isNull() | F.col(hit).isNotNull()).drop(hit)


def check_references(commands: DataFrame, jobs: DataFrame, devices: DataFrame) -> DataFrame:
    """seq, job_ok, device_ok: the named job and device exist (a NULL id passes)."""
    distinct = commands.distinct().select("seq", "job_id", "device_id")
    flagged = reference_flag(distinct, "job_id", jobs, flag="job_ok")
    flagged = reference_flag(flagged, "device_id", devices, flag="device_ok")
    return flagged.select("seq", "job_ok", "device_ok")


def first_per_key(df: DataFrame, key: str, flag: str = "first") -> DataFrame:
    """Add ``flag``: this row has the smallest ``seq`` among rows sharing ``key``.

    The minimum per key is a partial aggregate; it is joined back on ``seq``,
    which is unique, so a hot key never lands in one task.
    """
    firsts = df.groupBy(key).agg(F.min("seq").alias("seq")).select("seq", F.lit(True).alias(flag))
    return df.join(firsts, "seq", "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def stored_key_flag(df: DataFrame, key: str, stored_keys: DataFrame, flag: str = "stored") -> DataFrame:
    """Add ``flag``: ``key`` is among ``stored_keys`` (a one-column table named like ``key``)."""
    keys = stored_keys.where(F.col(key).isNotNull()).distinct().withColumn(flag, F.lit(True))
    return df.join(sized_broadcast(keys), key, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def device_create_requests(change_requests: DataFrame) -> DataFrame:
    return with_body(change_requests.where((F.col("entity") == "device") & (F.col("op") == "create")))


def check_unique_barcodes(change_requests: DataFrame, devices: DataFrame) -> DataFrame:
    """seq, barcode, duplicate for device creates carrying a non-empty barcode."""
    reqs = device_create_requests(change_requests).where("parsed")
    barcode = J.string_value(F.col("_v"), "barcode")
    reqs = reqs.select("seq", barcode.alias("barcode")).where(
        F.col("barcode").isNotNull() & (F.col("barcode") != "")
    ).withColumn("_key", code_key("barcode"))
    flagged = stored_key_flag(reqs, "_key", devices.select(code_key("barcode").alias("_key")))
    flagged = first_per_key(flagged, "_key")
    return flagged.select("seq", "barcode", (F.col("stored") | ~F.col("first")).alias("duplicate"))


def booking_number(day: Column, n: Column) -> Column:
    """``JOB`` + yyyyMMdd + n with at least three digits (1000 stays 1000)."""
    return F.concat(F.lit("JOB"), F.date_format(day, "yyyyMMdd"), F.format_string("%03d", n))


def stored_jobs_per_day(jobs: DataFrame) -> DataFrame:
    return jobs.groupBy(F.to_date("created_at").alias("day")).agg(F.count(F.lit(1)).alias("stored_on_day"))


def unnumbered_job_creates(change_requests: DataFrame) -> DataFrame:
    """Valid-titled job creates whose jobID is absent, null or ''."""
    creates = with_body(change_requests.where((F.col("entity") == "job") & (F.col("op") == "create")))
    v = F.col("_v")
    title = J.string_value(v, "title")
    job_id = J.string_value(v, "jobID")
    has_number = J.given(v, "jobID") & ~F.coalesce(job_id == F.lit(""), F.lit(False))
    return creates.where(F.col("parsed") & title.isNotNull() & (title != "") & ~has_number)


def assign_job_numbers(change_requests: DataFrame, jobs: DataFrame) -> DataFrame:
    """seq, jobID for job creates without a booking number: that day's stored count plus rank by seq."""
    reqs = unnumbered_job_creates(change_requests).select("seq", F.to_date("ts").alias("day"))
    ranked = rank_by(reqs, "seq", ["day"], out="_rank")
    counted = ranked.join(sized_broadcast(stored_jobs_per_day(jobs)), "day", "left")
    n = F.coalesce(F.col("stored_on_day"), F.lit(0)) + F.col("_rank")
    return counted.select("seq", booking_number(F.col("day"), n).alias("jobID"))


def highest_id(existing: DataFrame, id_col: str = "id") -> DataFrame:
    """One row, one column ``highest``: the largest ``id_col`` (0 for an empty table)."""
    return existing.select(F.coalesce(F.max(id_col), F.lit(0)).cast("bigint").alias("highest"))


def next_ids(
    rows: DataFrame, existing: DataFrame | None = None, id_col: str = "id", out: str = "id", highest: DataFrame | None = None
) -> DataFrame:
    """Add ``out`` = highest issued id + rank of ``seq`` (unique) among ``rows``.

    The highest id comes from ``highest`` (a one-row table kept with a
    snapshot) or else from the largest ``id_col`` of ``existing``; either way it
    is a scalar subquery, planned once.  The ranking never runs in a single
    task (see ``assetflow.functions.ranking``).
    """
    highest = (highest if highest is not None else highest_id(existing, id_col)).select("highest").scalar()
    ranked = rank_by(rows, "seq", out="_rank")
    return ranked.withColumn(out, highest + F.col("_rank")).drop("_rank")


def assign_ids(scan_requests: DataFrame, scans: DataFrame) -> DataFrame:
    """seq, id: surrogate scan ids for new requests in arrival order, above the highest stored id."""
    seqs = scan_requests.select("seq").distinct()
    return next_ids(seqs, scans).select("seq", "id")
