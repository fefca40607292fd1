"""Continuous assignment tracking over the command stream.

Commands are enriched with stream-static joins (does the job exist, does the
device exist and what was its stored status, was the pair ever stored) and
then grouped by device into ``applyInPandasWithState``.  Each device's state
holds its current status, every job it has been assigned to during the stream
and the highest seq applied; it has no timeout, because a used pair stays
blocked forever.  Commands for unknown devices or with unknown verbs never
touch state and are decided without it.

A command whose seq is below one already applied for its device is rejected:
the stream cannot reorder what it has already acted on.  A redelivered command
keeps the decision of its first delivery, since outcomes are read back with the
earliest batch winning.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import IntegerType, StructField, StructType

from assetflow.functions.shipping import ship_by_value
from assetflow.functions.sizing import sized_broadcast
from assetflow.functions.text import action_key
from assetflow.operators.assignments import apply_decisions
from assetflow.operators.constraints import highest_id
from assetflow.sources.snapshots import is_missing_path
from assetflow.streaming.runner import batch_path, run_available

DECISION_SCHEMA = (
    "seq bigint, ts timestamp_ntz, act string, job_id bigint, device_id bigint, actor string, "
    "custom_price decimal(10,2), outcome string, matched boolean, device_exists boolean, job_exists boolean"
)
STATE_SCHEMA = "status string, won string, max_seq bigint"
CARRIED = ("seq", "ts", "act", "job_id", "device_id", "actor", "custom_price", "device_exists", "job_exists")
DECISION_COLUMNS = (
    "seq", "ts", "act", "job_id", "device_id", "actor", "custom_price", "outcome", "matched", "device_exists", "job_exists"
)


def enrich(commands: DataFrame, jobs: DataFrame, devices: DataFrame, job_devices: DataFrame) -> DataFrame:
    act = action_key("action")
    job_ids = jobs.select(F.col("id").alias("job_id"), F.lit(True).alias("job_exists"))
    device_rows = devices.select(
        F.col("id").alias("device_id"), F.lit(True).alias("device_exists"), F.col("status").alias("status0")
    )
    stored_pairs = job_devices.select("job_id", "device_id").distinct().withColumn("pair_stored", F.lit(True))
    out = (
        commands.withColumn("act", F.when(act.isin("assign", "return"), act))
        .join(sized_broadcast(job_ids), "job_id", "left")
        .join(sized_broadcast(device_rows), "device_id", "left")
        .join(stored_pairs, ["job_id", "device_id"], "left")
    )
    for c in ("job_exists", "device_exists", "pair_stored"):
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(False)))
    return out


def _device_fold(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Apply one device's commands of this micro-batch in seq order on top of its state."""
    rows = pd.concat(list(batches), ignore_index=True).drop_duplicates("seq").sort_values("seq", kind="stable")
    if state.exists:
        status, won_text, max_seq = state.get
        won = set(json.loads(won_text))
    else:
        status, won, max_seq = rows["status0"].iloc[0], set(), -1
    outcomes, matched = [], []
    for act, seq, job, job_ok, stored in zip(rows["act"], rows["seq"], rows["job_id"], rows["job_exists"], rows["pair_stored"]):
        if seq <= max_seq:
            outcomes.append("rejected")
            matched.append(None)
            continue
        max_seq = seq
        if act == "assign":
            job_key = None if pd.isna(job) else int(job)
            ok = bool(job_ok) and (status is None or status == "available") and not stored and job_key not in won
            if ok:
                won.add(job_key)
                status = "in_use"
            outcomes.append("assigned" if ok else "rejected")
            matched.append(None)
        else:
            job_key = None if pd.isna(job) else int(job)
            matched.append(bool(stored) or job_key in won)
            status = "available"
            outcomes.append("returned")
    state.update((status, json.dumps(sorted(won)), int(max_seq)))
    out = rows[list(CARRIED)].copy()
    out["outcome"] = outcomes
    out["matched"] = matched
    yield out[list(DECISION_COLUMNS)]


def decisions_stream(enriched: DataFrame) -> DataFrame:
    """Decided commands: stateful per existing device, stateless for the rest."""
    ship_by_value(__name__)
    keyed = enriched.where(F.col("act").isNotNull() & F.col("device_exists"))
    stateful = keyed.groupBy("device_id").applyInPandasWithState(
        _device_fold, DECISION_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )
    stateless = enriched.where(F.col("act").isNull() | ~F.col("device_exists")).select(
        "seq", "ts", "act", "job_id", "device_id", "actor", "custom_price",
        F.when(F.col("act") == "return", F.lit("returned")).otherwise(F.lit("rejected")).alias("outcome"),
        F.when(F.col("act") == "return", F.col("pair_stored")).alias("matched"),
        "device_exists", "job_exists",
    )
    return stateful.unionByName(stateless)


class AssignmentSink:
    """foreachBatch handler: writes a batch's decisions and the rows of jobs, devices and job_devices that they change.

    A batch starts from the rows that earlier batches left and writes only rows that its commands name.  Its mark comes last,
    and readers pass over batches without one, so a stopped batch is not seen and its replay writes the same rows again.
    """

    def __init__(self, out: str, tables: dict[str, DataFrame]) -> None:
        self.out, self.tables = out, tables

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        folder = batch_path(f"{self.out}/decisions", batch_id)
        batch.write.mode("overwrite").parquet(folder)
        decided = spark.read.schema(DECISION_SCHEMA).parquet(folder).dropDuplicates(["seq"])
        now = {name: tracked_rows(spark, self.out, name, table, batch_id) for name, table in self.tables.items()}
        jobs, devices = (sized_broadcast(decided.select(c).where(F.col(c).isNotNull()).distinct()) for c in ("job_id", "device_id"))
        changed = apply_decisions(
            decided,
            now["jobs"].join(jobs.withColumnRenamed("job_id", "id"), "id", "left_semi"),
            now["devices"].join(devices.withColumnRenamed("device_id", "id"), "id", "left_semi"),
            now["job_devices"].join(jobs, "job_id", "left_semi"),
            highest=highest_id(now["job_devices"]),
        )
        for name, rows in zip(("job_devices", "devices", "jobs"), changed[:3], strict=True):
            rows.select(*self.tables[name].columns).write.mode("overwrite").parquet(batch_path(f"{self.out}/changed_{name}", batch_id))
        spark.range(1).write.mode("overwrite").parquet(batch_path(f"{self.out}/finished", batch_id))


def _written(spark: SparkSession, path: str, schema: StructType) -> DataFrame | None:
    """What batches wrote under ``path``, with their number in ``batch``; None before the first one."""
    try:
        return spark.read.schema(StructType([*schema.fields, StructField("batch", IntegerType())])).parquet(path)
    except AnalysisException as error:
        if not is_missing_path(error):
            raise
        return None


def tracked_rows(spark: SparkSession, out: str, name: str, table: DataFrame, before: int | None = None) -> DataFrame:
    """``table`` (jobs, devices or job_devices) as the finished batches left it, or those before batch ``before``."""
    rows = _written(spark, f"{out}/changed_{name}", table.schema)
    done = _written(spark, f"{out}/finished", StructType())
    if rows is None or done is None:
        return table
    finished = [b for (b,) in done.select("batch").distinct().collect() if before is None or b < before]  # one number per batch
    rows = rows.where(F.col("batch").isin(finished))
    latest = rows.groupBy("id").agg(F.max_by(F.struct(*table.columns), "batch").alias("row")).select("row.*")
    return table.join(sized_broadcast(rows.select("id").distinct()), "id", "left_anti").select(*table.columns).unionByName(latest)


def run_assignment_stream(
    spark: SparkSession, commands_stream: DataFrame, jobs: DataFrame, devices: DataFrame, job_devices: DataFrame, out: str
) -> DataFrame:
    """Track assignments to the end of the available input; return one decision per seq (first delivery wins)."""
    decided = decisions_stream(enrich(commands_stream, jobs, devices, job_devices))
    tables = {"jobs": jobs, "devices": devices, "job_devices": job_devices}
    run_available(decided, f"{out}/checkpoint", AssignmentSink(out, tables))
    return first_decisions(spark, out)


def first_decisions(spark: SparkSession, out: str) -> DataFrame:
    written = spark.read.schema(DECISION_SCHEMA + ", batch int").parquet(f"{out}/decisions")
    cols = [c for c in written.columns if c not in ("seq", "batch")]
    first = written.groupBy("seq").agg(F.min_by(F.struct(*cols), "batch").alias("d"))
    return first.select("seq", *[F.col("d")[c].alias(c) for c in cols])
