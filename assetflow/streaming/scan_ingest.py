"""Streaming scan ingest.

Each micro-batch runs the same intake rules as the batch job
(``assetflow.operators.scans.classify_scan_requests``) and writes its stored
scans, outcomes, quarantined payloads and last-scan updates into folders named
by the batch id.  Requests already decided by an earlier batch are skipped, so
a request delivered twice, or a batch replayed after a restart, is stored once.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assetflow.operators import scans as S
from assetflow.operators.constraints import highest_id
from assetflow.schemas import schema_of
from assetflow.sources.snapshots import is_missing_path
from assetflow.streaming.runner import batch_path, run_available

OUTCOME_SCHEMA = "seq bigint, outcome string, device_id bigint, job_id bigint"


def _earlier(spark: SparkSession, root: str, batch_id: int, ddl: str) -> DataFrame:
    """Rows (schema ``ddl``) written by batches before ``batch_id``; empty before the first batch."""
    try:
        found = spark.read.schema(f"{ddl}, batch int").parquet(root)
    except AnalysisException as error:
        if not is_missing_path(error):
            raise
        return spark.createDataFrame([], ddl)
    return found.where(F.col("batch") < batch_id).drop("batch")


class ScanIngestSink:
    """foreachBatch handler applying one micro-batch of scan requests."""

    def __init__(self, out: str, devices: DataFrame, jobs: DataFrame, scans: DataFrame):
        self.out = out
        self.devices = devices
        self.jobs = jobs
        self.scans = scans

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        done = _earlier(spark, f"{self.out}/outcomes", batch_id, OUTCOME_SCHEMA)
        marks = _earlier(spark, f"{self.out}/highest", batch_id, "highest bigint")
        # The first batch reads the stored log's largest id; later ones the mark left by earlier batches.
        if marks.limit(1).count() == 0:
            highest = highest_id(self.scans)
        else:
            highest = marks.agg(F.max("highest").alias("highest"))
        fresh = batch.join(done.select("seq"), "seq", "left_anti")
        decisions = S.classify_scan_requests(fresh, self.devices, self.jobs)
        decisions.write.mode("overwrite").parquet(batch_path(f"{self.out}/decisions", batch_id))
        decided = spark.read.parquet(batch_path(f"{self.out}/decisions", batch_id))
        new_scans = S.scans_from_decisions(decided, None, highest=highest)
        new_scans.write.mode("overwrite").parquet(batch_path(f"{self.out}/scans", batch_id))
        written = spark.read.schema(schema_of("scans")).parquet(batch_path(f"{self.out}/scans", batch_id))
        highest_id(written.select("id").unionByName(highest.select(F.col("highest").alias("id")))).write.mode(
            "overwrite"
        ).parquet(batch_path(f"{self.out}/highest", batch_id))
        S.latest_scan_per_device(written).write.mode("overwrite").parquet(batch_path(f"{self.out}/last_scan", batch_id))
        decided.where(F.col("outcome") == "rejected").select("seq", "ts", "reason").join(
            fresh.distinct().select("seq", "body"), "seq"
        ).write.mode("overwrite").parquet(batch_path(f"{self.out}/quarantine", batch_id))
        # Outcomes are written last: they mark the batch's requests as done.
        decided.select("seq", "outcome", "device_id", "job_id").write.mode("overwrite").parquet(
            batch_path(f"{self.out}/outcomes", batch_id)
        )


def run_scan_ingest_stream(
    spark: SparkSession, requests_stream: DataFrame, devices: DataFrame, jobs: DataFrame, scans: DataFrame, out: str
) -> DataFrame:
    """Ingest everything available, then return one outcome per distinct seq (the first decision wins)."""
    run_available(requests_stream, f"{out}/checkpoint", ScanIngestSink(out, devices, jobs, scans))
    outcomes = spark.read.schema(OUTCOME_SCHEMA + ", batch int").parquet(f"{out}/outcomes")
    first = outcomes.groupBy("seq").agg(F.min_by(F.struct("outcome", "device_id", "job_id"), "batch").alias("o"))
    return first.select("seq", "o.outcome", "o.device_id", "o.job_id")


def current_devices(spark: SparkSession, devices: DataFrame, out: str) -> DataFrame:
    """Devices with last_scan moved forward by every stored batch, never backwards."""
    try:
        updates = spark.read.parquet(f"{out}/last_scan").drop("batch")
    except AnalysisException as error:
        if not is_missing_path(error):
            raise
        return devices
    latest = updates.groupBy("device_id").agg(F.max("_latest").alias("_latest")).withColumnRenamed("device_id", "id")
    return devices.join(latest, "id", "left").withColumn("last_scan", F.greatest("last_scan", "_latest")).select(*devices.columns)
