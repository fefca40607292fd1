"""Assignment jobs: assign, return, replay and tidy job-device pairs from the command log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assetflow.operators import assignments as A
from assetflow.operators.changes import Change
from assetflow.plans.common import load
from assetflow.plans.publishing import publish_change

TABLES = ("assign_commands", "jobs", "devices", "job_devices")


def _tables(result: A.Replay) -> dict[str, DataFrame]:
    return {"job_devices": result.job_devices, "devices": result.devices, "jobs": result.jobs}


def _rejected(result: A.Replay) -> DataFrame:
    return result.decisions.where(F.col("outcome") == "rejected").select("seq", "ts", "reason")


def run_assign_devices(spark: SparkSession, base: str) -> DataFrame:
    result = A.assign_devices(*load(spark, base, *TABLES))
    outcome = result.decisions.select("seq", (F.col("outcome") == "assigned").alias("accepted"))
    return publish_change(spark, "assign_devices", Change(outcome, _tables(result), _rejected(result)))


def run_add_job_devices(spark: SparkSession, base: str) -> DataFrame:
    result = A.assign_devices(*load(spark, base, *TABLES))
    return publish_change(spark, "add_job_devices", Change(A.added_pairs(result), _tables(result), _rejected(result)))


def run_return_devices(spark: SparkSession, base: str) -> DataFrame:
    result = A.return_devices(*load(spark, base, *TABLES))
    outcome = result.decisions.select(
        "seq", F.coalesce(F.col("matched"), F.lit(False)).alias("matched"), F.col("device_exists").alias("device_freed")
    )
    return publish_change(spark, "return_devices", Change(outcome, _tables(result)))


def run_replay_assignments(spark: SparkSession, base: str) -> DataFrame:
    result = A.replay(*load(spark, base, *TABLES))
    return publish_change(spark, "replay_assignments", Change(result.device_state, _tables(result), _rejected(result)))


def run_assignment_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Replay assign and return commands and publish job_devices, devices and jobs as one new version."""
    result = A.replay(*load(spark, base, *TABLES))
    outcome = result.decisions.select("seq", "outcome", "matched")
    return publish_change(spark, "assignment_ingest", Change(outcome, _tables(result), _rejected(result)))


def run_jobs_after_assignments(spark: SparkSession, base: str) -> DataFrame:
    """Publish jobs as the command log leaves them; return the jobs that an applied command names."""
    result = A.replay(*load(spark, base, *TABLES))
    named = result.decisions.where(F.col("outcome").isin("assigned", "returned")).select(F.col("job_id").alias("id"))
    outcome = result.jobs.join(named.distinct(), "id", "left_semi").select("id", "device_count", "updated_at")
    return publish_change(spark, "jobs_after_assignments", Change(outcome, {"jobs": result.jobs}))


def run_remove_job_devices(spark: SparkSession, base: str) -> DataFrame:
    outcome, tables = A.remove_job_devices(*load(spark, base, *TABLES))
    return publish_change(spark, "remove_job_devices", Change(outcome, tables))
