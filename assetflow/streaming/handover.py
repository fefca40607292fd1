"""Live check of handed-out devices: the first scan of each assigned device since its assignment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assetflow.config import materialize
from assetflow.operators.base import open_pairs
from assetflow.streaming.runner import batch_path, run_available

UPDATE_SCHEMA = "pair_id bigint, first_scan timestamp_ntz, batch int"


def first_scans(scans: DataFrame, pairs: DataFrame) -> DataFrame:
    """``pair_id`` and ``first_scan``: the earliest scan of the device at or after the assignment, for ``pairs`` that have one.

    Scans and assignments (pair_id, device_id, assigned_at) of a device and day are put in order together, so none is
    compared with all others.  An assignment with no later scan on its own day takes the first one of the next day with scans.
    """
    seen = scans.where(F.col("device_id").isNotNull() & F.col("scan_timestamp").isNotNull()).select(
        "device_id", F.to_date("scan_timestamp").alias("day"), F.col("scan_timestamp").alias("at")
    )
    assigned = pairs.select("device_id", F.to_date("assigned_at").alias("day"), F.col("assigned_at").alias("at"), "pair_id")
    daily = seen.groupBy("device_id", "day").agg(F.min("at").alias("at")).unionByName(
        assigned.select("device_id", "day").distinct(), allowMissingColumns=True
    )
    next_days = Window.partitionBy("device_id").orderBy(F.unix_date("day").desc()).rangeBetween(Window.unboundedPreceding, -1)
    following = daily.withColumn("at", F.min("at").over(next_days)).where(F.col("at").isNotNull())
    not_before = Window.partitionBy("device_id", "day").orderBy(F.desc("at"))  # rows of the same time included
    return (
        seen.unionByName(following)
        .unionByName(assigned, allowMissingColumns=True)
        .withColumn("first_scan", F.min(F.when(F.col("pair_id").isNull(), F.col("at"))).over(not_before))
        .where(F.col("pair_id").isNotNull() & F.col("first_scan").isNotNull())
        .select("pair_id", "first_scan")
    )


def run_handover_check(spark: SparkSession, scans_stream: DataFrame, job_devices: DataFrame, out: str) -> DataFrame:
    """Write changed rows per micro-batch; return every open assignment with its first scan, if any.

    A batch is compared with what earlier ones wrote, so late scans count, copies change nothing, and a repeated batch
    writes the same rows again.
    """
    pairs = open_pairs(job_devices).select(F.col("id").alias("pair_id"), "job_id", "device_id")
    dated = materialize(
        open_pairs(job_devices).where(F.col("assigned_at").isNotNull()).select(F.col("id").alias("pair_id"), "device_id", "assigned_at")
    )

    def known(before: int | None = None) -> DataFrame:
        updates = spark.read.schema(UPDATE_SCHEMA).parquet(f"{out}/updates")
        if before is not None:
            updates = updates.where(F.col("batch") < before)
        return updates.groupBy("pair_id").agg(F.min("first_scan").alias("first_scan"))

    def write(batch: DataFrame, batch_id: int) -> None:
        found = first_scans(batch, dated)
        if batch_id:
            earlier = known(batch_id).withColumnRenamed("first_scan", "_known")
            news = F.col("_known").isNull() | (F.col("first_scan") < F.col("_known"))
            found = found.join(earlier, "pair_id", "left").where(news).drop("_known")
        found.write.mode("overwrite").parquet(batch_path(f"{out}/updates", batch_id))

    run_available(scans_stream, f"{out}/checkpoint", write)
    return pairs.join(known(), "pair_id", "left")
