"""Helpers shared by the batch jobs."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assetflow.config import output_root
from assetflow.sources.tables import read_table


def load(spark: SparkSession, base: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, name, base) for name in names]


def job_dir(spark: SparkSession, job: str, base: str) -> str:
    """The lasting output folder of ``job`` over the tables in ``base``: a later run continues there."""
    digest = hashlib.sha1(base.rstrip("/").encode()).hexdigest()[:12]
    return f"{output_root(spark)}/{job}/{digest}"


def requests_of(change_requests: DataFrame, entity: str, op: str) -> DataFrame:
    return change_requests.where((F.col("entity") == entity) & (F.col("op") == op))
