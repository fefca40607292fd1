"""Publishing a change: all new snapshots plus its outcome and rejection log, as one version."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from assetflow.config import output_root
from assetflow.operators.changes import Change
from assetflow.sources.snapshots import SnapshotStore


def publish_change(spark: SparkSession, job: str, change: Change) -> DataFrame:
    """Write every table of ``change`` under one new committed version; return the stored outcome.

    Returning the outcome read back from storage means the result the caller
    sees is exactly what was published, and the plan is not run twice.
    """
    store = SnapshotStore(spark, f"{output_root(spark)}/{job}")
    tables = dict(change.tables)
    tables["outcome"] = change.outcome
    if change.rejected is not None:
        tables["rejected"] = change.rejected
    version = store.publish(tables)
    return store.read("outcome", version)
