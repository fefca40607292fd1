"""Session settings the jobs rely on.

Jobs never create a session themselves; they read what the cluster set.  Two
locations matter:

* ``spark.checkpoint.dir`` - a shared folder for cutting lineage.  Jobs read it
  from the session and only fill it in when it is unset (local runs, tests).
* ``spark.assetflow.output.dir`` - where jobs publish tables.  When unset, jobs
  publish under ``<checkpoint dir>/assetflow-output``.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.assetflow.output.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, choosing a local one only when none is set."""
    try:
        sc = spark.sparkContext
    except Exception:
        sc = None  # sessions without a local SparkContext (Spark Connect) keep it in the conf
    if sc is not None:
        current = sc.getCheckpointDir()
        if current:
            return current
        configured = sc.getConf().get("spark.checkpoint.dir")
    else:
        configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        # A local session (tests, a laptop) may use a folder of its own; executors elsewhere could not read it.
        if sc is None or not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="assetflow-ckpt-")
    if sc is not None:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    spark.conf.set("spark.checkpoint.dir", configured)
    return configured


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs publish their tables."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/assetflow-output"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; never reused, so no write clobbers a reader."""
    return f"{output_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """Write ``df`` once to the shared checkpoint folder and continue from the written copy.

    Used where one computed frame feeds several writes or an iteration, so the
    plan behind it runs once and its lineage is cut; an executor lost later
    re-reads the files instead of recomputing from the raw inputs.  A Parquet
    copy costs one pass (``checkpoint()`` would compute the frame twice) and
    lets later readers prune columns.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/frames/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
