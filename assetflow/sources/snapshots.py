"""Versioned table snapshots.

Parquet folders cannot be updated in place, so a change to several tables is
published as a new version: every table is written under
``<root>/v=<version>/<table>`` and, only after all writes have finished, a
commit record is written to ``<root>/_commits/<version>``.  Readers pick the
newest committed version, so they never see half of a change, and a failed
job leaves an uncommitted folder that no reader uses.  One writer per root is
assumed.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def write_all(writes: list[tuple[DataFrame, str]], parallel: int = 4) -> None:
    """Write independent frames as concurrent Spark jobs; raise if any write fails.

    Each write goes to its own new folder, so a failed attempt leaves nothing a
    reader would pick up, and running them side by side keeps the cluster busy
    while small tables are written.
    """
    if len(writes) <= 1:
        for df, path in writes:
            df.write.mode("overwrite").parquet(path)
        return
    with ThreadPoolExecutor(max_workers=min(parallel, len(writes))) as pool:
        futures = [pool.submit(lambda d, p: d.write.mode("overwrite").parquet(p), df, path) for df, path in writes]
        for future in futures:
            future.result()


def new_version() -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def is_missing_path(error: AnalysisException) -> bool:
    """The read failed because nothing has been written there yet; any other fault must not pass for that."""
    return error.getCondition() == "PATH_NOT_FOUND"


class SnapshotStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, version: str, name: str) -> str:
        return f"{self.root}/v={version}/{name}"

    def publish(
        self,
        tables: dict[str, DataFrame],
        version: str | None = None,
        appended: dict[str, DataFrame] | None = None,
    ) -> str:
        """Write all ``tables`` (whole snapshots) and ``appended`` (new rows only) as one version, then commit.

        Append-only tables such as the scan log are stored as one part per
        version, so a version costs the size of its new rows, not of the table.
        """
        version = version or new_version()
        appended = appended or {}
        writes = [(df, self.path(version, name)) for name, df in tables.items()]
        writes += [(df, self.path(version, "_append_" + name)) for name, df in appended.items()]
        write_all(writes)
        record = self.spark.createDataFrame(
            [(version, sorted(tables) + ["_append_" + n for n in sorted(appended)])],
            "version string, tables array<string>",
        )
        record.coalesce(1).write.mode("overwrite").json(f"{self.root}/_commits/{version}")
        return version

    def versions(self) -> list[str]:
        try:
            commits = self.spark.read.option("recursiveFileLookup", "true").json(f"{self.root}/_commits")
        except AnalysisException as error:
            if not is_missing_path(error):
                raise
            return []
        return sorted(r[0] for r in commits.select("version").distinct().collect())

    def latest(self) -> str | None:
        found = self.versions()
        return found[-1] if found else None

    def read_appended(self, name: str, schema) -> DataFrame:
        """All committed parts of append-only table ``name`` (empty when none)."""
        parts = []
        try:
            commits = self.spark.read.option("recursiveFileLookup", "true").json(f"{self.root}/_commits").collect()
        except AnalysisException as error:
            if not is_missing_path(error):
                raise
            commits = []
        for row in commits:
            if "_append_" + name in (row["tables"] or []):
                parts.append(self.path(row["version"], "_append_" + name))
        if not parts:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*parts)

    def read(self, name: str, version: str | None = None) -> DataFrame:
        version = version or self.latest()
        if version is None:
            raise FileNotFoundError(f"no committed version under {self.root}")
        return self.spark.read.parquet(self.path(version, name))
