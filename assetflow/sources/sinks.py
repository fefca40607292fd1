"""Sinks: day-partitioned tables, JSON lines and CSV exports.

Every writer targets a folder that the caller has not written before (see
``assetflow.config.new_run_dir`` and the snapshot store), so a reader of an
older version is never disturbed and a retried write replaces only its own
output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

NTZ_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"


def clustered_by_day(df: DataFrame, ts_col: str, day_col: str = "day") -> DataFrame:
    """``df`` with the date of ``ts_col``, arranged so that each task writes few day folders.

    The ``rebalance`` hint gathers a day's rows, and adaptive execution splits a
    large day over several tasks.
    """
    return df.withColumn(day_col, F.to_date(ts_col)).hint("rebalance", F.col(day_col))


def write_by_day(df: DataFrame, path: str, ts_col: str, day_col: str = "day") -> None:
    """Write ``df`` as Parquet with one folder per date of ``ts_col``."""
    clustered_by_day(df, ts_col, day_col).write.mode("errorifexists").partitionBy(day_col).parquet(path)


def json_lines(df: DataFrame, key: str = "id") -> DataFrame:
    """``key`` and one JSON object per row with every column, nulls kept, ISO timestamps."""
    options = {"ignoreNullFields": "false", "timestampNTZFormat": NTZ_FORMAT, "timestampFormat": NTZ_FORMAT}
    return df.select(F.col(key), F.to_json(F.struct(*[F.col(c) for c in df.columns]), options).alias("json"))


def export_json(df: DataFrame, path: str, key: str = "id") -> None:
    """Write ``df`` as JSON lines (one object per row) into the folder ``path``."""
    json_lines(df, key).select("json").write.mode("errorifexists").text(path)


def read_json_lines(spark: SparkSession, path: str, key: str = "id") -> DataFrame:
    """Read back JSON lines written by ``export_json`` as ``key`` and the line text."""
    lines = spark.read.text(path)
    return lines.select(
        F.get_json_object("value", f"$.{key}").cast("bigint").alias(key),
        F.col("value").alias("json"),
    )


# Values are written exactly as stored: no trimming, NULL as an empty field, '' as "".
CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "escape": '"',
    "multiLine": "true",
}


def export_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV with a header row; text holding commas, quotes or newlines is quoted."""
    df.write.mode("errorifexists").options(**CSV_OPTIONS, emptyValue='""').csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV written by ``export_csv``: an empty field is NULL, a quoted empty field is ''."""
    return spark.read.schema(schema).options(**CSV_OPTIONS, nullValue="\u0000").csv(path)


def write_table(df: DataFrame, name: str, target: str, mode: str = "errorifexists", day_of: str | None = None) -> str:
    """Persist ``df`` as table ``name`` under folder ``target``; returns the table's path.

    ``mode`` is a Spark save mode ('append' adds rows, 'errorifexists' refuses
    to touch an existing table).  With ``day_of`` the table gets one folder
    per date of that timestamp column.
    """
    path = f"{target.rstrip('/')}/{name}"
    if day_of is None:
        df.write.mode(mode).parquet(path)
        return path
    clustered_by_day(df, day_of).write.mode(mode).partitionBy("day").parquet(path)
    return path


def write_jdbc_table(df: DataFrame, name: str, url: str, properties: dict[str, str], mode: str = "append") -> None:
    """Write ``df`` into database table ``name``, one connection per partition."""
    df.write.jdbc(url, name, mode=mode, properties=properties)
