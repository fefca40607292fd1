"""Typed scans of the stored tables.

Each table is read with its declared schema instead of an inferred one, so a
file with a drifted type fails loudly rather than changing query results.
Parquet is the default format; ``read_jdbc_table`` covers a relational source
read in parallel slices of ``id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from assetflow.schemas import schema_of


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, name: str, base: str, fmt: str = "parquet") -> DataFrame:
    """Read stored table ``name`` under folder ``base`` with its declared schema."""
    reader = spark.read.schema(schema_of(name))
    if fmt == "parquet":
        return reader.parquet(table_path(base, name))
    return reader.format(fmt).load(f"{base.rstrip('/')}/{name}")


def read_jdbc_table(
    spark: SparkSession,
    name: str,
    url: str,
    properties: dict[str, str],
    lower_id: int,
    upper_id: int,
    num_partitions: int,
) -> DataFrame:
    """Read ``name`` from a database in ``num_partitions`` parallel ranges of ``id``."""
    df = spark.read.jdbc(
        url,
        name,
        column="id",
        lowerBound=lower_id,
        upperBound=upper_id,
        numPartitions=num_partitions,
        properties=properties,
    )
    wanted = schema_of(name)
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in wanted.fields])


def register_views(tables: dict[str, DataFrame]) -> None:
    """Expose DataFrames to ``spark.sql`` under their table names."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def read_scans_by_day(spark: SparkSession, path: str, start=None, end=None) -> DataFrame:
    """Read a day-partitioned scan table, pruning folders outside ``start`` .. ``end`` (inclusive dates).

    Spark does not derive a filter on the ``day`` folder column from one on
    ``scan_timestamp``, so the date bounds are applied to both: the first
    skips whole folders, the second keeps the exact rows.
    """
    from pyspark.sql import functions as F

    from assetflow.functions.time import date_lit, in_range

    schema = schema_of("scans").add("day", "date")
    df = spark.read.schema(schema).parquet(path)
    if start is not None:
        df = df.where(F.col("day") >= date_lit(start))
    if end is not None:
        df = df.where(F.col("day") <= date_lit(end))
    if start is not None and end is not None:
        df = df.where(in_range("scan_timestamp", start, end))
    return df
