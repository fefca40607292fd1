"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = (
    "jobs devices scans job_devices maintenance_log device_rates settings accounts "
    "scan_requests change_requests assign_commands"
).split()


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base}/{name}.parquet')")
    return con


def norm(value):
    if value is None:
        return (0, "")
    if isinstance(value, float):
        if math.isnan(value):
            return (1, "nan")
        return (1, round(value, 6))
    if isinstance(value, decimal.Decimal):
        return (1, round(float(value), 6))
    if isinstance(value, bool):
        return (2, value)
    if isinstance(value, int):
        return (1, float(value))
    if isinstance(value, dt.datetime):
        return (3, value.replace(tzinfo=None).isoformat())
    if isinstance(value, dt.date):
        return (3, value.isoformat())
    if isinstance(value, (list, tuple)):
        return (4, tuple(norm(v) for v in value))
    return (5, str(value))


def rows_of_spark(df):
    return sorted(tuple(norm(v) for v in row) for row in df.collect())


def rows_of_duck(con, sql):
    return sorted(tuple(norm(v) for v in row) for row in con.execute(sql).fetchall())
