"""Broadcast hints that are backed by a size check.

``sized_broadcast`` asks the optimizer for its size estimate of a DataFrame and
adds a broadcast hint only when the estimate is under the session's
``spark.sql.autoBroadcastJoinThreshold`` (or an explicit limit).  Larger inputs
keep a shuffle join, where adaptive execution can still split skewed keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_LIMIT = 10 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int | None:
    """The optimizer's size estimate in bytes, or None when it is not available."""
    try:
        stats = df._jdf.queryExecution().optimizedPlan().stats()
        return int(stats.sizeInBytes().toString())
    except Exception:
        return None


def broadcast_limit(df: DataFrame) -> int:
    try:
        raw = df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    except Exception:
        return DEFAULT_LIMIT
    text = str(raw).strip().lower()
    units = {"b": 1, "k": 1 << 10, "kb": 1 << 10, "m": 1 << 20, "mb": 1 << 20, "g": 1 << 30, "gb": 1 << 30}
    for suffix in sorted(units, key=len, reverse=True):
        if text.endswith(suffix):
            return int(float(text[: -len(suffix)]) * units[suffix])
    return int(text)


def sized_broadcast(df: DataFrame, limit: int | None = None) -> DataFrame:
    """``broadcast(df)`` when its estimated size is within ``limit``; ``df`` unchanged otherwise."""
    cap = broadcast_limit(df) if limit is None else limit
    size = estimated_bytes(df)
    if cap > 0 and size is not None and size <= cap:
        return F.broadcast(df)
    return df
