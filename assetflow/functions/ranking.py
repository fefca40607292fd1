"""Global ranks and running sums without single-task windows.

A window with no PARTITION BY (or one partitioned by a hot key) sorts its whole
input in one task.  These helpers split the ordering column into fixed-width
value buckets instead: counts per bucket form a small table whose prefix sums
give each bucket's offset, and the final ranking runs per bucket in parallel.
Because the ordering column is unique within a partition, a bucket of width
``w`` never holds more than ``w`` rows, so no task grows with the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from assetflow.functions.sizing import sized_broadcast

DEFAULT_BUCKET_WIDTH = 1 << 20


def prefix_sum(
    df: DataFrame,
    value: str,
    order_col: str,
    partition_cols: Sequence[str] = (),
    out: str = "prefix",
    inclusive: bool = True,
    bucket_width: int | None = None,
) -> DataFrame:
    """Add ``out`` = running sum of ``value`` ordered by ``order_col`` within ``partition_cols``.

    ``order_col`` must be an integer column that is unique within each partition.
    ``bucket_width`` defaults to ``DEFAULT_BUCKET_WIDTH``.
    """
    bucket_width = bucket_width or DEFAULT_BUCKET_WIDTH
    pcols = list(partition_cols)
    bucket = "__bucket"
    with_bucket = df.withColumn(bucket, F.floor(F.col(order_col) / F.lit(bucket_width)))
    totals = with_bucket.groupBy(*pcols, bucket).agg(F.sum(value).alias("__total"))
    offsets = totals.withColumn(
        "__offset",
        F.coalesce(
            F.sum("__total").over(
                Window.partitionBy(*pcols).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).drop("__total")
    frame = Window.partitionBy(*pcols, bucket).orderBy(order_col)
    frame = frame.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    joined = with_bucket.join(sized_broadcast(offsets), [*pcols, bucket], "left")
    return joined.withColumn(
        out, F.col("__offset") + F.coalesce(F.sum(value).over(frame), F.lit(0))
    ).drop(bucket, "__offset")


def rank_by(
    df: DataFrame,
    order_col: str,
    partition_cols: Sequence[str] = (),
    out: str = "rank",
    bucket_width: int | None = None,
) -> DataFrame:
    """Add ``out`` = 1-based rank of ``order_col`` (unique per partition) within ``partition_cols``."""
    ranked = prefix_sum(
        df.withColumn("__one", F.lit(1).cast("long")),
        "__one",
        order_col,
        partition_cols,
        out=out,
        bucket_width=bucket_width,
    )
    return ranked.drop("__one")
