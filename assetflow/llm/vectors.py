"""Vectors that exact integer arithmetic can work on."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Largest size of a component, the range of half precision; anything above counts as not finite.
LARGEST = 65504.0


def as_integers(table: DataFrame, scale: int, shift: int = 0) -> DataFrame:
    """``table`` (vec_id, embedding, ...) with ``embedding`` as integers floor(scale * component) + shift.

    Rows whose vector is null or empty, or holds a null or a component that is not finite, are
    left out, and so are vectors of another length than most (of equally common lengths, the largest).
    """
    fit = F.forall("embedding", lambda c: c.isNotNull() & (F.abs(c) <= LARGEST))
    usable = table.where((F.size("embedding") > 0) & fit)
    lengths = usable.groupBy(F.size("embedding").alias("n")).count()
    most = lengths.orderBy(F.desc("count"), F.desc("n")).first()
    usable = usable.where(F.size("embedding") == (most["n"] if most else 0))
    whole = F.transform("embedding", lambda c: (F.floor(c.cast("double") * scale) + shift).cast("int"))
    return usable.withColumn("embedding", whole)


def matrix(column: pa.ListArray) -> np.ndarray:
    """The lists of a column, all of one length, as the rows of a 64-bit matrix."""
    return column.flatten().to_numpy().astype(np.int64).reshape(len(column), -1)
