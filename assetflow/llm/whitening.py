"""Whitening of embeddings, with covariances recovered from variances alone.

For two dimensions a and b, ``2 cov(a, b) = var(a + b) - var(a) - var(b)``.  So one
kind of aggregate is enough: the sum of squared centred values, for every
dimension and for the sum of every pair of dimensions.  Components are made integers first,
which keeps these sums exact however the rows are spread over tasks; only the finished
covariance matrix is turned into floating point and given to ``eigh``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assetflow.config import materialize
from assetflow.llm.shingles import released
from assetflow.llm.vectors import as_integers, matrix

SCALE, SHIFT = 64, 1_000_000
#: Rows whose squares are summed at once in 64 bits.
CHUNK = 1 << 14


@dataclass
class Whitening:
    """What turns an integer vector x into whitened components: ``(x - sums / n) @ directions``."""

    n: int
    sums: list[int]
    directions: np.ndarray
    eigenvalues: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def project(self, x: np.ndarray) -> np.ndarray:
        """One row of whitened components per vector; NaN where all vectors agree."""
        base = np.array([s // self.n for s in self.sums])
        rest = np.array([s % self.n / self.n for s in self.sums])
        return ((x - base) - rest) @ self.directions

    def deviations(self, x: np.ndarray) -> list[int]:
        """Exact sum over dimensions of (n * x - sums) ** 2 for each vector."""
        base = np.array([s // self.n for s in self.sums])
        rest = np.array([s % self.n for s in self.sums], dtype=object)
        y = x - base
        largest = self.n * (int(np.abs(y).max(initial=0)) + 1)
        kind = np.int64 if y.shape[1] * largest**2 < 2**63 else object
        scaled = y.astype(kind) * self.n - rest.astype(kind)
        return (scaled * scaled).sum(axis=1).tolist()


def squared_sums(y: np.ndarray) -> np.ndarray:
    """Sums over rows of y_a ** 2 and (y_a + y_b) ** 2, in the order a, (a, a + 1), ..., for every a."""
    columns = np.ascontiguousarray(y.T)
    sums = []
    for a in range(len(columns)):
        sums.append(columns[a : a + 1] @ columns[a])
        pair = columns[a] + columns[a + 1 :]
        sums.append(np.einsum("ij,ij->i", pair, pair))
    return np.concatenate(sums)


def covariance(n: int, rest: list[int], squares: list[int]) -> np.ndarray:
    """The covariance matrix from the results of ``squared_sums``.

    ``rest`` holds the sums of the same values, by which they miss being centred.  Numerators are whole
    numbers, rounded once at the end.
    """
    size = len(rest)
    numbers = iter(squares)
    spread = {}
    for a in range(size):
        spread[a, a] = n * next(numbers) - rest[a] ** 2
        for b in range(a + 1, size):
            spread[a, b] = n * next(numbers) - (rest[a] + rest[b]) ** 2
    out = np.empty((size, size))
    for a in range(size):
        out[a, a] = spread[a, a] / n**2
        for b in range(a + 1, size):
            out[a, b] = out[b, a] = (spread[a, b] - spread[a, a] - spread[b, b]) / (2 * n**2)
    return out


def _totals(frame: DataFrame, per_batch, kind: str) -> list:
    """Element-wise sums of what ``per_batch`` makes of each batch of vectors; tasks send one row each."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in released(batches):
            x = matrix(batch.column("embedding"))
            for at in range(0, len(x), CHUNK):
                part = per_batch(x[at : at + CHUNK])
                total = part if total is None else total + part
        if total is not None:
            values = pa.array([Decimal(v) for v in total.tolist()], pa.decimal128(38, 0)) if kind != "double" else pa.array(total)
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), values], ["at", "value"])

    parts = frame.select("embedding").mapInArrow(sums, f"at int, value {kind}")
    rows = parts.groupBy("at").agg(F.sum("value").alias("value")).collect()  # one row per pair of dimensions
    return [value if kind == "double" else int(value) for _, value in sorted(map(tuple, rows))]


def fit_whitening(distinct: DataFrame, components: int) -> Whitening | None:
    """Fit on integer vectors (embedding), each counted once; None without any."""
    counted = _totals(distinct, lambda x: np.append(x.sum(axis=0), len(x)).astype(object), "decimal(38,0)")
    if not counted:
        return None
    *sums, n = counted
    base = np.array([s // n for s in sums])
    squares = _totals(distinct, lambda x: squared_sums(x - base).astype(object), "decimal(38,0)")
    matrix_ = covariance(n, [s % n for s in sums], squares)
    values, vectors = np.linalg.eigh(matrix_)
    values, vectors = values[::-1][:components], vectors[:, ::-1][:, :components]
    total = float(np.trace(matrix_))
    real = values > len(sums) * np.finfo(float).eps * total
    with np.errstate(divide="ignore", invalid="ignore"):
        directions = np.where(real, vectors / np.sqrt(values), np.nan)
        explained = np.where(real, values / total, 0.0)
    fitted = Whitening(n, sums, directions, values, explained)
    size = int(real.sum())
    if size:
        # Measured on the whitened vectors themselves.
        def moments(x: np.ndarray) -> np.ndarray:
            z = fitted.project(x)[:, :size]
            return np.concatenate([z.sum(axis=0), (z.T @ z).ravel()])

        found = np.array(_totals(distinct, moments, "double")) / n
        mean, products = found[:size], found[size:].reshape(size, size)
        fitted.identity_error = float(np.abs(products - np.outer(mean, mean) - np.eye(size)).max())
    return fitted


def whiten(table: DataFrame, components: int = 16) -> DataFrame:
    """Whitened components of (vec_id, embedding): vec_id, deviation, whitened, and the fit's figures.

    Vectors become integers floor(64 * component) + 1,000,000.  The fit counts every distinct vector once,
    so repeated rows do not weigh more; each row of the table still gets its own result.  ``whitened`` is an array
    with one number per component, null where no variance is left; ``deviation`` is the exact squared distance
    from the mean, times n squared; n, explained (an array) and identity_error are the same in all rows.
    ``as_integers`` tells which rows have no usable vector and are left out.
    """
    whole = as_integers(table.select("vec_id", "embedding"), SCALE, SHIFT)
    fitted = fit_whitening(materialize(whole.select("embedding").distinct()), components)
    schema = "vec_id long, deviation decimal(38,0), whitened array<double>"

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in released(batches):
            x = matrix(batch.column("embedding"))
            z = fitted.project(x)
            flat = pa.array(z.ravel(), from_pandas=True)
            deviations = fitted.deviations(x)
            small = all(d < 2**63 for d in deviations)
            exact = pa.array(deviations, pa.int64()).cast(pa.decimal128(38, 0)) if small else pa.array(map(Decimal, deviations), pa.decimal128(38, 0))
            offsets = pa.array(np.arange(len(x) + 1, dtype=np.int32) * z.shape[1])
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").cast(pa.int64()), exact, pa.ListArray.from_arrays(offsets, flat)], ["vec_id", "deviation", "whitened"]
            )

    if fitted is None:
        found, n, explained, error = table.sparkSession.createDataFrame([], schema), 0, [], 0.0
    else:
        found = whole.mapInArrow(rows, schema)
        n, explained, error = fitted.n, fitted.explained.tolist(), fitted.identity_error
    return found.select(
        "*",
        F.lit(n).cast("long").alias("n"),
        F.array(*map(F.lit, explained)).cast("array<double>").alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def whitened_components(table: DataFrame, components: int = 16) -> DataFrame:
    """The result of ``whiten`` with one row per vector and component, numbered from 1.

    ``deviation`` is null where it does not fit 64 bits.
    """
    found = whiten(table, components)
    return found.select(
        "vec_id", "n", F.col("deviation").try_cast("long").alias("deviation"), "explained", "identity_error", F.posexplode("whitened").alias("at", "whitened")
    ).select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "whitened",
        F.get("explained", F.col("at")).alias("explained"), "identity_error",
    )
