"""Compression of vectors to short codes: k-means over parts of vectors, sped up by metric trees.

A vector is cut into parts, and each part is replaced by the number of the nearest
entry of a small codebook.  To fit the codebooks, every block of vectors gets one
metric tree per part position, built once and used in every round:

* Middle out: a ball over all points grows about sqrt(n) anchors, each new one at the
  point furthest from its own anchor, taking over the points that are nearer to it.
  Anchors are merged pairwise upwards into larger balls, and grow anchors of their own
  downwards.
* Every ball caches the sum and the number of its points.
* In a round, each ball inherits the list of entries that may still be nearest to some of its
  points, and drops those that its best entry beats throughout the ball.  Once one
  entry is left, the ball is owned: its cached sum is added as a whole.  Only points of the
  smallest balls that no entry owns are compared one by one, with their shortened lists.

Points are integers, so sums, distances and ties are exact.
"""

from __future__ import annotations

import hashlib
import io
from collections.abc import Iterator
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from assetflow.config import materialize
from assetflow.functions.sizing import sized_broadcast
from assetflow.llm.shingles import released
from assetflow.llm.vectors import as_integers, matrix

SCALE = 256
#: Vectors per block.
BLOCK = 5_000
#: Added to bounds in floating point, so that rounding never drops an entry.
MARGIN = 1e-6


@dataclass
class Forest:
    """The trees of one block: balls with every parent before its children, then the points by smallest ball."""

    parent: np.ndarray  # -1 for the ball over all points of a part position
    depth: np.ndarray
    part: np.ndarray
    centre: np.ndarray
    radius: np.ndarray
    total: np.ndarray
    count: np.ndarray
    ball: np.ndarray  # of each point: its smallest ball
    row: np.ndarray  # of each point: its vector in the block
    point: np.ndarray


def _starts(groups: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    return np.flatnonzero(np.append(True, groups[1:] != groups[:-1])) if len(groups) else np.empty(0, np.int64)


def grow_anchors(points: np.ndarray, ball: np.ndarray) -> np.ndarray:
    """Split every ball into about sqrt(its size) smaller ones around anchors; returns each point's anchor, a point's index.

    ``ball`` is sorted.  All balls grow one anchor at a time side by side.
    """
    starts = _starts(ball)
    sizes = np.diff(np.append(starts, len(ball)))
    own = np.repeat(np.arange(len(starts)), sizes)
    wanted = np.ceil(np.sqrt(sizes)).astype(int)
    most = int(wanted.max(initial=1))
    anchor = starts[own]
    slot = np.zeros(len(points), dtype=np.int64)  # number of the anchor within its ball
    pivots = np.zeros((len(starts), most), dtype=np.int64)
    pivots[:, 0] = starts
    away = ((points - points[anchor]) ** 2).sum(axis=1)
    for k in range(1, most):
        furthest = np.maximum.reduceat(away, starts)
        growing = (wanted > k) & (furthest > 0)
        if not growing.any():
            break
        at = np.flatnonzero(away == furthest[own])
        fresh = at[_starts(own[at])]  # the first furthest point of each ball
        # A point can only move if the new anchor is nearer to its own one than twice the point's distance.
        gap = ((points[pivots[:, :k]] - points[fresh][:, None]) ** 2).sum(axis=2)
        gap[~growing] = np.iinfo(np.int64).max
        near = np.flatnonzero(4 * away > gap[own, slot])
        there = ((points[near] - points[fresh[own[near]]]) ** 2).sum(axis=1)
        won = there < away[near]
        near, there = near[won], there[won]
        away[near], anchor[near], slot[near] = there, fresh[own[near]], k
        pivots[:, k] = fresh
    return anchor


def _balls(points: np.ndarray, label: np.ndarray) -> tuple[np.ndarray, ...]:
    """Centre, radius, total and count of the points under each label; ``label`` is sorted."""
    starts = _starts(label)
    count = np.diff(np.append(starts, len(label)))
    total = np.add.reduceat(points, starts, axis=0)
    centre = total / count[:, None]
    own = np.repeat(np.arange(len(starts)), count)
    radius = np.sqrt(np.maximum.reduceat(((points - centre[own]) ** 2).sum(axis=1), starts))
    return centre, radius, total, count


def merge_upwards(centre: np.ndarray, radius: np.ndarray, total: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, ...]:
    """Merge balls pairwise, those with the smallest common ball first, up to one.

    Returns parent, centre, radius, total and count of the given balls followed by the merged ones.
    """
    n = len(centre)
    size = 2 * n - 1
    parent = np.full(size, -1)
    centre = np.concatenate([centre, np.zeros((n - 1, centre.shape[1]))])
    radius, count = np.append(radius, np.zeros(n - 1)), np.append(count, np.zeros(n - 1, dtype=count.dtype))
    total = np.concatenate([total, np.zeros((n - 1, total.shape[1]), dtype=total.dtype)])

    def common(one, others):
        apart = np.sqrt(((centre[others] - centre[one]) ** 2).sum(axis=-1))
        return np.maximum((apart + radius[one] + radius[others]) / 2, np.maximum(radius[one], radius[others]))

    live = np.arange(n)  # the ball in each row of the table of common radii
    table = np.stack([common(k, live) for k in range(n)])
    np.fill_diagonal(table, np.inf)
    for new in range(n, size):
        a, b = divmod(int(table.argmin()), n)
        pair = [live[a], live[b]]
        parent[pair] = new
        total[new], count[new] = total[pair].sum(axis=0), count[pair].sum()
        centre[new] = total[new] / count[new]
        radius[new] = (np.sqrt(((centre[pair] - centre[new]) ** 2).sum(axis=1)) + radius[pair]).max()
        live[a] = new
        table[b], table[:, b] = np.inf, np.inf
        row = np.where(np.isinf(table[a]), np.inf, common(new, live))
        table[a], table[:, a] = row, row
    return parent, centre, radius, total, count


def build_forest(vectors: np.ndarray, parts: int) -> Forest:
    """Metric trees over every part position of the rows of ``vectors``."""
    n, width = len(vectors), vectors.shape[1] // parts
    point = vectors.reshape(n, parts, width).transpose(1, 0, 2).reshape(n * parts, width)
    row, part, ball = np.tile(np.arange(n), parts), np.repeat(np.arange(parts), n), np.repeat(np.arange(parts), n)
    levels = []
    for _ in range(2):  # anchors of the whole, then anchors within each of them
        anchor = grow_anchors(point, ball)
        order = np.lexsort((anchor, ball))
        point, row, part, above, anchor = point[order], row[order], part[order], ball[order], anchor[order]
        ball = np.cumsum(np.append(False, (anchor[1:] != anchor[:-1]) | (above[1:] != above[:-1])))
        starts = _starts(ball)
        levels.append((part[starts], above[starts], *_balls(point, ball)))
    (upper_part, _, *upper), (lower_part, lower_above, *lower) = levels
    parents, depths, owners, balls, place = [], [], [], [], np.zeros(len(upper_part), dtype=np.int64)
    size = 0
    for k in range(parts):
        own = np.flatnonzero(upper_part == k)
        parent, *merged = merge_upwards(*(values[own] for values in upper))
        depth = np.zeros(len(parent), dtype=np.int64)
        for at in range(len(parent) - 2, -1, -1):  # a ball's parent comes after it
            depth[at] = depth[parent[at]] + 1
        place[own] = size + np.arange(len(own))
        parents.append(np.where(parent < 0, -1, parent + size))
        depths.append(depth)
        owners.append(np.full(len(parent), k))
        balls.append(merged)
        size += len(parent)
    parent, depth = np.concatenate(parents), np.concatenate(depths)
    above = place[lower_above]
    return Forest(
        np.append(parent, above), np.append(depth, depth[above] + 1), np.append(np.concatenate(owners), lower_part),
        *(np.concatenate([*both[:-1], both[-1]]) for both in zip(*balls, lower, strict=True)),
        ball + size, row, point,
    )


def narrow_lists(forest: Forest, codebooks: np.ndarray) -> np.ndarray:
    """Which entries (columns) may be nearest to a point of each ball (rows); equal entries count once, by the first."""
    parts, entries, _ = codebooks.shape
    start = np.zeros((parts, entries), dtype=bool)
    for part, book in enumerate(codebooks):
        start[part, np.unique(book, axis=0, return_index=True)[1]] = True
    listed = np.zeros((len(forest.parent), entries), dtype=bool)
    for level in range(forest.depth.max() + 1):
        at = np.flatnonzero(forest.depth == level)
        listed[at] = listed[forest.parent[at]] if level else start[forest.part[at]]
        at = at[listed[at].sum(axis=1) > 1]
        if not len(at):
            continue
        books = codebooks[forest.part[at]]
        away = np.where(listed[at], ((books - forest.centre[at][:, None]) ** 2).sum(axis=2), np.inf)
        best = away.argmin(axis=1)
        rows = np.arange(len(at))
        apart = np.sqrt(((books - books[rows, best][:, None]) ** 2).sum(axis=2))
        # Throughout a ball, the squared distances to two entries differ from those at its centre by at most this.
        reach = 2 * apart * forest.radius[at][:, None]
        behind = away - away[rows, best][:, None]
        listed[at] &= behind <= reach + 1e-9 * away + MARGIN
    return listed


def compare(forest: Forest, points: np.ndarray, listed: np.ndarray, codebooks: np.ndarray) -> np.ndarray:
    """The nearest listed entry of each of ``points`` (indices), the first of equally near ones."""
    if not len(points):
        return np.empty(0, dtype=np.int64)
    pair, entry = np.nonzero(listed[forest.ball[points]])
    own = points[pair]
    away = ((forest.point[own] - codebooks[forest.part[forest.ball[own]], entry]) ** 2).sum(axis=1)
    nearest = np.minimum.reduceat(away, _starts(pair))
    at = np.flatnonzero(away == nearest[pair])
    return entry[at[_starts(pair[at])]]


def entry_sums(forest: Forest, codebooks: np.ndarray) -> np.ndarray:
    """Per part position and entry, the number and the sum of the points nearest to it."""
    parts, entries, width = codebooks.shape
    listed = narrow_lists(forest, codebooks)
    owned = listed.sum(axis=1) == 1
    whole = np.flatnonzero(owned & ~((forest.parent >= 0) & owned[forest.parent]))
    loose = np.flatnonzero(~owned[forest.ball])
    slot = np.append(
        forest.part[whole] * entries + listed[whole].argmax(axis=1),
        forest.part[forest.ball[loose]] * entries + compare(forest, loose, listed, codebooks),
    )
    count = np.append(forest.count[whole], np.ones(len(loose), dtype=np.int64))
    out = np.zeros((parts * entries, width + 1), dtype=np.int64)
    np.add.at(out, slot, np.column_stack([count, np.concatenate([forest.total[whole], forest.point[loose]])]))
    return out.reshape(parts, entries, width + 1)


def encode_block(forest: Forest, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes (one entry number per part) and squared errors of a block's vectors."""
    listed = narrow_lists(forest, codebooks)
    entry = listed.argmax(axis=1)[forest.ball]
    loose = np.flatnonzero((listed.sum(axis=1) > 1)[forest.ball])
    entry[loose] = compare(forest, loose, listed, codebooks)
    part = forest.part[forest.ball]
    error = ((forest.point - codebooks[part, entry]) ** 2).sum(axis=1)
    shape = (len(forest.row) // len(codebooks), len(codebooks))
    codes, errors = np.zeros(shape, dtype=np.uint8), np.zeros(shape, dtype=np.int64)
    codes[forest.row, part], errors[forest.row, part] = entry, error
    return codes, errors.sum(axis=1)


def _packed(forest: Forest) -> bytes:
    out = io.BytesIO()
    slim = {f.name: getattr(forest, f.name) for f in fields(Forest)}
    for name in ("parent", "depth", "part", "count", "ball", "row", "point"):
        slim[name] = slim[name].astype(np.int32)
    np.savez(out, **slim)
    return out.getvalue()


def _unpacked(data: bytes) -> Forest:
    with np.load(io.BytesIO(data)) as stored:
        return Forest(**{name: stored[name].astype(np.int64) if stored[name].dtype == np.int32 else stored[name] for name in stored.files})


def _build(parts: int):
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in released(batches):
            for at in range(0, batch.num_rows, BLOCK):
                some = batch.slice(at, BLOCK)
                forest = build_forest(matrix(some.column("embedding")), parts)
                kept = pa.ListArray.from_arrays(pa.array([0, some.num_rows], pa.int32()), some.column("kept"))
                yield pa.RecordBatch.from_arrays([kept, pa.array([_packed(forest)], pa.binary())], ["kept", "forest"])

    return blocks


def refined(blocks: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """One round: every entry becomes the rounded-down mean of the points nearest to it; unused entries stay."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(codebooks.shape[:2] + (codebooks.shape[2] + 1,), dtype=np.int64)
        for batch in released(batches):
            for data in batch.column("forest"):
                total += entry_sums(_unpacked(data.as_py()), codebooks)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at.astype(np.int32)), pa.array(total.ravel()[at])], ["at", "value"])

    parts = blocks.select("forest").mapInArrow(sums, "at int, value long")
    rows = parts.groupBy("at").agg(F.sum("value")).collect()  # at most one row per number in the codebooks
    total = np.zeros(codebooks.shape[:2] + (codebooks.shape[2] + 1,), dtype=np.int64)
    for at, value in rows:
        total.ravel()[at] = value
    count = total[..., :1]
    return np.where(count > 0, total[..., 1:] // np.maximum(count, 1), codebooks)


def vector_codes(
    table: DataFrame, keep: tuple[str, ...] = (), parts: int = 16, entries: int = 64, rounds: int = 2
) -> tuple[DataFrame, np.ndarray]:
    """Codes of (vec_id, embedding), and the codebooks as an array of part, entry and position.

    Components become integers floor(256 * component); the vectors' length must be a multiple of ``parts``.
    The codebooks start as the parts of the ``entries`` (at most 256) vectors with the smallest vec_id, and are
    refined ``rounds`` times.  Returned rows hold vec_id, the columns named in ``keep``, code (two hex
    digits per part) and error (the squared distance between the vector and what its code stands for).  Each
    repeated row gets its own result and weighs as often as it occurs.  ``as_integers`` tells which rows have no usable
    vector and are left out; without any vector, the result has no rows and the codebooks no entries.
    """
    whole = as_integers(table.select("vec_id", "embedding", *keep), SCALE)
    first = whole.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(entries).select("embedding").collect()
    length = len(first[0][0]) if first else parts
    if length % parts:
        raise ValueError(f"vectors of {length} components cannot be cut into {parts} equal parts")
    codebooks = np.array([r[0] for r in first], dtype=np.int64).reshape(len(first), parts, length // parts).transpose(1, 0, 2)
    kept = whole.select("embedding", F.struct("vec_id", *keep).alias("kept"))
    rows = StructType().add("kept", kept.schema["kept"].dataType)
    listed = f"kept array<{rows['kept'].dataType.simpleString()}>, forest binary"
    blocks = materialize(kept.mapInArrow(_build(parts), listed))
    for _ in range(rounds if first else 0):
        codebooks = refined(blocks, codebooks)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in released(batches):
            for at, data in enumerate(batch.column("forest")):
                codes, errors = encode_block(_unpacked(data.as_py()), codebooks)
                digits, size = codes.tobytes().hex(), 2 * parts
                text = pa.array([digits[k : k + size] for k in range(0, len(digits), size)], pa.string())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("kept").slice(at, 1).flatten(), text, pa.array(errors)], ["kept", "code", "error"]
                )

    found = blocks.mapInArrow(encoded, rows.add("code", "string").add("error", "long"))
    return found.select("kept.*", "code", "error"), codebooks


def codes_by_label(table: DataFrame) -> DataFrame:
    """``vector_codes`` of (vec_id, embedding, label) with the error summed per label and a digest of the codebooks.

    Rows without a label form one group.
    """
    found, codebooks = vector_codes(table, keep=("label",))
    found = materialize(found)
    sums = materialize(found.groupBy("label").agg(F.sum("error").alias("label_error"))).withColumnRenamed("label", "_label")
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    joined = found.join(sized_broadcast(sums), F.col("label").eqNullSafe(F.col("_label")))
    return joined.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
