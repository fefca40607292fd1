"""Near-duplicate documents by a multi-index Hamming join of b-bit MinHash signatures.

A document's set holds its distinct word shingles.  Its signature has one
16-bit symbol per hash function; two documents of Jaccard similarity s differ
in about (1 - s) of the symbols.  The signature is cut into chunks, and by the
pigeonhole principle two signatures that differ in at most ``max_distance``
symbols agree in some chunk up to that chunk's share of the errors.  Every
document is therefore filed under each chunk with each allowed choice of
symbols left out, which finds all pairs under the threshold.

Pairs that meet are confirmed on their full sets.  Inside a bucket all members
are first compared with its smallest one; only documents that are still in
different components afterwards are compared with each other, in blocks of
bounded size, so a large group of copies neither forms all its pairs nor
meets in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assetflow.config import materialize
from assetflow.llm.components import connected_components
from assetflow.llm.shingles import mix, released, shingle_set, word_hashes

#: Shingle hashes that one block of the last comparison may hold (8 bytes each).
BLOCK_ELEMENTS = 1_000_000


@dataclass(frozen=True)
class Signatures:
    """How signatures are formed and cut.

    With 64 symbols in 16 chunks and a distance of 20, a pair of similarity 0.8
    shares no bucket with probability 6e-7.  Larger corpora take longer chunks
    (fewer chance meetings) and more symbols.
    """

    symbols: int = 64
    chunks: int = 16
    max_distance: int = 20
    seed: int = 7

    def plan(self) -> list[tuple[int, ...]]:
        """The symbol positions that form each filed key.

        With max_distance = chunks * q + r, either one of the first r + 1 chunks has
        at most q errors or another chunk has at most q - 1.
        """
        width = self.symbols // self.chunks
        q, r = divmod(self.max_distance, self.chunks)
        keys = []
        for c in range(self.chunks):
            positions = range(c * width, (c + 1) * width)
            errors = q if c <= r else q - 1
            if errors >= width:
                raise ValueError("max_distance allows every symbol of a chunk to differ")
            if errors >= 0:
                keys += combinations(positions, width - errors)
        return keys

    def multipliers(self) -> np.ndarray:
        return np.random.default_rng(self.seed).integers(0, 2**31, self.symbols).astype(np.uint32) * np.uint32(2) + np.uint32(1)


def signature(members: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """16-bit MinHash symbols of a set of 64-bit hashes, as uint64."""
    least = np.full(len(multipliers), 2**32 - 1, dtype=np.uint32)
    short = (members >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(short), 2048):
        np.minimum(least, (short[at : at + 2048, None] * multipliers).min(axis=0), out=least)
    return mix(least.astype(np.uint64)) >> np.uint64(48)


def _describe(width: int, how: Signatures):
    multipliers, plan = how.multipliers(), how.plan()
    longest = max(map(len, plan))
    # Keys of fewer symbols repeat their last position, which changes nothing about which documents agree.
    positions = np.array([[*p, *[p[-1]] * (longest - len(p))] for p in plan])
    salts = mix(np.arange(1, len(plan) + 1, dtype=np.uint64))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in released(batches):
            n, high, low, keys = [], [], [], []
            for words in word_hashes(batch.column("text").to_pylist()):
                members = shingle_set(words, width)
                n.append(len(members))
                high.append(int(members.sum(dtype=np.uint64)))
                low.append(int(mix(members ^ np.uint64(0x5BD1E995)).sum(dtype=np.uint64)))
                if len(members):
                    chosen = signature(members, multipliers)[positions]
                    value = salts.copy()
                    for k in range(longest):
                        value = mix(value * np.uint64(0x9E3779B97F4A7C15) + chosen[:, k])
                    keys.append(value.view(np.int64))
                else:
                    keys.append(np.empty(0, dtype=np.int64))
            ends = np.cumsum([0, *map(len, keys)]).astype(np.int32)
            flat = np.concatenate(keys) if keys else np.empty(0, dtype=np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(n, pa.int64()),
                    pa.array(np.array(high, dtype=np.uint64).view(np.int64)),
                    pa.array(np.array(low, dtype=np.uint64).view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(flat)),
                ],
                ["doc_id", "n_shingles", "h1", "h2", "keys"],
            )

    return rows


def _sets(width: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in released(batches):
            members = [shingle_set(w, width).tobytes() for w in word_hashes(batch.column("text").to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(members, pa.binary())], ["node", "members"])

    return rows


def alike(shared: int | np.ndarray, left: int | np.ndarray, right: int | np.ndarray, percent: int):
    """Whether two set sizes and their intersection reach the Jaccard similarity, in whole numbers."""
    return 100 * shared >= percent * (left + right - shared)


def _confirm(percent: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in released(batches):
            keep = []
            for x, y in zip(batch.column("x"), batch.column("y"), strict=True):
                a, b = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                small, large = (a, b) if len(a) <= len(b) else (b, a)
                if 100 * len(small) < percent * len(large):
                    keep.append(False)
                    continue
                at = np.searchsorted(large, small)
                at[at == len(large)] = 0
                keep.append(bool(alike(int((large[at] == small).sum()), len(a), len(b), percent)))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return rows


def _compare_block(percent: int):
    def links(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        """Links between the probes and the members of one block that lie in different components."""
        probes, others = pdf[pdf["probe"]], pdf[~pdf["probe"]]
        found_a, found_b = [], []
        if len(probes) and len(others):
            sets = [np.frombuffer(m, np.uint64) for m in probes["members"]]
            sizes = np.array([len(s) for s in sets])
            owner = np.repeat(np.arange(len(sets)), sizes)
            values = np.concatenate(sets)
            order = np.argsort(values, kind="stable")
            values, owner = values[order], owner[order]
            nodes, comps = probes["node"].to_numpy(), probes["component"].to_numpy()
            for node, comp, members in zip(others["node"], others["component"], others["members"], strict=True):
                own = np.frombuffer(members, np.uint64)
                lo, hi = np.searchsorted(values, own, "left"), np.searchsorted(values, own, "right")
                n = hi - lo
                at = np.repeat(lo - np.cumsum(n) + n, n) + np.arange(n.sum())
                shared = np.bincount(owner[at], minlength=len(sets))
                hit = np.flatnonzero(alike(shared, sizes, len(own), percent) & (comps != comp))
                found_a += nodes[hit].tolist()
                found_b += [node] * len(hit)
        return pd.DataFrame({"a": found_a, "b": found_b}, dtype="int64")

    return links


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, how: Signatures | None = None) -> DataFrame:
    """Group documents (doc_id, text) whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Returns doc_id, n_shingles (size of the set), component_id (smallest doc_id
    reachable over links) and kept (doc_id is that smallest one), one row per input
    row.  Texts with fewer than ``width`` words form one shingle; null, empty and
    blank texts have no set and link with nothing.  Rows that repeat a doc_id count
    as one document, linked to whatever any of them is.  Rows with a null doc_id
    take no part: component_id is null and they are kept.
    """
    how = how or Signatures()
    docs = docs.select("doc_id", "text")
    described = materialize(
        docs.mapInArrow(_describe(width, how), "doc_id long, n_shingles long, h1 long, h2 long, keys array<long>")
    )
    # Equal sets are one node, named by their smallest doc_id.
    usable = described.where("doc_id IS NOT NULL AND n_shingles > 0")
    classes = materialize(usable.groupBy("n_shingles", "h1", "h2").agg(F.min("doc_id").alias("node")))
    nodes = usable.join(classes, ["n_shingles", "h1", "h2"]).where("doc_id = node")
    filed = nodes.select("node", "n_shingles", F.explode("keys").alias("key"))
    shared = filed.groupBy("key").agg(F.min("node").alias("center"), F.count("*").alias("n")).where("n > 1")
    buckets = materialize(filed.join(shared, "key"))

    # Sets of the documents that share a bucket with another one, each stored once.
    met = buckets.select("node", "n_shingles").distinct()
    texts = docs.withColumnRenamed("doc_id", "node").join(met.select("node").distinct(), "node")
    sets = materialize(texts.mapInArrow(_sets(width), "node long, members binary"))

    pairs = buckets.where("node <> center").select(F.col("center").alias("a"), F.col("node").alias("b")).distinct()
    both = pairs.join(sets.select(F.col("node").alias("b"), F.col("members").alias("y")), "b").join(
        sets.select(F.col("node").alias("a"), F.col("members").alias("x")), "a"
    )
    # Copies tie to their node; through a repeated doc_id this also joins the sets of its different texts.
    copies = usable.join(classes, ["n_shingles", "h1", "h2"]).where("doc_id <> node")
    same_set = copies.select(F.col("node").alias("a"), F.col("doc_id").alias("b"))
    links = materialize(both.mapInArrow(_confirm(percent), "a long, b long").unionByName(same_set))
    groups = materialize(connected_components(links))

    rest = materialize(_split_buckets(buckets, groups))
    if not rest.isEmpty():
        blocks = rest.join(sets, "node").groupBy("key", "row", "col")
        more = materialize(blocks.applyInPandas(_compare_block(percent), "a long, b long").distinct())
        if not more.isEmpty():
            stars = groups.where("node <> component").select(F.col("node").alias("a"), F.col("component").alias("b"))
            groups = materialize(connected_components(stars.unionByName(more)))

    return described.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component", "doc_id").alias("component_id"),
        F.coalesce(F.coalesce("component", "doc_id") == F.col("doc_id"), F.lit(True)).alias("kept"),
    )


def _split_buckets(buckets: DataFrame, groups: DataFrame) -> DataFrame:
    """Rows of the blocks in which documents of different components still have to be compared.

    Per bucket, the documents outside its largest component (the probes) meet all
    members.  Both sides are dealt over a grid of blocks that hold at most about
    BLOCK_ELEMENTS shingles a side.
    """
    named = buckets.where("n > 2").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    parts = named.groupBy("key", "component").agg(F.count("*").alias("c"), F.sum("n_shingles").alias("e"))
    split = (
        parts.groupBy("key")
        .agg(F.count("*").alias("parts"), F.max(F.struct("c", "component", "e")).alias("main"), F.sum("e").alias("e"))
        .where("parts > 1")
        .select(
            "key",
            F.col("main.component").alias("main"),
            F.ceil(F.col("e") / BLOCK_ELEMENTS).cast("int").alias("cols"),
            F.ceil((F.col("e") - F.col("main.e")) / BLOCK_ELEMENTS).cast("int").alias("rows"),
        )
    )
    open_rows = named.join(split, "key")
    spot = F.pmod(F.xxhash64("node"), F.lit(1 << 30))
    members = open_rows.select(
        "key", "node", "component", F.lit(False).alias("probe"),
        F.explode(F.sequence(F.lit(0), F.col("rows") - 1)).alias("row"), (spot % F.col("cols")).cast("int").alias("col"),
    )
    probes = open_rows.where("component <> main").select(
        "key", "node", "component", F.lit(True).alias("probe"),
        (spot % F.col("rows")).cast("int").alias("row"), F.explode(F.sequence(F.lit(0), F.col("cols") - 1)).alias("col"),
    )
    return members.unionByName(probes)
