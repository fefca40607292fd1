"""Sharding by extendible hashing.

A document's shard is named by the first bits of a hash of the document.  All
start in one bucket; only a bucket above the byte limit is split on another bit,
until every shard fits.  Bucket sizes come from one aggregation over hash
prefixes, so no document moves while the directory is built, and the directory then
sends each one straight to its shard.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from assetflow.config import materialize
from assetflow.functions.sizing import sized_broadcast

HASH_BITS = 64
#: Bits that the directory looks ahead beyond those an even spread would need.
SPARE_BITS = 4
TOP = 60


def _prefix(spot: Column, bits: int) -> Column:
    return F.shiftrightunsigned(spot, HASH_BITS - bits)


def _spot() -> Column:
    return F.xxhash64("doc_id", "text")


def _bytes() -> Column:
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")


def unused_name(name: str, columns: Sequence[str]) -> str:
    """``name``, with as many underscores as it takes to differ from all ``columns``."""
    while name.lower() in {c.lower() for c in columns}:
        name += "_"
    return name


def shard_directories(docs: DataFrame, max_bytes: int) -> list[tuple[int, DataFrame]]:
    """Directories (cell, leaf) by number of bits: a document belongs to the leaf of its hash prefix in the first that has it."""
    rest = materialize(docs.select(_bytes().alias("bytes"), _spot().alias("spot")))
    total = rest.agg(F.sum("bytes")).first()[0] or 0
    low, bits = 0, min(TOP, SPARE_BITS + math.ceil(math.log2(max(1, total / max_bytes))))
    found = []
    while True:
        cells = materialize(
            rest.groupBy(_prefix(F.col("spot"), bits).alias("cell")).agg(
                F.sum("bytes").alias("bytes"), F.count("*").alias("docs"), F.min("spot").alias("first"), F.max("spot").alias("last")
            )
        )
        within = cells.withColumn("depth", F.explode(F.sequence(F.lit(low), F.lit(bits)))).withColumn(
            "bucket", F.expr(f"shiftrightunsigned(cell, {bits} - depth)")
        )
        buckets = within.groupBy("depth", "bucket").agg(
            F.sum("bytes").alias("shard_bytes"), F.sum("docs").alias("shard_docs"), F.min("first").alias("first"), F.max("last").alias("last")
        )
        fitting = buckets.where((F.col("shard_bytes") <= max_bytes) | (F.col("first") == F.col("last")) | (F.col("depth") >= TOP))
        # A document belongs to the shallowest bucket that fits.
        leaf = F.min(F.struct("depth", "bucket", "shard_bytes", "shard_docs"))
        directory = materialize(within.select("cell", "depth", "bucket").join(fitting, ["depth", "bucket"]).groupBy("cell").agg(leaf.alias("leaf")))
        found.append((bits, directory))
        if directory.count() == cells.count():
            return found
        rest = materialize(rest.withColumn("cell", _prefix(F.col("spot"), bits)).join(directory, "cell", "left_anti").drop("cell"))
        low, bits = bits + 1, min(TOP, bits + 2 * SPARE_BITS)


def _with_leaf(docs: DataFrame, max_bytes: int, name: str) -> DataFrame:
    """``docs`` with the struct ``name``: the shard's name, depth, shard_bytes and shard_docs.

    The directories have a few rows per shard.  While they are small enough to broadcast, no document moves here.
    """
    out, leaves = docs, []
    for bits, directory in shard_directories(docs, max_bytes):
        cell, leaf = unused_name("cell", out.columns), unused_name(f"leaf_{bits}", out.columns)
        rows = sized_broadcast(directory.select(F.col("cell").alias(cell), F.col("leaf").alias(leaf)))
        out = out.join(rows, _prefix(_spot(), bits) == F.col(cell), "left").drop(cell)
        leaves.append(F.col(leaf))
    leaf = F.coalesce(*leaves)
    depth = leaf["depth"]
    shard = F.when(depth > 0, F.lpad(F.bin(leaf["bucket"]), depth, F.lit("0"))).otherwise("")
    fields = [shard.alias("shard"), *[leaf[f].alias(f) for f in ("depth", "shard_bytes", "shard_docs")]]
    return out.select(*docs.columns, F.struct(*fields).alias(name))


def hash_shards(docs: DataFrame, max_bytes: int = 16 << 20) -> DataFrame:
    """Assign each document (doc_id, text) to a shard of at most ``max_bytes`` bytes of text.

    Returns one row per input row: doc_id, bytes (UTF-8; null text: 0), spot (the hash
    of doc_id and text), shard (the leading bits of spot, empty for a single shard), depth
    (number of bits), shard_bytes and shard_docs.  Rows with the same doc_id and text
    share their hash and stay together; only a shard of such rows alone, such as one
    text above the limit, can exceed it.
    """
    placed = _with_leaf(docs.select("doc_id", "text"), max_bytes, "leaf")
    return placed.select("doc_id", _bytes().alias("bytes"), _spot().alias("spot"), "leaf.*")


def write_shards(docs: DataFrame, path: str, max_bytes: int = 16 << 20) -> None:
    """Write the documents, with all their columns, as one Parquet file per shard in a folder of its own under ``path``.

    A shard is small by construction, so one task can write it whole.
    """
    leaf = unused_name("leaf", docs.columns)
    folder = unused_name("shard", docs.columns)
    named = _with_leaf(docs, max_bytes, leaf).withColumn(folder, F.concat(F.lit("b"), F.col(leaf)["shard"])).drop(leaf)
    named.repartition(folder).write.partitionBy(folder).parquet(path)


def read_documents(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The documents that ``write_shards`` wrote; ``schema`` is theirs.

    The name of a document's shard comes last, in a column ``shard``, or ``shard_`` where the documents have such a column.
    """
    folder = unused_name("shard", schema.names)
    stored = spark.read.schema(StructType([*schema.fields, StructField(folder, StringType())])).parquet(path)
    return stored.withColumn(folder, F.expr(f"substring({folder}, 2)"))


def read_shards(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """What the files of ``write_shards`` hold: one row per document with the columns of ``hash_shards``."""
    shard = F.col(unused_name("shard", schema.names)).alias("shard")
    stored = read_documents(spark, path, schema).select("doc_id", _bytes().alias("bytes"), _spot().alias("spot"), shard)
    stored = stored.withColumn("depth", F.length("shard"))
    sizes = materialize(stored.groupBy("shard").agg(F.sum("bytes").alias("shard_bytes"), F.count("*").alias("shard_docs")))
    return stored.join(sized_broadcast(sizes), "shard").select("doc_id", "bytes", "spot", "shard", "depth", "shard_bytes", "shard_docs")
