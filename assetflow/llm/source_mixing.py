"""Mixing sources to target weights by systematic sampling.

Every document of a source expects the same number of copies, its source's
target words over the words it holds.  The expected copies are summed along an
order of the source's documents, one random offset is added, and a document is
taken once for each whole number that its stretch of the sum crosses.  The
order goes from short to long texts, so the words taken stay near the target,
not only the number of documents.

Prefix sums run over buckets of about sqrt(documents) rows: a bucket's place
comes from a small table of bucket counts, and only the rows of one bucket are
ranked together, so a source with most of the rows is spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from assetflow.config import materialize

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sources: DataFrame, weights: Sequence[int], max_repeat: int) -> DataFrame:
    """Add ``target`` to rows (source, source_size), and ``source_no``, the place of the source.

    Sources by code point, null last, take the weights in turn.  Together they get
    as many words as all sources hold, none more than ``max_repeat`` times its own;
    what one cannot take goes to the others by weight.
    """
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    placed = sources.withColumn("source_no", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))))
    placed = placed.withColumn("weight", F.element_at(cycle, ((F.col("source_no") - 1) % len(weights) + 1).cast("int")))
    limit = F.lit(max_repeat) * F.col("source_size")
    # Sources reach their limit in the order of limit per weight; the level is what one unit of weight gets
    # once all that stay below it share the rest.
    by_limit = Window.orderBy(limit / F.col("weight"), "source_no")
    before, rest = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0))) / F.sum("weight").over(rest)
    leveled = placed.withColumn("level", level).withColumn("open", F.col("level") <= limit / F.col("weight"))
    found = F.min(F.when(F.col("open"), F.struct(limit / F.col("weight"), "source_no", "level"))).over(everything)
    return leveled.withColumn("target", F.least(limit.cast("double"), found["level"] * F.col("weight"))).select(
        "source", "source_no", "source_size", "target"
    )


def mix_sources(docs: DataFrame, weights: Sequence[int] = (5, 2, 1), max_repeat: int = 3, seed: int = 11) -> DataFrame:
    """How often a mix takes each document (doc_id, text, source).

    Returns one row per input row: doc_id, source, size (words; null text: 0),
    source_size, target (words wanted of its source), copies and taken (words taken,
    repeats counted).  Documents without words are taken like others and add
    nothing.  Rows with a null source form a source of their own; null or repeated
    doc_ids are ordinary rows.  The same rows give the same mix in every run.
    """
    sizes = materialize(
        docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    )
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = materialize(source_targets(totals, weights, max_repeat))
    rows = sizes.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")
    rows = rows.withColumn("size_class", F.floor(F.log2(F.col("size") + F.lit(1)) * 4).cast("int"))
    rows = rows.withColumn("spot", F.xxhash64("doc_id", F.lit(seed)))

    classes = rows.groupBy("source_no", "size_class").agg(F.count("*").alias("n"))
    per_bucket = F.greatest(F.lit(64.0), F.sqrt(F.sum("n").over(Window.partitionBy())))
    fan = materialize(classes.select("source_no", "size_class", F.ceil(F.col("n") / per_bucket).alias("fan")))
    rows = rows.join(fan, ["source_no", "size_class"]).withColumn("bucket", F.pmod("spot", "fan"))

    place = ["source_no", "size_class", "bucket"]
    earlier = Window.partitionBy("source_no").orderBy("size_class", "bucket").rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy(*place).agg(F.count("*").alias("n"))
    starts = materialize(counts.select(*place, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")))

    rank = F.row_number().over(Window.partitionBy(*place).orderBy("size", "spot", "doc_id"))
    ranked = rows.withColumn("rank", rank).join(starts, place)
    expected = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    offset = F.pmod(F.xxhash64("source_no", F.lit(seed)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    upto = (F.col("before") + F.col("rank")) * expected + offset
    copies = F.least(F.floor(upto) - F.floor((F.col("before") + F.col("rank") - 1) * expected + offset), F.lit(max_repeat))
    return ranked.withColumn("copies", copies.cast("int")).select(
        "doc_id", "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken")
    )
