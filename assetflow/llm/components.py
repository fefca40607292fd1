"""Connected components of an undirected graph kept in Spark tables.

Alternates two local steps until nothing changes: every node ties its larger
neighbours to the smallest node it knows, then its smaller ones.  The number of
rounds grows with the logarithm of the graph, edges never multiply, and no part
of the graph passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assetflow.config import materialize


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Tie neighbours of each node to the smallest node known there; ``edges`` has rows (u, v), u > v."""
    if larger:
        seen = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    else:
        seen = edges
    least = seen.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    if larger:
        # A written copy gives both sides of the join an exchange of their own, so a hub's rows can be split.
        least = materialize(least)
        tied = seen.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        tied = seen.join(materialize(least), "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        tied = tied.unionByName(least.select("u", F.col("m").alias("v")))
    return tied.where("u > v").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Rows (node, component) for every node of ``links`` (columns a, b) that has a partner.

    ``component`` is the smallest node reachable.  Self links and rows with a
    null end are ignored; repeated links count once.
    """
    edges = materialize(
        links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    )

    def state(df: DataFrame) -> tuple:
        row = df.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        return tuple(row)

    before = state(edges)
    while before[0]:
        edges = materialize(_star(_star(edges, larger=True), larger=False))
        after = state(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    )
