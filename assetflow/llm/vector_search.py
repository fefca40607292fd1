"""Approximate nearest neighbours by cosine, with an adaptive scan of dimensions.

Vectors are dealt to lists around centroids and rotated, so that any first part
of a vector gives a fair estimate of a whole distance.  A query visits the lists
nearest to it.  Their vectors lie in blocks of columns; after each block a
hypothesis test drops the candidates whose partial distance shows that they will
hardly get among the best found so far, and only the survivors are measured with
their original values.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from assetflow.config import materialize

COLUMNS = 16
#: Vectors, and queries, that one task group holds.
BLOCK = 4096
#: Sampled vectors that a list needs at least, so that its centroid fits other vectors as well.
PER_LIST = 40
#: Vectors kept from the sample, to measure on them how many lists a query has to visit.
HELD_OUT = 256
SEED = 5


@dataclass
class Lists:
    """Centroids of the lists, and the rotation under which vectors are compared."""

    centroids: np.ndarray
    rotation: np.ndarray

    def nearest(self, unit: np.ndarray, n: int) -> np.ndarray:
        """The ``n`` lists nearest to each unit vector, nearest first."""
        near = unit @ self.centroids.T * 2 - (self.centroids**2).sum(axis=1)
        return np.argsort(-near, axis=1, kind="stable")[:, :n]


def unit_rows(vectors) -> np.ndarray:
    rows = np.array(list(vectors), dtype=np.float64)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def fit_lists(sample: np.ndarray, n_lists: int, rounds: int = 8) -> Lists:
    """Spherical k-means over unit vectors, and a random rotation."""
    rng = np.random.default_rng(SEED)
    centroids = sample[rng.choice(len(sample), min(n_lists, len(sample)), replace=False)]
    for _ in range(rounds):
        own = Lists(centroids, np.empty(0)).nearest(sample, 1)[:, 0]
        sums = np.zeros_like(centroids)
        np.add.at(sums, own, sample)
        size = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.where(size > 0, sums / np.maximum(size, 1e-300), centroids)
    return Lists(centroids, np.linalg.qr(rng.normal(size=(sample.shape[1],) * 2))[0])


def true_neighbours(filed: DataFrame, ids: np.ndarray, asked: np.ndarray, k: int) -> pd.DataFrame:
    """The lists (query, list) that hold the ``k`` nearest filed vectors of each unit vector in ``asked``, itself left out."""
    shared = filed.sparkSession.sparkContext.broadcast((ids, asked))

    def nearest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, asked = shared.value
        best = pd.DataFrame({"query": [], "list": [], "score": []})
        for frame in frames:
            cosine = asked @ unit_rows(frame["embedding"]).T
            cosine[ids[:, None] == frame["vec_id"].to_numpy()] = -np.inf
            top = np.argpartition(-cosine, min(k, cosine.shape[1]) - 1, axis=1)[:, :k]
            found = {"query": np.repeat(np.arange(len(ids)), top.shape[1]), "list": frame["list"].to_numpy()[top].ravel()}
            best = pd.concat([best, pd.DataFrame(found | {"score": np.take_along_axis(cosine, top, axis=1).ravel()})])
            best = best[np.isfinite(best["score"])].sort_values("score", ascending=False).groupby("query").head(k)
        yield best

    found = filed.select("vec_id", "embedding", "list").mapInPandas(nearest, "query int, list int, score double")
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "list"))
    return found.withColumn("n", place).where(F.col("n") <= k).select("query", "list").toPandas()


def probes_for(asked: np.ndarray, neighbours: pd.DataFrame, lists: Lists, recall: float) -> int:
    """How many lists a query has to visit to meet ``recall`` of the neighbours of the vectors ``asked``."""
    if not len(neighbours):
        return len(lists.centroids)
    place = np.argsort(lists.nearest(asked, len(lists.centroids)), axis=1)  # of each list in the order of visits
    visits = np.sort(place[neighbours["query"], neighbours["list"]]) + 1
    return int(visits[min(len(visits) - 1, int(recall * len(visits)))])


def adaptive_scan(columns: np.ndarray, query: np.ndarray, limit: float, slack: float) -> np.ndarray:
    """Indices of the vectors whose distance to the query may be below ``limit`` (squared).

    ``columns`` holds one rotated vector per column.  After d of D dimensions a vector
    stays while its partial distance is at most (1 + slack / sqrt(d))**2 * d / D * limit.
    """
    total = len(query)
    live, partial = None, np.zeros(columns.shape[1])
    for at in range(0, total, COLUMNS):
        block = columns[at : at + COLUMNS] if live is None else columns[at : at + COLUMNS, live]
        partial = partial + ((block - query[at : at + COLUMNS, None]) ** 2).sum(axis=0)
        done = min(at + COLUMNS, total)
        bound = limit * (1 + 1e-9) + 1e-12 if done == total else limit * done / total * (1 + slack / np.sqrt(done)) ** 2
        keep = np.flatnonzero(partial <= bound)
        live, partial = keep if live is None else live[keep], partial[keep]
        if not len(live):
            break
    return live


def _search(rotation: np.ndarray, k: int, slack: float):
    def search(pdf: pd.DataFrame) -> pd.DataFrame:
        own, asked = pdf[~pdf["asked"]].sort_values("vec_id"), pdf[pdf["asked"]]
        out = []
        if len(own) and len(asked):
            ids, original = own["vec_id"].to_numpy(), np.array(list(own["embedding"]), dtype=np.float64)
            norms = np.sqrt((original * original).sum(axis=1))
            columns = np.ascontiguousarray((original / norms[:, None] @ rotation).T)
            for query_id, vector in zip(asked["vec_id"], asked["embedding"], strict=True):
                query = np.array(vector, dtype=np.float64)
                norm = np.sqrt((query * query).sum())
                turned = query / norm @ rotation
                # A first few vectors give the distance that the others have to beat.
                first = ((columns[:, : 8 * k] - turned[:, None]) ** 2).sum(axis=0)
                limit = np.partition(first, k - 1)[k - 1] if len(first) >= k else np.inf
                near = adaptive_scan(columns, turned, limit, slack) if np.isfinite(limit) else np.arange(len(ids))
                score = (original[near] * query).sum(axis=1) / (norms[near] * norm)
                best = np.lexsort((ids[near], -score))[:k]
                out.append(pd.DataFrame({"query": query_id, "vec_id": ids[near][best], "score": score[best]}))
        return pd.concat(out) if out else pd.DataFrame({"query": [], "vec_id": [], "score": []})

    return search


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """Rows (vec_id, embedding) whose vectors have a direction and the most common number of dimensions."""
    good = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(
        "vec_id IS NOT NULL AND exists(embedding, x -> x <> 0)"
        " AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))"
    )
    sizes = good.groupBy(F.size("embedding").alias("d")).count().orderBy(F.desc("count"), "d").first()
    return good.where(F.size("embedding") == (sizes.d if sizes else 0))


def nearest_neighbours(
    vectors: DataFrame, every: int = 50, k: int = 5, recall: float = 0.97, max_sample: int = 20_000, max_lists: int = 4096, slack: float = 2.1
) -> DataFrame:
    """The ``k`` nearest other vectors, by cosine, of each row whose vec_id is divisible by ``every``.

    ``vectors`` has rows (vec_id, embedding).  Returns query_id, rank (from 1), vec_id and
    score (cosine of the original vectors), ties by smaller vec_id, and all other vectors
    if there are fewer than ``k``.  Vectors that are null, zero, hold null or non-finite values,
    or have another number of dimensions than most take no part.  Rows that repeat a
    vec_id and vector count once.

    Lists are fitted to about ``max_sample`` vectors at most; all are filed.  A query
    visits as many lists as ``recall`` takes for vectors that the lists were not fitted
    to, with their neighbours among all vectors, and more until they hold enough vectors.
    """
    spark = vectors.sparkSession
    good = materialize(usable_vectors(vectors).distinct())
    # Of equal vectors only the k + 1 with the smallest ids can be among the nearest of anything.
    first = Window.partitionBy("embedding").orderBy("vec_id")
    some = good.withColumn("n", F.row_number().over(first)).where(F.col("n") <= k + 1).drop("n")
    asked = good.where(F.col("vec_id") % every == 0)
    twins = materialize(asked.groupBy("embedding").agg(F.min("vec_id").alias("query")))
    some = materialize(some)

    n = some.count()
    if not n:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    share = min(1.0, max_sample / n)
    sample = some.where(F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < max(1, int(share * 1_000_000))).orderBy("vec_id").toPandas()
    if not len(sample):
        sample = some.orderBy("vec_id").limit(1).toPandas()
    known = unit_rows(sample["embedding"])
    held = np.zeros(len(known), dtype=bool)
    held[np.random.default_rng(SEED).permutation(len(known))[: min(HELD_OUT, len(known) // 5)]] = True
    fitted = known[~held]
    lists = fit_lists(fitted, min(max_lists, max(1, int(np.sqrt(n))), max(1, len(fitted) // PER_LIST)))
    shared = spark.sparkContext.broadcast(lists)

    @F.pandas_udf(IntegerType())
    def own_list(embedding: pd.Series) -> pd.Series:
        return pd.Series(shared.value.nearest(unit_rows(embedding), 1)[:, 0])

    filed = materialize(some.withColumn("list", own_list("embedding")))
    sizes = np.zeros(len(lists.centroids), dtype=np.int64)
    for number, count in filed.groupBy("list").count().collect():  # one row per list
        sizes[number] = count
    neighbours = true_neighbours(filed, sample["vec_id"].to_numpy()[held], known[held], k)
    n_probes = probes_for(known[held], neighbours, lists, recall)

    @F.pandas_udf(ArrayType(IntegerType()))
    def probed_lists(embedding: pd.Series) -> pd.Series:
        order = shared.value.nearest(unit_rows(embedding), len(sizes))
        enough = (np.cumsum(sizes[order], axis=1) <= k).sum(axis=1) + 1
        return pd.Series([row[: max(n_probes, m)] for row, m in zip(order, enough, strict=True)])

    probes = materialize(twins.select(F.col("query").alias("vec_id"), "embedding", F.explode(probed_lists("embedding")).alias("list")))
    # A grid of blocks per list keeps every group small, however many vectors or queries meet in a list.
    grid = (
        filed.groupBy("list").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("rows"))
        .join(probes.groupBy("list").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("cols")), "list")
    )
    grid = materialize(grid)
    spot = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30))
    left = filed.join(grid, "list").select(
        "list", (spot % F.col("rows")).cast("int").alias("row"), F.explode(F.sequence(F.lit(0), F.col("cols") - 1)).alias("col"),
        F.lit(False).alias("asked"), "vec_id", "embedding",
    )
    right = probes.join(grid, "list").select(
        "list", F.explode(F.sequence(F.lit(0), F.col("rows") - 1)).alias("row"), (spot % F.col("cols")).cast("int").alias("col"),
        F.lit(True).alias("asked"), "vec_id", "embedding",
    )
    search = _search(lists.rotation, k + 1, slack)
    found = left.unionByName(right).groupBy("list", "row", "col").applyInPandas(search, "query long, vec_id long, score double")
    order = [F.desc("score"), F.asc("vec_id")]
    best = found.withColumn("n", F.row_number().over(Window.partitionBy("query").orderBy(*order))).where(F.col("n") <= k + 1)
    each = asked.join(twins, "embedding").select(F.col("vec_id").alias("query_id"), "query")
    pairs = each.join(best, "query").where("query_id <> vec_id")
    ranked = pairs.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(*order)))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
