"""Toxicity scores by non-negative positive-unlabelled learning.

Only texts confirmed as toxic are taken as labelled.  All others count as
unlabelled, of which a known share (the class prior) is toxic too.  A linear
classifier over hashed words and word beginnings minimises

    prior * R_p(+1) + max(0, R_u(-1) - prior * R_p(-1)),

the class-prior-corrected risk; where the second part turns negative the model
has begun to fit the unlabelled toxic texts, and a step goes back instead.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assetflow.config import materialize
from assetflow.llm.language_id import remainder
from assetflow.llm.shingles import ALPHANUMERIC, slice_hashes, word_spans

BITS = 22
#: Bytes of a word's beginning that form a feature; 0 is the whole word.
BEGINNINGS = (0, 3, 4, 5, 6, 7, 8)


@dataclass
class ToxicityModel:
    weights: np.ndarray  # float32, one per feature bucket, mostly 0
    bias: float
    length_weight: float  # of the logarithm of the number of words: long texts meet more features by chance

    def scores(self, texts) -> np.ndarray:
        out = [np.empty(0)]
        for owner, bucket, words in text_features(texts, self.weights != 0):
            out.append(np.bincount(owner, self.weights[bucket], len(words)) + self.bias + self.length_weight * np.log1p(words))
        return sigmoid(np.concatenate(out))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def text_features(texts, wanted: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Distinct features of buffers of texts as (text in the buffer, bucket), with the number of words of each text."""
    for raw, starts, ends, bounds in word_spans(texts, ALPHANUMERIC):
        owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        found = []
        for k in BEGINNINGS:
            at = np.flatnonzero(ends - starts > k)
            bucket = slice_hashes(raw, starts[at], starts[at] + k if k else ends[at])
            bucket = ((bucket + np.uint64(k)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - BITS)).astype(np.int64)
            if wanted is not None:
                keep = wanted[bucket]
                at, bucket = at[keep], bucket[keep]
            found.append(owner[at] << BITS | bucket)
        both = np.unique(np.concatenate(found))
        yield both >> BITS, both & ((1 << BITS) - 1), np.diff(bounds)


def _frequencies(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for toxic, own in frame.groupby("toxic"):
            for _, bucket, _ in text_features(own["text"]):
                at, n = np.unique(bucket, return_counts=True)
                yield pd.DataFrame({"bucket": at, "p": n * toxic, "u": n * (1 - toxic)})


def _sparse_rows(chosen: np.ndarray):
    def rows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        wanted = np.zeros(1 << BITS, dtype=bool)
        wanted[chosen] = True
        for frame in frames:
            toxic, at = frame["toxic"].to_numpy(), 0
            for owner, bucket, words in text_features(frame["text"], wanted):
                parts = np.split(np.searchsorted(chosen, bucket), np.searchsorted(owner, np.arange(1, len(words))))
                yield pd.DataFrame({"toxic": toxic[at : at + len(words)], "words": words, "features": parts})
                at += len(words)

    return rows


def fit_nnpu(
    toxic: np.ndarray, words: np.ndarray, owner: np.ndarray, feature: np.ndarray, width: int, prior: float,
    steps: int = 600, rate: float = 0.05, decay: float = 1e-4,
) -> tuple[np.ndarray, float, float]:
    """Weights, bias and length weight of a linear classifier from sparse rows; ``toxic`` marks the confirmed ones."""
    positive, n_p, n_u = toxic.astype(bool), max(1, int(toxic.sum())), max(1, int((~toxic.astype(bool)).sum()))
    w, b, length = np.zeros(width), float(np.log(prior / (1 - prior))), np.log1p(words)
    c, m, v = 0.0, np.zeros(width + 2), np.zeros(width + 2)
    share = np.where(positive, 1 / n_p, 1 / n_u)
    for step in range(1, steps + 1):
        chance = sigmoid(np.bincount(owner, w[feature], len(toxic)) + b + c * length)
        as_clean = -np.log(1 - chance + 1e-12) * share  # logistic loss of calling a text clean
        negative_risk = as_clean[~positive].sum() - prior * as_clean[positive].sum()
        if negative_risk >= 0:
            slope = np.where(positive, prior * ((chance - 1) - chance), chance) * share
        else:
            slope = np.where(positive, prior * chance, -chance) * share
        g = np.append(np.bincount(feature, slope[owner], width) + decay * w, [slope.sum(), slope @ length])
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        move = rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
        w, b, c = w - move[:-2], b - move[-2], c - move[-1]
    return w, b, c


def fit_toxicity(docs: DataFrame, examples: DataFrame, prior: float, max_docs: int = 20_000, max_features: int = 50_000) -> ToxicityModel:
    """Learn from the texts (doc_id, text) of ``examples`` (doc_id, toxic: 1 confirmed, 0 unlabelled).

    Learning takes about ``max_docs`` rows of each kind at most, chosen by a hash of
    doc_id and used whole.  Their ids are few enough to broadcast, so no text is shuffled.
    Features are those clearly more frequent in confirmed texts.
    """
    total = {r.toxic: r["count"] for r in examples.groupBy("toxic").count().collect()}
    share = [int(1_000_000 * min(1.0, max_docs / max(total.get(toxic, 0), 1))) for toxic in (0, 1)]
    spot = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    chosen = materialize(examples.where(spot < F.when(F.col("toxic") == 1, share[1]).otherwise(share[0])))
    sample = docs.where("text IS NOT NULL").select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")
    n = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    n_p, n_u = n.get(1, 0), n.get(0, 0)
    weights = np.zeros(1 << BITS, dtype=np.float32)
    if not n_p or not n_u:
        return ToxicityModel(weights, -30.0 if not n_p else 0.0, 0.0)
    sums = sample.mapInPandas(_frequencies, "bucket long, p long, u long").groupBy("bucket").agg(F.sum("p").alias("p"), F.sum("u").alias("u"))
    lift = (F.col("p") / n_p) / ((F.col("u") + 1) / n_u)
    best = sums.where((F.col("p") >= max(3, n_p / 30)) & (lift >= 4)).orderBy(F.desc(lift * F.sqrt("p")), "bucket").limit(max_features)
    chosen = np.sort(best.select("bucket").toPandas()["bucket"].to_numpy())
    found = sample.mapInPandas(_sparse_rows(chosen), "toxic int, words long, features array<int>").toPandas()
    owner = np.repeat(np.arange(len(found)), found["features"].map(len))
    feature = np.concatenate([np.empty(0, np.int64), *found["features"]]).astype(np.int64)
    w, bias, length_weight = fit_nnpu(found["toxic"].to_numpy(), found["words"].to_numpy(), owner, feature, len(chosen), prior)
    weights[chosen] = w
    return ToxicityModel(weights, bias, length_weight)


def toxicity_of(spark, model: ToxicityModel) -> Callable[..., Column]:
    """A function of a text column that gives its score from 0 to 1; a null text scores like an empty one."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(text: pd.Series) -> pd.Series:
        return pd.Series(shared.value.scores(text))

    return score


def score_toxicity(docs: DataFrame, labels: DataFrame, folds: int = 3, held_out: int = 1, threshold: float = 0.7) -> DataFrame:
    """Learn from the labels (doc_id, toxic) of all but one fold, then score every document (doc_id, text).

    Returns doc_id, held_out, score and predicted (1 from ``threshold`` on).  The class
    prior is the share of toxic rows among the labels learned from, scaled to texts
    that are not confirmed as toxic.
    """
    learn = labels.where((remainder("doc_id", folds) != held_out) & F.col("toxic").isNotNull()).select("doc_id", "toxic").distinct()
    labelled, known = learn.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    total = docs.where(remainder("doc_id", folds) != held_out).count()
    prior = known / max(labelled, 1) * max(total - labelled, 0) / max(total - known, 1)
    prior = min(0.9, max(0.001, prior))
    toxic = learn.where("toxic = 1").select("doc_id", "toxic")
    ids = docs.where((remainder("doc_id", folds) != held_out) & F.col("text").isNotNull()).select("doc_id").distinct()
    examples = ids.join(toxic, "doc_id", "left").select("doc_id", F.coalesce("toxic", F.lit(0)).cast("int").alias("toxic"))
    model = fit_toxicity(docs, examples, prior)
    scored = docs.select(
        "doc_id", (remainder("doc_id", folds) == held_out).alias("held_out"), toxicity_of(docs.sparkSession, model)("text").alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
