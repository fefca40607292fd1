"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
BUCKETS = 1 << 15
LENGTHS = (1, 2, 3)
#: Characters scored at once; a single longer text is scored in one piece.
BATCH_CHARS = 500_000
#: Documents of a language to learn from, if it has so many, however many languages there are.
LEAST_DOCS = 100
_FACTORS = (np.uint32(2654435761), np.uint32(2246822519), np.uint32(3266489917))


def ngram_buckets(text: str) -> np.ndarray:
    """Buckets of all character n-grams of the lower-cased text."""
    chars = np.frombuffer(text.lower().encode("utf-32-le", "replace"), dtype=np.uint32)
    parts = []
    for n in LENGTHS:
        if len(chars) >= n:
            value = np.full(len(chars) - n + 1, n * 0x9E3779B1 & 0xFFFFFFFF, dtype=np.uint32)
            for k in range(n):
                value = (value ^ chars[k : len(chars) - n + 1 + k]) * _FACTORS[k]
                value ^= value >> np.uint32(15)
            parts.append(value & np.uint32(BUCKETS - 1))
    return np.concatenate(parts) if parts else np.empty(0, dtype=np.uint32)


@dataclass
class LanguageModel:
    """Log-probabilities of each n-gram bucket per language, and of the languages."""

    languages: list[str]
    log_prior: np.ndarray
    log_prob: np.ndarray  # (BUCKETS, languages), float32

    def posteriors(self, texts: list[str]) -> np.ndarray:
        """Posterior probability of each language per text, from the sparse counts of its n-grams."""
        found = [ngram_buckets(t) for t in texts]
        owner = np.repeat(np.arange(len(texts)), [len(f) for f in found])
        flat = np.concatenate(found)
        total = np.stack([np.bincount(owner, self.log_prob[flat, k], len(texts)) for k in range(len(self.languages))], axis=1)
        total += self.log_prior
        total -= total.max(axis=1, keepdims=True)
        weight = np.exp(total)
        return weight / weight.sum(axis=1, keepdims=True)


def _count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts: dict[str, np.ndarray] = {}
    for frame in frames:
        for lang, text in zip(frame["lang"], frame["text"], strict=True):
            own = counts.setdefault(lang, np.zeros(BUCKETS, dtype=np.int64))
            own += np.bincount(ngram_buckets(text), minlength=BUCKETS)
    for lang, own in counts.items():
        at = np.flatnonzero(own)
        yield pd.DataFrame({"lang": lang, "bucket": at, "n": own[at]})


def fit_language_model(labelled: DataFrame, max_docs: int = 20_000) -> LanguageModel:
    """Learn from rows (doc_id, text, lang); rows without text or lang teach nothing.

    Learning takes about ``max_docs`` rows, chosen by a hash of doc_id and used whole, and
    more of the languages that have less than an equal part of them, so that rare
    languages are learned in tables of any size.  Counting runs in tasks, and the
    driver receives one number per language and bucket.
    """
    known = labelled.where("lang IS NOT NULL").groupBy("lang").agg(F.count("*").alias("n"), F.count("text").alias("texts")).collect()
    priors = {r.lang: r.n for r in known}
    part = max(LEAST_DOCS, max_docs / max(len(known), 1))
    share = max_docs / max(sum(priors.values()), 1)
    limits = [(r.lang, int(1_000_000 * min(1.0, max(share, part / max(r.texts, 1)))) + 1) for r in known]
    usable = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("doc_id", "text", "lang")
    limited = usable.join(F.broadcast(labelled.sparkSession.createDataFrame(limits, "lang string, most int")), "lang")
    chosen = limited.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < F.col("most"))
    counted = chosen.select("lang", "text").mapInPandas(_count, "lang string, bucket int, n long")
    cells = counted.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(cells["lang"].unique())
    if not languages:
        return LanguageModel([], np.empty(0), np.empty((BUCKETS, 0), dtype=np.float32))
    table = np.full((BUCKETS, len(languages)), 0.5)
    table[cells["bucket"], np.searchsorted(languages, cells["lang"])] += cells["n"]
    prior = np.array([priors[lang] for lang in languages], dtype=float)
    return LanguageModel(languages, np.log(prior / prior.sum()), np.log(table / table.sum(axis=0)).astype(np.float32))


def language_of(spark, model: LanguageModel) -> Callable[..., Column]:
    """A function of a text column that gives struct(lang_pred, score).

    lang_pred is one of the learned languages, or "und" with score 0 when the text is
    null, has no letter, or nothing was learned.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(text: pd.Series) -> pd.DataFrame:
        model = shared.value
        lang, score = [UNDETERMINED] * len(text), np.zeros(len(text))
        held: list[int] = []
        size = 0

        def flush() -> None:
            chance = model.posteriors([text.iloc[i] for i in held])
            for i, k, p in zip(held, chance.argmax(axis=1), chance.max(axis=1), strict=True):
                lang[i], score[i] = model.languages[k], p

        for i, value in enumerate(text):
            if model.languages and value and any(map(str.isalpha, value)):
                held.append(i)
                size += len(value)
                if size >= BATCH_CHARS:
                    flush()
                    held, size = [], 0
        if held:
            flush()
        return pd.DataFrame({"lang_pred": lang, "score": score})

    return predict


def remainder(column: str, by: int) -> Column:
    """CRC-32 of an id's decimal text (null: empty text), modulo ``by``; splits rows for held-out tests."""
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")) % by


def predict_languages(docs: DataFrame, folds: int = 4, held_out: int = 2) -> DataFrame:
    """Learn from all but one fold of the documents, then predict the language of every one.

    Returns doc_id, held_out, lang_pred and score; see ``language_of``.
    """
    model = fit_language_model(docs.where(remainder("doc_id", folds) != held_out))
    found = docs.select(
        "doc_id", (remainder("doc_id", folds) == held_out).alias("held_out"), language_of(docs.sparkSession, model)("text").alias("p")
    )
    return found.select("doc_id", "held_out", "p.lang_pred", "p.score")
