"""From raw documents to training tokens, in five stages.

Each stage takes a session, the documents its predecessor kept and the folder of
the source tables, and returns a DataFrame that is written before the next stage
reads it.  All but the last return the columns of the documents.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assetflow.config import checkpoint_dir
from assetflow.llm.benchmark_overlap import benchmark_overlap
from assetflow.llm.hash_shards import unused_name
from assetflow.llm.jobs import table, tokenizer_file
from assetflow.llm.language_id import UNDETERMINED, fit_language_model, language_of
from assetflow.llm.near_duplicates import near_duplicates
from assetflow.llm.source_mixing import mix_sources
from assetflow.llm.token_store import new_store_path, read_token_store, write_token_store


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without text or letters, for which no language can be told.

    Where no document names its language, nothing can be learned, and all texts with a letter stay.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    predict = language_of(spark, model)
    return docs.where(predict("text")["lang_pred"] != UNDETERMINED)


def keep_one_of_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group.

    Rows that repeat a doc_id are one document, of which the row with the smallest text stays.  Rows without an id
    are documents of their own and stay.
    """
    groups = near_duplicates(docs)
    dropped = groups.where("NOT kept").select("doc_id").distinct()
    repeated = groups.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1")
    kept = docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
    if repeated.isEmpty():
        return kept
    row = unused_name("row", docs.columns)
    smallest = F.min(F.struct("text", *[F.col(c).alias(f"c{k}") for k, c in enumerate(docs.columns)])).alias(row)
    chosen = kept.join(repeated.select("doc_id"), "doc_id", "left_semi").groupBy("doc_id").agg(smallest)
    single = kept.join(repeated.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)
    return single.unionByName(chosen.select(*[F.col(row)[f"c{k}"].alias(c) for k, c in enumerate(docs.columns)]))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents of which a twentieth or more repeats benchmark items."""
    found = unused_name("overlap", docs.columns)
    marked = benchmark_overlap(docs, table(spark, folder, "benchmark"), column=found)
    return marked.where(~F.col(found)["contaminated"]).select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that sources weigh 5, 2, 1 in turn.

    Rows without an id are told apart by their text and source.
    """
    key = F.coalesce("doc_id", F.xxhash64("text", "source"))
    own, copies, copy = (unused_name(name, docs.columns) for name in ("own", "copies", "copy"))
    # One number per key, so that rows that repeat it are not multiplied by the join.
    mix = mix_sources(docs.select(key.alias("doc_id"), "text", "source"))
    mix = mix.groupBy(F.col("doc_id").alias(own)).agg(F.max("copies").alias(copies)).where(F.col(copies) > 0)
    taken = docs.join(mix, key == F.col(own))
    return taken.withColumn(copy, F.explode(F.sequence(F.lit(1), F.col(copies)))).select(*docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the mix as a token store and return its rows: doc_id, start, n_tokens and tokens."""
    path = new_store_path(spark)
    write_token_store(docs, path, tokenizer_file())
    return read_token_store(spark, path)


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_to_weights),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``<folder>/documents.parquet``, each written as Parquet and read again."""
    docs = table(spark, folder, "documents")
    root = f"{checkpoint_dir(spark).rstrip('/')}/corpus/{uuid.uuid4().hex}"
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{root}/{k}")
        docs = spark.read.parquet(f"{root}/{k}")
    return docs
