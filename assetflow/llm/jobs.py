"""Corpus jobs over a folder of tables: ``<folder>/documents.parquet`` and its companions."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from assetflow.functions.shipping import ship_package
from assetflow.llm.benchmark_overlap import overlap_report
from assetflow.llm.hash_shards import read_shards, write_shards
from assetflow.llm.language_id import predict_languages
from assetflow.llm.license_scan import scan_licenses
from assetflow.llm.near_duplicates import near_duplicates
from assetflow.llm.personal_data import personal_data_report
from assetflow.llm.sequence_packing import packed_pieces
from assetflow.llm.source_mixing import mix_sources
from assetflow.llm.token_store import new_store_path, token_digests
from assetflow.llm.toxicity import score_toxicity
from assetflow.llm.vector_codes import codes_by_label
from assetflow.llm.vector_search import nearest_neighbours
from assetflow.llm.whitening import whitened_components


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of the folder; executors get this package, whose functions the jobs run in their Python workers."""
    ship_package(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def run_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data_report(table(spark, folder, "documents"))


def run_hash_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents into shards of at most 16 MiB of text and tell where each one lies."""
    docs, path = table(spark, folder, "documents"), new_store_path(spark)
    write_shards(docs, path)
    return read_shards(spark, path, docs.schema)


def run_license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in every document."""
    return scan_licenses(table(spark, folder, "documents"))


def run_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learned from two of three folds of the labels."""
    return score_toxicity(table(spark, folder, "documents"), table(spark, folder, "labels"))


def run_vector_search(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth vector."""
    return nearest_neighbours(table(spark, folder, "embeddings"))


def run_language_id(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three of four folds."""
    return predict_languages(table(spark, folder, "documents"))


def run_benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats benchmark items."""
    return overlap_report(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def run_source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often a mix with source weights 5, 2, 1 takes every document."""
    return mix_sources(table(spark, folder, "documents"))


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their two-word shingles."""
    return near_duplicates(table(spark, folder, "documents"), width=2, percent=80)


def run_token_store(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents into a token store and digest what it holds."""
    return token_digests(table(spark, folder, "documents"), tokenizer_file())


def run_whitening(spark: SparkSession, folder: str) -> DataFrame:
    """The first 16 whitened components of every vector."""
    return whitened_components(table(spark, folder, "embeddings"))


def run_sequence_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 4,096 tokens, similar ones together."""
    return packed_pieces(table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))


def run_vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Compress every vector to a code of 16 bytes, with the error made."""
    return codes_by_label(table(spark, folder, "embeddings"))
