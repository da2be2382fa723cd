"""From raw documents to shards of training text.

Each stage takes (spark, docs, folder) and returns a table that is stored and
read again as the next stage's documents.  ``folder`` holds the tables
``documents`` and ``benchmark`` as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from abunda.llm import decontamination, language, mixing, near_copies, sharding
from abunda.session import store
from abunda.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in no language that the labelled ones teach."""
    return language.keep_identified(docs, language.train_language_network(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_copies.drop_near_copies(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    return decontamination.drop_leaking_documents(docs, read_table(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replicate documents until all sources have the same expected share."""
    return mixing.mix_sources(docs).select(docs.columns)


def deal_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Give every document a shard and its place there."""
    return sharding.shard_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", deal_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
