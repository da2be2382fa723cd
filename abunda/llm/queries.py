"""The operators applied to the tables of a corpus folder.

Every job takes (spark, folder); the folder holds ``documents``, ``benchmark``,
``embeddings`` and ``pages`` as Parquet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from abunda.llm import (decontamination, hard_negatives, language, line_runs, mixing, near_copies,
                        personal_data, repeated_passages, resampling, secret_scan, sharding, vector_search,
                        web_archive)
from abunda.session import scratch_path
from abunda.sources.tables import read_table


def _listed(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _digest(text: Column) -> Column:
    return F.sha2(text, 256)


def _counts(spans: str, kinds: list[str]) -> list[Column]:
    return [F.size(F.filter(spans, lambda s: s["kind"] == k)).cast("long").alias(f"n_{k}") for k in kinds]


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts, a digest of known formats, all spans."""
    found = personal_data.find_personal_data(read_table(spark, folder, "documents"))
    return found.select("doc_id", *_counts("known", personal_data.KINDS[:4]),
                        _digest(_listed(F.col("known"))).alias("base_sha256"),
                        _listed(F.concat("known", "revealed")).alias("spans"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts, a digest of known formats, all spans."""
    found = secret_scan.find_secrets(read_table(spark, folder, "documents"))
    return found.select("doc_id", *_counts("known", list(secret_scan.FORMATS)),
                        _digest(_listed(F.col("known"))).alias("base_sha256"),
                        _listed(F.array_sort(F.concat("known", "random"))).alias("spans"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes, with their slots."""
    return sharding.shard_documents(read_table(spark, folder, "documents"), 24).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies of every document."""
    return near_copies.near_copy_groups(read_table(spark, folder, "documents"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines that five or more of them share."""
    return line_runs.drop_repeated_lines(read_table(spark, folder, "documents")).select(
        "doc_id", "n_lines", F.col("n_dropped").cast("long").alias("n_dropped"),
        _digest(F.col("kept_text")).alias("kept_sha256"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document; a quarter of them is held out from training."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    network = language.train_language_network(docs.filter(~held_out))
    return language.identify_languages(docs, network).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Documents replicated so that every source has the same expected share."""
    return mixing.mix_sources(read_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents."""
    return decontamination.find_benchmark_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def repeated_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without passages of 50 or more words that an earlier one holds."""
    return repeated_passages.drop_repeated_passages(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", _digest(F.col("kept_text")).alias("kept_sha256"))


def _whole_vectors(embeddings: DataFrame, scale: int) -> DataFrame:
    """Embeddings of finite components only, scaled and rounded down to whole numbers."""
    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x.cast("double")) == float("inf")))
    return embeddings.filter(F.col("embedding").isNotNull() & finite).select(
        "vec_id", "label", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 embeddings of largest inner product with every twentieth one."""
    vectors = _whole_vectors(read_table(spark, folder, "embeddings"), 64)
    return vector_search.nearest_by_product(vectors, vectors.filter("vec_id % 20 = 0"))


def target_resampled(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn by how much their words resemble the benchmark's."""
    return resampling.resample_toward(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to web archives, then looked up by its URL and read back."""
    pages, root = read_table(spark, folder, "pages"), scratch_path(spark, "web-archive")
    web_archive.write_archives(pages, root)
    return web_archive.read_captures(spark, root, pages.select("url")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def hard_negative_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings of other labels that score 30 to 90 percent of an anchor's best of its own.

    Every seventh label is off by one, as labels of a crude classifier may be.
    """
    vectors = _whole_vectors(read_table(spark, folder, "embeddings"), 256)
    noisy = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = vectors.withColumn("label", noisy)
    return hard_negatives.mine_hard_negatives(vectors, vectors.filter("vec_id % 100 = 0"))
