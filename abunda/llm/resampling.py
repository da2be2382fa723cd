"""Draws the documents that are likeliest under a target distribution of words."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from abunda.llm.radix_sort import radix_sort
from abunda.session import store

#: Digits, letters and bytes above 127 make words, A-Z as a-z; all others part them.
WORD_BYTES = bytes(b if b in b"0123456789abcdefghijklmnopqrstuvwxyz" or b > 127 else b + 32 if 65 <= b <= 90 else 32
                   for b in range(256))


def feature_buckets(text: bytes, longest_run: int, n_buckets: int) -> tuple[int, np.ndarray]:
    """The number of words, and the bucket of every run of 1 to ``longest_run`` words."""
    words = text.translate(WORD_BYTES).split()
    runs = list(words)
    for n in range(2, longest_run + 1):
        runs.extend(b" ".join(words[i:i + n]) for i in range(len(words) - n + 1))
    return len(words), (np.fromiter(map(zlib.crc32, runs), np.uint32, len(runs)) % n_buckets).astype(np.uint32)


def _featured(df: DataFrame, key: str, longest_run: int, n_buckets: int) -> DataFrame:
    """(key, n_words, buckets) of every text; ``buckets`` are packed numbers."""
    width = np.uint16 if n_buckets <= 1 << 16 else np.uint32

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [feature_buckets(text or b"", longest_run, n_buckets) for text in batch["text"]]
            yield pd.DataFrame({key: batch[key], "n_words": [n for n, _ in found],
                                "buckets": [b.astype(width).tobytes() for _, b in found]})

    rows = df.select(F.col(key).cast("string"), F.col("text").cast("binary"))
    return store(rows.mapInPandas(scan, f"{key} string, n_words long, buckets binary"), "features")


def _bucket_counts(featured: DataFrame, n_buckets: int) -> np.ndarray:
    """How often each bucket occurs; every task adds up its own rows first."""
    width = np.uint16 if n_buckets <= 1 << 16 else np.uint32

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(n_buckets, np.int64)
        for batch in batches:
            for packed in batch["buckets"]:
                total += np.bincount(np.frombuffer(packed, width), minlength=n_buckets)
        yield pd.DataFrame({"bucket": np.flatnonzero(total), "n": total[total > 0]})

    counts = np.zeros(n_buckets, np.int64)
    parts = featured.select("buckets").mapInPandas(count, "bucket int, n long")
    for row in parts.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]
    return counts


def resample_toward(docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20,
                    longest_run: int = 1, n_buckets: int = 10000, seed: str = "2024") -> DataFrame:
    """Draw ``percent`` percent of the documents, without replacement, by importance weights.

    ``docs`` has ``doc_id`` (a whole number) and ``text``, ``target`` has
    ``text``.  Runs of up to ``longest_run`` words fall into hashed buckets.  A
    bucket's gain is the logarithm, in thousandths, of how much likelier it is in
    the target than in the documents; a document's ``weight`` is the sum of its
    gains.  ``score`` adds Gumbel noise fixed by ``seed`` and the id, so that the
    highest scores are a weighted draw.  Only documents of ``min_words`` or more
    words take part.

    Returns ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` for
    every document; ``rank`` counts from 1, ties going to the smaller id, and is
    null if undrawn.  A null or empty text has no features and weight 0.  A null
    id is hashed like empty text and never drawn.  Repeated rows are separate
    documents.  Other columns are ignored.
    """
    featured = _featured(docs, "doc_id", longest_run, n_buckets)
    ours = _bucket_counts(featured, n_buckets)
    theirs = _bucket_counts(_featured(target.withColumn("item", F.lit(None)), "item", longest_run, n_buckets), n_buckets)
    ratio = (theirs + 1.0) * (ours.sum() + float(n_buckets)) / ((ours + 1.0) * (theirs.sum() + float(n_buckets)))
    gains = np.floor(1000 * np.log(ratio)).astype(np.int64)
    width = np.uint16 if n_buckets <= 1 << 16 else np.uint32

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [np.frombuffer(packed, width) for packed in batch["buckets"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_words": batch["n_words"],
                                "n_features": [len(b) for b in found], "weight": [gains[b].sum() for b in found]})

    weighed = featured.mapInPandas(weigh, "doc_id string, n_words long, n_features long, weight long")
    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce("doc_id", F.lit(""))), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((draw.cast("double") + 0.5) / 4294967296.0)))
    scored = store(weighed.select(F.col("doc_id").cast("long"), "n_words", "n_features", "weight",
                                  (F.col("weight") + noise).alias("score")), "scores")
    takes_part = F.col("doc_id").isNotNull() & (F.col("n_words") >= min_words)
    columns = ["doc_id", "n_features", "weight", "score"]
    running = scored.filter(takes_part).select(*columns, (-F.col("score")).alias("below"))
    n_drawn = running.count() * percent // 100
    rank = F.when(F.col("place") < n_drawn, F.col("place") + 1)
    ranked = radix_sort(running, ["below", "doc_id"]).select(*columns, rank.alias("rank"))
    return ranked.unionAll(scored.filter(~takes_part).select(*columns, F.lit(None).cast("long").alias("rank")))
