"""Removal of long passages that an earlier document holds: seed, extend, keep maximal repeats."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from abunda.llm.words import Words, windows
from abunda.session import store

SEED_WORDS = 24


def split_words(text: str) -> list[str]:
    """Maximal runs of characters other than ASCII blanks, unchanged."""
    for blank in "\t\n\v\f\r":
        text = text.replace(blank, " ")
    return list(filter(None, text.split(" ")))


def winnow(seeds: np.ndarray, per_window: int) -> np.ndarray:
    """For every run of ``per_window`` seeds, the place of its smallest (the first, if several).

    The choice depends on the run alone, so equal windows choose equal anchors.
    """
    if len(seeds) < per_window:
        return np.empty(0, np.int64)
    chosen = np.empty(len(seeds) - per_window + 1, np.int64)
    for start in range(0, len(chosen), 1 << 14):
        part = sliding_window_view(seeds[start:start + (1 << 14) + per_window - 1], per_window)
        chosen[start:start + len(part)] = part.argmin(axis=1) + np.arange(start, start + len(part))
    return chosen


def _anchors(length: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reader = Words()
        for batch in batches:
            ids, found = [], []
            for doc, text in zip(batch["doc_id"], batch["text"]):
                seeds = windows(reader.of(text), SEED_WORDS)
                anchors = np.unique(seeds[np.unique(winnow(seeds, length - SEED_WORDS + 1))])
                ids.append(np.full(len(anchors), doc, np.int64))
                found.append(anchors)
            if ids:
                yield pd.DataFrame({"doc_id": np.concatenate(ids), "anchor": np.concatenate(found).view(np.int64)})
    return run


def _extend(length: int):
    """Windows of ``length`` words round the anchors that other documents share."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reader = Words()
        for batch in batches:
            found = [(np.empty(0, np.int64), np.empty(0, np.int32), np.empty(0, np.int64))]
            for doc, text, shared in zip(batch["doc_id"], batch["text"], batch["anchors"]):
                words = reader.of(text)
                seeds = windows(words, SEED_WORDS)
                anchors = seeds[winnow(seeds, length - SEED_WORDS + 1)].view(np.int64)
                at = np.flatnonzero(np.isin(anchors, np.asarray(shared, np.int64)))
                found.append((np.full(len(at), doc, np.int64), at.astype(np.int32), windows(words, length)[at].view(np.int64)))
            yield pd.DataFrame(dict(zip(("doc_id", "place", "window"), map(np.concatenate, zip(*found)))))
    return run


def _cut(length: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts, removed, kept, spans = [], [], [], []
            for text, copied, places in zip(batch["text"], batch["copied"], batch["places"]):
                words = split_words(text)
                edge = np.zeros(len(words) + 1, np.int64)
                starts = np.arange(len(words) - length + 1) if copied else np.asarray([] if places is None else places, np.int64)
                np.add.at(edge, starts, 1)
                np.add.at(edge, starts + length, -1)
                gone = np.r_[False, np.cumsum(edge[:-1]) > 0, False]
                turns = np.flatnonzero(gone[1:] != gone[:-1])
                counts.append(len(words))
                removed.append(int(gone.sum()))
                spans.append([{"start": int(s), "end": int(e)} for s, e in zip(turns[::2], turns[1::2])])
                kept.append(" ".join(w for w, g in zip(words, gone[1:]) if not g))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_words": counts, "n_removed": removed,
                                "repeats": spans, "kept_text": kept})
    return run


def drop_repeated_passages(docs: DataFrame, length: int = 50, id_col: str = "doc_id",
                           text_col: str = "text") -> DataFrame:
    """Remove passages of ``length`` or more words that a document of smaller id holds.

    Winnowing picks anchors, such that every window of ``length`` words has
    one that depends on its words alone.  Documents are joined on anchors; round
    each shared anchor, matches are extended to both sides, up to every window
    that chose it; overlapping windows found in an earlier document make up a
    maximal repeat.  Windows meet by their hash and only the smallest document
    of each is kept, so a passage that a third of all documents hold makes as
    many rows as it has places, and no pairs.

    The result has one row per row of ``docs``: ``doc_id``, ``n_words``,
    ``n_removed``, ``repeats`` (word spans taken out, end exclusive) and
    ``kept_text`` (other words joined by a space).  A null text has no words.
    Rows of equal id are one document, which must have one text; rows without
    an id keep all.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    copies = store(texts.filter("doc_id is not null").select(
        "doc_id", F.xxhash64("text").alias("h1"), F.xxhash64(F.lit(1), "text").alias("h2")), "text-hashes")
    firsts = copies.groupBy("h1", "h2").agg(F.min("doc_id").alias("first"))
    copied = store(copies.join(firsts, ["h1", "h2"]).filter("doc_id > first").select("doc_id").distinct(), "copies")

    first_texts = texts.filter("doc_id is not null").join(copied, "doc_id", "left_anti")
    anchors = store(first_texts.mapInPandas(_anchors(length), "doc_id long, anchor long"), "anchors")
    shared = (anchors.groupBy("anchor").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
              .filter("low < high").select("anchor"))
    seeds = store(anchors.join(store(shared, "shared-anchors"), "anchor").groupBy("doc_id")
                  .agg(F.collect_set("anchor").alias("anchors")), "seeds")
    around = store(texts.join(seeds, "doc_id").mapInPandas(
        _extend(length), "doc_id long, place int, window long"), "windows")
    earliest = store(around.groupBy("window").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
                     .filter("low < high").select("window", "low"), "repeated-windows")
    repeats = (around.join(earliest, "window").filter("low < doc_id").groupBy("doc_id")
               .agg(F.collect_list("place").alias("places"))
               .unionByName(copied.select("doc_id", F.lit(None).cast("array<int>").alias("places"))))
    repeats = repeats.select(F.col("doc_id").alias("of_doc"), "places", F.col("places").isNull().alias("is_copy"))
    return (texts.join(repeats, F.col("doc_id") == F.col("of_doc"), "left")
            .select("doc_id", "text", F.coalesce("is_copy", F.lit(False)).alias("copied"), "places")
            .mapInPandas(_cut(length), "doc_id long, n_words long, n_removed long, "
                                       "repeats array<struct<start:int,end:int>>, kept_text string"))
