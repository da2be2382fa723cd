"""Benchmark items that occur in documents: lookup of telling shingles, exact check."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from abunda.llm.words import Words, windows
from abunda.session import store

SHINGLE_WORDS = 5
FILTER_BITS = 20
CHUNK_WORDS = 1 << 15


class ItemIndex:
    """Benchmark items, found by those of their shingles that no near copy can lack altogether.

    A text that holds ``threshold`` of an item's weight misses at most the
    rest.  So shingles that weigh more than that rest are enough to look up:
    the text holds one of them at least.
    """

    def __init__(self, items: list[tuple[int, str]], min_words: int, threshold: float):
        reader = Words(plain=True)
        self.ids, self.words, holders = [], [], Counter()
        for item, text in items:
            words = reader.of(text or "")
            if len(words) >= max(min_words, SHINGLE_WORDS):
                self.ids.append(item)
                self.words.append(words)
                holders.update(set(windows(words, SHINGLE_WORDS).tolist()))
        self.counts = [Counter(windows(w, SHINGLE_WORDS).tolist()) for w in self.words]
        self.shingles = [{s: n / holders[s] for s, n in own.items()} for own in self.counts]
        self.totals = [sum(x.values()) for x in self.shingles]
        keys = []
        for i, own in enumerate(self.shingles):
            weight = 0.0
            for s in sorted(own, key=own.get, reverse=True):
                keys.append((s, i))
                weight += own[s]
                if weight > (1 - threshold + 1e-9) * self.totals[i]:
                    break
        keys.sort()
        self.keys, self.items = np.array([s for s, _ in keys], np.uint64), np.array([i for _, i in keys], np.int64)
        self.known = np.zeros(1 << FILTER_BITS, np.bool_)
        self.known[self.keys >> np.uint64(64 - FILTER_BITS)] = True

    def candidates(self, held: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in the shingles ``held`` and the items that each may belong to."""
        at = np.flatnonzero(self.known[held >> np.uint64(64 - FILTER_BITS)])
        start, end = (np.searchsorted(self.keys, held[at], side) for side in ("left", "right"))
        n = end - start
        return np.repeat(at, n), self.items[np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(start, n)]

    def best_start(self, item: int, held: np.ndarray) -> int:
        """Start of the stretch, as long as the item, that holds most of it in a text of shingles ``held``.

        Some best stretch starts with a shingle of the item, so only those are tried.
        """
        own, counts = self.shingles[item], self.counts[item]
        hits = [(p, s) for p, s in enumerate(held.tolist()) if s in own]
        length = len(self.words[item]) - SHINGLE_WORDS + 1
        inside, weight, end, best = Counter(), 0.0, 0, (0.0, 0)
        for place, shingle in hits:
            while end < len(hits) and hits[end][0] < place + length:
                new = hits[end][1]
                inside[new] += 1
                weight += own[new] / counts[new] * (inside[new] <= counts[new])
                end += 1
            if weight > best[0] + 1e-9:
                best = (weight, place)
            weight -= own[shingle] / counts[shingle] * (inside[shingle] <= counts[shingle])
            inside[shingle] -= 1
        return best[1]

    def similarity(self, item: int, window: np.ndarray) -> float:
        """Weight of the item's shingles that ``window`` holds, over that of all.

        A shingle weighs less the more items share it.
        """
        held = Counter(windows(window, SHINGLE_WORDS).tolist())
        own, n_own = self.shingles[item], self.counts[item]
        return sum(w * min(1, held[s] / n_own[s]) for s, w in own.items() if s in held) / self.totals[item]


def _search(index: ItemIndex, threshold: float):
    def matches(docs: list[int], texts: list[np.ndarray]) -> Iterator[tuple]:
        ends = np.cumsum([len(t) for t in texts])
        words = np.concatenate(texts)
        held = windows(words, SHINGLE_WORDS)
        spans: dict[tuple[int, int], tuple[int, int]] = {}
        places, items = index.candidates(held)
        for doc, item, place in zip(np.searchsorted(ends, places, side="right").tolist(), items.tolist(), places.tolist()):
            if place + SHINGLE_WORDS <= ends[doc]:
                spans[doc, item] = (spans.get((doc, item), (place,))[0], place)
        for (doc, item), (low, high) in spans.items():
            length, first, end = len(index.words[item]), int(ends[doc]) - len(texts[doc]), int(ends[doc])
            low, high = max(first, low - length), min(end, high + length)
            start = low + index.best_start(item, held[low:high - SHINGLE_WORDS + 1])
            found = index.similarity(item, words[start:min(start + length, end)])
            if found >= threshold:
                before = int(np.argmax(windows(index.words[item], SHINGLE_WORDS) == held[start]))
                yield docs[doc], index.ids[item], found, max(0, start - before - first)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reader = Words(plain=True)
        for batch in batches:
            rows, docs, texts, size = [], [], [], 0
            for doc, text in zip(batch["doc_id"], batch["text"]):
                docs.append(doc)
                texts.append(reader.of(text))
                size += len(texts[-1])
                if size >= CHUNK_WORDS:
                    rows.extend(matches(docs, texts))
                    docs, texts, size = [], [], 0
            if docs:
                rows.extend(matches(docs, texts))
            yield pd.DataFrame(rows, columns=["doc_id", "item_id", "similarity", "start_word"])
    return run


def find_benchmark_leaks(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.8, min_words: int = SHINGLE_WORDS,
                         block_chars: int = 4 << 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find the benchmark items that documents hold, whole or nearly.

    ``benchmark`` has ``item_id`` and ``text``.  The result has a row per
    document and item whose five-word shingles it holds to at least
    ``threshold`` by weight: ``doc_id``, ``item_id``, ``similarity`` and
    ``start_word``.  ASCII punctuation parts words, and
    A-Z count as a-z.

    Every task gets an index of the items.  To bound it, items are dealt into
    blocks of about ``block_chars`` characters, and the documents are searched
    once per block.  Items of fewer than ``min_words`` words, or too short for a
    shingle, match nothing.  Null texts and documents without an id match
    nothing; repeated rows give repeated results.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).dropna()
    items = benchmark.select(F.col("item_id").cast("long"), "text").dropna()
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    n_blocks = chars // block_chars + 1
    found = []
    for block in range(n_blocks):
        own = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block)
        index = ItemIndex([tuple(row) for row in own.collect()], min_words, threshold)
        if index.ids:
            found.append(texts.mapInPandas(_search(index, threshold),
                                           "doc_id long, item_id long, similarity double, start_word int"))
    empty = docs.sparkSession.createDataFrame([], "doc_id long, item_id long, similarity double, start_word int")
    return reduce(DataFrame.unionAll, found) if found else empty


def drop_leaking_documents(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                           text_col: str = "text") -> DataFrame:
    """Rows of ``docs`` that hold no benchmark item."""
    leaks = find_benchmark_leaks(docs, benchmark, id_col=id_col, text_col=text_col)
    return docs.join(store(leaks.select(F.col("doc_id").alias(id_col)).distinct(), "leaks"), id_col, "left_anti")
