"""Near copies of documents: Order MinHash candidates, verified by banded alignment."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from abunda.llm.components import connected_components
from abunda.llm.words import MULTIPLIER, Words, mix, windows
from abunda.session import store

SHINGLE_WORDS = 5
BINS = 256
BLOCK_ROWS = 256
#: Shingles found more often in a text keep their places as bits.
FREQUENT = 256


def shingles(words: np.ndarray) -> np.ndarray:
    """Hashes of all five-word runs; a shorter text is one shingle."""
    return windows(words, min(SHINGLE_WORDS, len(words))) if len(words) else words


def order_minhashes(items: np.ndarray, sketches: int, chosen: int) -> np.ndarray:
    """Sketches that agree with a probability that follows edit similarity.

    Repeated shingles are told apart by their occurrence number.  Each sketch
    takes the ``chosen`` labelled shingles of smallest hash, under a hash
    function of its own, and joins them in the order of the text.
    """
    order = np.argsort(items, kind="stable")
    ranked = items[order]
    first = np.flatnonzero(np.r_[True, ranked[1:] != ranked[:-1]])
    occurrence = np.empty(len(items), np.uint64)
    occurrence[order] = np.arange(len(items)) - np.repeat(first, np.diff(np.r_[first, len(items)]))
    labelled = mix(items + occurrence * MULTIPLIER)
    sketch = mix(np.arange(1, sketches + 1, dtype=np.uint64))
    drawn = (labelled ^ sketch[:, None]) * MULTIPLIER
    if len(items) > chosen:
        low = np.sort(np.argpartition(drawn, chosen - 1, axis=1)[:, :chosen], axis=1)
    else:
        low = np.broadcast_to(np.arange(len(items)), (sketches, len(items)))
    for column in labelled[low].T:
        sketch = mix(sketch * MULTIPLIER + column)
    return sketch


def _common_in_band(a: list[int], b: list[int], behind: int, ahead: int) -> int:
    """Length of the longest common subsequence that matches item j of ``b`` only
    with items j - ``behind`` to j + ``ahead`` of ``a``.

    Bit i of ``row`` stands for item ``base`` + i of ``a`` and turns 0 once it is
    matched.  Items that the band has left behind are counted and dropped, so
    memory follows the length of the texts and the width of the band.
    """
    places = defaultdict(list)
    for i, item in enumerate(a):
        places[item].append(i)
    frequent = {}
    for item, found in places.items():
        if len(found) > FREQUENT:
            bits = np.zeros(found[-1] - found[0] + 1, np.uint8)
            bits[np.array(found) - found[0]] = 1
            frequent[item] = int.from_bytes(np.packbits(bits, bitorder="little").tobytes(), "little")
    row, base, matched = -1, 0, 0
    for j, item in enumerate(b):
        found = places.get(item)
        if found is None:
            continue
        low, high = max(0, j - behind), j + ahead
        if low - base > behind + ahead:
            matched += low - base - (row & ((1 << low - base) - 1)).bit_count()
            row, base = row >> low - base, low
        if item in frequent:
            first = found[0] - base
            hit = frequent[item] << first if first >= 0 else frequent[item] >> -first
            hit = hit >> low - base << low - base & ((1 << high + 1 - base) - 1)
        else:
            hit = sum(1 << i - base for i in found[bisect_left(found, low):bisect_right(found, high)])
        if hit:
            met = row & hit
            row = row + met | row - met
    return matched + (~row).bit_count()


def aligned_similarity(a: np.ndarray, b: np.ndarray, threshold: float) -> float:
    """Shingles matched in order, over all shingles of both texts; 0 if below ``threshold``.

    The longest common subsequence is found bit-parallel, only inside the band
    of offsets that an alignment of sufficient similarity can reach.
    """
    total = len(a) + len(b)
    needed = threshold * total / (1 + threshold)
    if min(len(a), len(b)) < needed - 1e-9:
        return 0.0
    shared, in_a, in_b = np.intersect1d(*(np.unique(x) for x in (a, b)), return_indices=True)
    counts = [np.unique(x, return_counts=True)[1] for x in (a, b)]
    if np.minimum(counts[0][in_a], counts[1][in_b]).sum() < needed - 1e-9:
        return 0.0
    len_a, len_b, n = len(a), len(b), min(len(a), len(b))
    differs = np.flatnonzero(a[:n] != b[:n])
    head = int(differs[0]) if len(differs) else n
    a, b, n = a[head:], b[head:], n - head
    differs = np.flatnonzero(a[::-1][:n] != b[::-1][:n])
    tail = int(differs[0]) if len(differs) else n
    a, b = a[:len(a) - tail], b[:len(b) - tail]
    matched = head + tail
    if len(a) and len(b):
        matched += _common_in_band(a.tolist(), b.tolist(), int(len_b - needed) + 1, int(len_a - needed) + 1)
    similarity = matched / (total - matched)
    return similarity if similarity >= threshold - 1e-12 else 0.0


def _sketch(sketches: int, chosen: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reader = Words()
        for batch in batches:
            ids, rows = [], []
            for doc, text in zip(batch["doc"], batch["text"]):
                words = reader.of(text)
                if len(words):
                    ids.append(doc)
                    rows.append(order_minhashes(shingles(words), sketches, chosen))
            if ids:
                yield pd.DataFrame({"doc": np.repeat(np.array(ids, np.int64), sketches),
                                    "sketch": np.concatenate(rows).view(np.int64)})
    return run


def _verify(threshold: float):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reader = Words()
        for batch in batches:
            found = [aligned_similarity(shingles(reader.of(x)), shingles(reader.of(y)), threshold)
                     for x, y in zip(batch["text_a"], batch["text_b"])]
            yield batch[["a", "b"]].assign(similarity=found)
    return run


def verified_links(pairs: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """Those of ``pairs`` (a, b) whose ``texts`` (doc, text) are similar enough."""
    side = lambda name: texts.select(F.col("doc").alias(name), F.col("text").alias(f"text_{name}"))
    return store(pairs.join(side("a"), "a").join(side("b"), "b")
                 .mapInPandas(_verify(threshold), "a long, b long, similarity double")
                 .filter("similarity > 0"), "links")


def _profile(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Number of shingles of each text, and how many fall into each of ``BINS`` bins, up to 255."""
    reader = Words()
    for batch in batches:
        items = [shingles(reader.of(text)) for text in batch["text"]]
        bins = [np.bincount((x >> np.uint64(56)).astype(np.int64), minlength=BINS) for x in items]
        yield pd.DataFrame({"doc": batch["doc"], "n": [len(x) for x in items],
                            "bins": [np.minimum(x, 255).astype(np.uint8).tobytes() for x in bins]})


def _possible(threshold: float):
    """Pairs of different groups whose shingle counts allow a similarity of ``threshold``.

    Texts share at most as many shingles as their bins do, so no pair that is
    similar enough is lost.
    """
    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = [np.empty((0, 2), np.int64)]
        if len(left) and len(right):
            own, other = (np.frombuffer(b"".join(x["bins"]), np.uint8).reshape(-1, BINS) for x in (left, right))
            docs, labels, n = (right[c].to_numpy() for c in ("doc", "label", "n"))
            spare = n - other.sum(axis=1, dtype=np.int64)
            for doc, label, size, bins in zip(left["doc"], left["label"], left["n"], own):
                needed = threshold * (size + n) / (1 + threshold) - 1e-9
                at = np.flatnonzero((labels != label) & (np.minimum(size, n) >= needed))
                shared = np.minimum(other[at], bins).sum(axis=1, dtype=np.int64) + spare[at]
                at = at[shared >= needed[at]]
                found.append(np.c_[np.minimum(docs[at], doc), np.maximum(docs[at], doc)])
        return pd.DataFrame(np.concatenate(found), columns=["a", "b"])
    return search


def open_pairs(near: DataFrame, groups: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """Pairs (a, b) that share a bucket of ``near`` (sketch, doc), but no group, and may be similar enough.

    In each bucket, the texts outside its largest group meet all others, in
    blocks of about ``BLOCK_ROWS`` by ``BLOCK_ROWS`` texts.
    """
    labelled = store(near.join(groups.withColumnRenamed("node", "doc"), "doc", "left")
                     .select("sketch", "doc", F.coalesce("label", "doc").alias("label")), "bucket-groups")
    mixed = (labelled.groupBy("sketch", "label").agg(F.count("*").alias("size")).groupBy("sketch")
             .agg(F.sum("size").alias("size"), F.max(F.struct("size", "label")).alias("main"))
             .filter("size > main.size")
             .select("sketch", F.col("main.label").alias("main"),
                     F.ceil((F.col("size") - F.col("main.size")) / BLOCK_ROWS).cast("int").alias("rows"),
                     F.ceil(F.col("size") / BLOCK_ROWS).cast("int").alias("columns")))
    members = store(labelled.join(mixed, "sketch"), "open-buckets")
    profiles = store(texts.join(members.select("doc").distinct(), "doc", "left_semi")
                     .mapInPandas(_profile, "doc long, n long, bins binary"), "shingle-bins")
    members = members.join(profiles, "doc")
    place = lambda count: F.pmod(F.xxhash64("doc", "sketch"), F.col(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    columns = ["sketch", "row", "column", "doc", "label", "n", "bins"]
    left = members.filter("label <> main").withColumn("row", place("rows")).withColumn("column", every("columns"))
    right = members.withColumn("column", place("columns")).withColumn("row", every("rows"))
    cells = [side.select(columns).toDF(*columns).groupBy("sketch", "row", "column") for side in (left, right)]
    return cells[0].cogroup(cells[1]).applyInPandas(_possible(threshold), "a long, b long").distinct()


def near_copy_groups(docs: DataFrame, threshold: float = 0.8, sketches: int = 32, chosen: int = 5, hubs: int = 8,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose texts are near copies of each other.

    Two texts are linked if the five-word shingles that an alignment matches
    are at least ``threshold`` of the shingles of both.  Groups are connected
    through links.  The result has one row per distinct id: ``doc_id``,
    ``group_id`` (smallest id of the group) and ``n_links`` (verified links of
    its text to different texts; not every pair inside a group is compared).

    Equal texts meet first and are compared once.  Of the texts that share a
    sketch, all pairs are compared if there are at most ``hubs`` of them.  In a
    larger bucket, each is first compared with ``hubs`` central ones, those that
    share sketches with the most other texts: variants of a text lie nearer to it
    than to each other, so this connects most of a group.  Then all pairs of a
    bucket that are still in different groups are compared.

    A null or blank text is like equal
    texts only; rows without an id are left out; of repeated ids with different
    texts, the smallest text counts.
    """
    source = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    source = source.filter("doc_id is not null")
    members = store(source.select("doc_id", F.xxhash64("text").alias("h1"), F.xxhash64(F.lit(1), "text").alias("h2")),
                    "text-hashes")
    firsts = members.groupBy("h1", "h2").agg(F.min("doc_id").alias("doc"))
    members = store(members.join(firsts, ["h1", "h2"]).groupBy("doc_id").agg(F.min("doc").alias("doc")), "text-classes")
    alone = members.filter("doc = doc_id").select("doc")
    distinct = source.withColumnRenamed("doc_id", "doc").join(alone, "doc", "left_semi")
    sketched = store(distinct.mapInPandas(_sketch(sketches, chosen), "doc long, sketch long"), "sketches")

    sizes = store(sketched.groupBy("sketch").agg(F.count("*").alias("size")).filter("size > 1"), "bucket-sizes")
    near = store(sketched.join(sizes, "sketch"), "bucket-members")
    central = store(near.groupBy("doc").agg(F.sum("size").alias("weight")), "centrality")
    near = store(near.join(central, "doc"), "bucket-members")
    slot = F.pmod(F.xxhash64("doc"), F.lit(hubs))
    chosen = [F.max(F.when(slot == i, F.struct("weight", "doc")))["doc"] for i in range(hubs)]
    whole = F.collect_list(F.when(F.col("size") <= hubs, F.col("doc")))
    buckets = store(near.groupBy("sketch").agg(F.array_compact(F.concat(F.array(*chosen), whole)).alias("hubs")), "hubs")
    pairs = (near.join(buckets, "sketch").select("doc", F.explode(F.array_distinct("hubs")).alias("hub"))
             .filter("doc <> hub").select(F.least("doc", "hub").alias("a"), F.greatest("doc", "hub").alias("b")))
    texts = store(distinct.join(central.select("doc"), "doc", "left_semi").groupBy("doc")
                  .agg(F.min("text").alias("text")), "candidate-texts")
    pairs = store(pairs.distinct(), "hub-pairs")
    links = verified_links(pairs, texts, threshold)
    groups = connected_components(links)
    rest = open_pairs(near.filter(F.col("size") > hubs).select("sketch", "doc"), groups, texts, threshold)
    more = verified_links(store(rest.join(pairs, ["a", "b"], "left_anti"), "open-pairs"), texts, threshold)
    if not more.isEmpty():
        links = links.unionAll(more)
        groups = connected_components(groups.select(F.col("node").alias("a"), F.col("label").alias("b"))
                                      .unionAll(more.select("a", "b")))
    degrees = (links.select("a").unionAll(links.select("b")).groupBy(F.col("a").alias("node"))
               .agg(F.count("*").alias("n_links")))
    classes = groups.join(degrees, "node").withColumnRenamed("node", "doc")
    return members.join(classes, "doc", "left").select(
        "doc_id", F.coalesce("label", "doc").alias("group_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of each group of near copies: that of the smallest id.

    Repeated ids keep one row.  Rows without an id stay.
    """
    groups = near_copy_groups(docs, id_col=id_col, text_col=text_col)
    copies = store(groups.filter("doc_id <> group_id").select(F.col("doc_id").alias(id_col)), "near-copies")
    own_row = F.when(F.col(id_col).isNull(), F.monotonically_increasing_id())
    return (docs.join(copies, id_col, "left_anti").withColumn("_row", own_row)
            .dropDuplicates([id_col, "_row"]).select(docs.columns))
