"""Hard negatives of anchor vectors, searched exactly with R-trees."""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from abunda.operators.ordering import rank_within
from abunda.session import store

TREE_ROWS = 4096
MOST_TREES = 4096
LEAF_ROWS = 256
FAN_OUT = 8
ANCHOR_ROWS = 1024
FOUND = "ask long, wish int, vec_id long, score long"


def product_bounds(queries: np.ndarray, lows: np.ndarray, highs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest inner product of each query with any vector of each box.

    Every coordinate adds an interval: the query's value times the box's ends.
    """
    up, down = np.maximum(queries, 0.0), np.minimum(queries, 0.0)
    least, most = up @ lows.T + down @ highs.T, up @ highs.T + down @ lows.T
    slack = 1e-12 * (np.abs(least) + np.abs(most))
    return least - slack, most + slack


class PackedTree:
    """Vectors sorted and tiled into leaves, under levels of bounding boxes."""

    def __init__(self, vectors: np.ndarray, leaf_rows: int, fan_out: int):
        self.leaf_rows, self.fan_out = leaf_rows, fan_out
        axes = np.argsort(-np.ptp(vectors, axis=0), kind="stable")[:3]
        self.order = self._tiled(vectors, np.arange(len(vectors)), list(axes))
        starts = np.arange(0, len(vectors), leaf_rows)
        packed = vectors[self.order]
        self.levels = [(np.minimum.reduceat(packed, starts), np.maximum.reduceat(packed, starts))]
        while len(self.levels[-1][0]) > fan_out:
            lows, highs = self.levels[-1]
            starts = np.arange(0, len(lows), fan_out)
            self.levels.append((np.minimum.reduceat(lows, starts), np.maximum.reduceat(highs, starts)))

    def _tiled(self, vectors: np.ndarray, places: np.ndarray, axes: list[int]) -> np.ndarray:
        """Sort by one axis, cut into slabs of whole leaves, and tile each slab by the next axis."""
        places = places[np.argsort(vectors[places, axes[0]], kind="stable")]
        leaves = math.ceil(len(places) / self.leaf_rows)
        if len(axes) == 1 or leaves == 1:
            return places
        rows = math.ceil(leaves / math.ceil(leaves ** (1 / len(axes)))) * self.leaf_rows
        return np.concatenate([self._tiled(vectors, places[i:i + rows], axes[1:]) for i in range(0, len(places), rows)])


def _keep(found: list[tuple[np.ndarray, np.ndarray]], k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores, ties to the smaller id."""
    ids, scores = (np.concatenate(x) for x in zip(*found))
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def _search(k: int, same_label: bool, leaf_rows: int, fan_out: int):
    """Search one tree for a block of anchors."""
    def search(asked: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if not len(asked) or not len(rows):
            return pd.DataFrame({"ask": [], "wish": [], "vec_id": [], "score": []}, dtype="int64")
        vectors, queries = np.stack(rows["vector"]), np.stack(asked["vector"])
        if float(np.abs(vectors).max()) * float(np.abs(queries).max()) * vectors.shape[1] < 2 ** 53:
            vectors, queries = vectors.astype(float), queries.astype(float)
        tree = PackedTree(vectors, leaf_rows, fan_out)
        vectors, ids, labels = vectors[tree.order], rows["vec_id"].to_numpy()[tree.order], rows["label"].to_numpy()[tree.order]
        bounds = [product_bounds(queries, *level) for level in tree.levels]
        top = len(bounds) - 1
        results = []
        for i, asks in enumerate(asked.itertuples(index=False)):
            lows, highs = np.maximum(asks.lows, asks.floors), np.asarray(asks.highs)
            found = [[] for _ in lows]
            queue = [(-most, top, node) for node, most in enumerate(bounds[top][1][i])]
            heapq.heapify(queue)
            while queue:
                most, level, node = heapq.heappop(queue)
                if -most < lows.min():
                    break
                if bounds[level][0][i, node] > highs.max():
                    continue
                if level:
                    children = range(node * fan_out, min((node + 1) * fan_out, bounds[level - 1][1].shape[1]))
                    for child in children:
                        heapq.heappush(queue, (-bounds[level - 1][1][i, child], level - 1, child))
                    continue
                leaf = slice(node * leaf_rows, (node + 1) * leaf_rows)
                scores = vectors[leaf] @ queries[i]
                fits = ((labels[leaf] == asks.label) == same_label) & (ids[leaf] != asks.anchor_id) & (scores >= lows.min())
                if not fits.any():
                    continue
                near, near_scores = ids[leaf][fits], scores[fits].astype(np.int64)
                for w in range(len(lows)):
                    inside = (near_scores >= lows[w]) & (near_scores <= highs[w])
                    if inside.any():
                        found[w] = [_keep([*found[w], (near[inside], near_scores[inside])], k)]
                        if len(found[w][0][0]) == k:
                            lows[w] = max(lows[w], found[w][0][1][-1])
            results += [(asks.ask, w, v, s) for w, kept in enumerate(found) for v, s in (zip(*kept[0]) if kept else ())]
        return pd.DataFrame(results, columns=["ask", "wish", "vec_id", "score"])
    return search


class VectorForest:
    """All vectors in R-trees of bounded size, and the boxes around them.

    Vectors are sorted by the coordinate that varies most and cut into slabs;
    each slab is sorted by the next one and cut into trees.  Ranks decide, so
    trees stay equally large even if many vectors are equal.  There are at most
    ``MOST_TREES`` boxes, which every task can hold; beyond that, the rows under
    a box are dealt to several trees by their ids.
    """

    def __init__(self, vectors: DataFrame):
        values = vectors.select(F.posexplode("vector").alias("pos", "x")).groupBy("pos").agg(F.var_pop("x").alias("v"))
        spread = sorted((-r["v"], r["pos"]) for r in values.collect())
        self.width = max((pos for _, pos in spread), default=0) + 1
        n = vectors.count()
        n_boxes = max(1, min(MOST_TREES, math.ceil(n / TREE_ROWS)))
        self.parts = max(1, math.ceil(n / (n_boxes * TREE_ROWS)))
        rows, box = vectors.withColumn("vector", self.padded()), F.lit(0)
        if n_boxes > 1:
            axes = [F.col("vector")[pos] for _, pos in (spread * 2)[:2]]
            slabs = math.ceil(math.sqrt(n_boxes))
            per_slab, slab_rows = math.ceil(n_boxes / slabs), math.ceil(n / slabs)
            rows = rank_within(rows, [], [axes[0], "vec_id"], "place").withColumn("slab", F.floor(F.col("place") / slab_rows))
            rows = rank_within(rows.drop("place"), ["slab"], [axes[1], "vec_id"], "place")
            box = F.col("slab") * per_slab + F.floor(F.col("place") * per_slab / slab_rows)
        self.rows = store(rows.select("vec_id", "label", "vector", box.cast("int").alias("box"),
                                      F.pmod(F.xxhash64("vec_id"), F.lit(self.parts)).cast("int").alias("part")), "trees")
        ends = (self.rows.select("box", F.posexplode("vector").alias("pos", "x")).groupBy("box", "pos")
                .agg(F.min("x").alias("low"), F.max("x").alias("high")).groupBy("box")
                .agg(F.array_sort(F.collect_list(F.struct("pos", "low", "high"))).alias("ends"))
                .select("box", "ends.low", "ends.high").orderBy("box").collect())
        self.boxes = np.array([r["box"] for r in ends])
        self.lows, self.highs = (np.array([r[name] for r in ends], float).reshape(len(ends), self.width) for name in ("low", "high"))

    def padded(self):
        """``vector`` with zeros up to the common width; what is longer meets only zeros."""
        return F.slice(F.concat("vector", F.array_repeat(F.lit(0).cast("long"), self.width)), 1, self.width)

    def best(self, asked: DataFrame, k: int, same_label: bool) -> DataFrame:
        """For every row of ``asked`` and each of its score windows, the ``k``
        highest-scoring vectors of the same label or of another.

        ``asked`` has ask (unique), anchor_id, label, vector, lows and highs.  Each
        anchor first meets the trees of the box that promises the highest score;
        the scores found there decide which other boxes it must visit at all.
        """
        boxes, lows, highs = self.boxes, self.lows, self.highs
        n_blocks = max(1, math.ceil(asked.count() / ANCHOR_ROWS))
        asked = asked.withColumn("vector", self.padded()).withColumn("block", F.pmod(F.xxhash64("ask"), F.lit(n_blocks)).cast("int"))

        def route(first: bool):
            def of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
                for batch in batches:
                    if not len(batch) or not len(boxes):
                        continue
                    least, most = product_bounds(np.stack(batch["vector"]).astype(float), lows, highs)
                    home = most.argmax(1)
                    if first:
                        wanted = [[h] for h in home]
                    else:
                        wanted = [[b for b in np.flatnonzero((most[i] >= np.maximum(r.lows, r.floors).min()) & (least[i] <= max(r.highs)))
                                   if b != home[i]] for i, r in enumerate(batch.itertuples(index=False))]
                    yield batch.assign(box=[boxes[w] for w in wanted])
            return of

        def visit(rows: DataFrame, first: bool) -> DataFrame:
            kinds = ", ".join(f"{name} {kind}" for name, kind in rows.dtypes)
            parts = F.explode(F.sequence(F.lit(0), F.lit(self.parts - 1)))
            left = store(rows.mapInPandas(route(first), f"{kinds}, box array<int>").withColumn("box", F.explode("box"))
                         .withColumn("part", parts), "routed")
            visits = left.select(F.col("box").alias("to"), F.col("block").alias("by")).distinct()
            right = self.rows.join(visits, F.col("box") == F.col("to")).select(*self.rows.columns, F.col("by").alias("block"))
            keys = ["box", "part", "block"]
            search = _search(k, same_label, LEAF_ROWS, FAN_OUT)
            return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(search, FOUND)

        start = store(asked.withColumn("floors", F.transform("lows", lambda x: F.lit(-math.inf))), "asked")
        near = store(visit(start, True), "near-scores")
        kth = Window.partitionBy("ask", "wish").orderBy(F.desc("score"), "vec_id")
        ranked = near.withColumn("rank", F.row_number().over(kth)).filter(F.col("rank") == k)
        floors = ranked.groupBy("ask").agg(F.map_from_entries(F.collect_list(F.struct("wish", F.col("score").cast("double")))).alias("kth"))
        known = F.transform("lows", lambda x, i: F.coalesce(F.col("kth")[i], F.lit(-math.inf)))
        again = start.join(floors, "ask", "left").withColumn("floors", known).drop("kth")
        found = near.unionAll(visit(store(again, "asked-again"), False)) if len(boxes) > 1 else near
        return found.withColumn("rank", F.row_number().over(kth)).filter(F.col("rank") <= k)


def mine_hard_negatives(vectors: DataFrame, anchors: DataFrame, n_positives: int = 5, k: int = 10,
                        least_percent: int = 30, most_percent: int = 90) -> DataFrame:
    """Vectors of other labels that score nearly as high as an anchor's positives.

    Both tables have ``vec_id``, ``label`` and ``vector`` (whole numbers; shorter
    vectors are padded with zeros).  Scores are inner products with the anchor;
    ties go to the smaller id.  The positives of an anchor are the ``n_positives``
    highest-scoring vectors of its label.  For each, the result holds the first
    ``k`` vectors of other labels whose score is ``least_percent`` to
    ``most_percent`` percent of the positive's: anchor_id, positive_id, rank
    (from 1), negative_id, positive_score and negative_score.

    Vectors with the anchor's own id never count.  Rows with a null id, label,
    vector or component are left out.  Repeated rows are separate vectors, and a
    repeated anchor gives its result repeatedly.  An empty table gives no rows.
    """
    def whole(df: DataFrame) -> DataFrame:
        rows = df.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("vector").cast("array<long>"))
        return rows.dropna().filter("not exists(vector, x -> x is null)")

    forest = VectorForest(store(whole(vectors), "vectors"))
    asked = store(whole(anchors).select(F.monotonically_increasing_id().alias("ask"), F.col("vec_id").alias("anchor_id"), "label", "vector"),
                  "anchors")
    anywhere = asked.withColumns({"lows": F.array(F.lit(-math.inf)), "highs": F.array(F.lit(math.inf))})
    positives = store(forest.best(anywhere, n_positives, True), "positives")
    # Whole-number limits: least * p <= 100 * n <= most * p, which only p >= 0 can meet.
    low = F.ceil(F.col("score") * least_percent / 100).cast("double")
    high = F.floor(F.col("score") * most_percent / 100).cast("double")
    windows = (positives.filter("score >= 0").groupBy("ask")
               .agg(F.array_sort(F.collect_list(F.struct("rank", low.alias("low"), high.alias("high"), "vec_id", "score"))).alias("w"))
               .select("ask", F.col("w.low").alias("lows"), F.col("w.high").alias("highs"),
                       F.col("w.vec_id").alias("positive_ids"), F.col("w.score").alias("positive_scores")))
    windows = store(windows, "score-windows")
    negatives = forest.best(asked.join(windows.select("ask", "lows", "highs"), "ask"), k, False)
    return (negatives.join(windows, "ask").join(asked.select("ask", "anchor_id"), "ask")
            .select("anchor_id", F.col("positive_ids")[F.col("wish")].alias("positive_id"), "rank",
                    F.col("vec_id").alias("negative_id"), F.col("positive_scores")[F.col("wish")].alias("positive_score"),
                    F.col("score").alias("negative_score")))
