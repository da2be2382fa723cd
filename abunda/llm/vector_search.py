"""Exact nearest vectors by inner product, with vectors bucketed by length."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from abunda.session import store

BUCKET_ROWS = 8192
LENGTH_GROUPS = 256
QUERY_ROWS = 1024
FOCUS = 4


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Rows of ``vectors``, padded with zeros to ``width``."""
    rows = np.zeros((len(vectors), width))
    for i, v in enumerate(vectors):
        rows[i, :len(v)] = v
    return rows


def _products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact integer inner products: in floating point where no sum can lose a bit."""
    bound = np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * queries.shape[1]
    if bound < 2 ** 53:
        return (queries @ vectors.T).astype(np.int64)
    return queries.astype(np.int64) @ vectors.astype(np.int64).T


def _feasible(query: np.ndarray, units: np.ndarray, cosine: float) -> np.ndarray:
    """Places of unit vectors that may reach ``cosine`` with the unit vector ``query``.

    At a coordinate q of the query, a vector within that angle has a value
    within q * cosine +- sqrt((1 - q^2)(1 - cosine^2)).  If the angle takes in
    the axis itself, values reach up to 1, or down to -1.
    """
    places = np.arange(len(units))
    for f in np.argsort(-np.abs(query))[:FOCUS]:
        reach = math.sqrt(max(0.0, (1 - query[f] ** 2) * (1 - cosine ** 2))) + 1e-9
        low = query[f] * cosine - reach if query[f] > -cosine else -math.inf
        high = query[f] * cosine + reach if query[f] < cosine else math.inf
        places = places[(units[places, f] >= low) & (units[places, f] <= high)]
    return places


def _best(k: int):
    """Search one length bucket for a block of queries."""
    def search(queries: pd.DataFrame, bucket: pd.DataFrame) -> pd.DataFrame:
        empty = pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        if not len(queries) or not len(bucket):
            return empty
        bucket = bucket.sort_values(["norm", "vec_id"], ascending=[False, True])
        width = max(queries["vector"].map(len).max(), bucket["vector"].map(len).max(), 1)
        left, right = _matrix(queries["vector"], width), _matrix(bucket["vector"], width)
        q_ids, v_ids, norms = queries["vec_id"].to_numpy(), bucket["vec_id"].to_numpy(), bucket["norm"].to_numpy()
        q_norms, floors = queries["norm"].to_numpy(), queries["floor"].to_numpy()
        longest = norms[0]
        with np.errstate(divide="ignore", invalid="ignore"):
            cosines = np.where(q_norms * longest > 0, floors / (q_norms * longest), -1.0)
            units = right / np.where(norms > 0, norms, 1)[:, None]
        rows = []
        by_length = np.flatnonzero(cosines < 0.7)
        for start in range(0, len(by_length), 128):
            some = by_length[start:start + 128]
            with np.errstate(divide="ignore", invalid="ignore"):
                least = np.where((q_norms[some] > 0) & (floors[some] > 0), floors[some] / q_norms[some], 0).min()
            reach = int(np.searchsorted(-norms, -least + 1e-9 * (1 + least), side="right"))
            if reach:
                rows.extend(zip(some, [np.arange(reach)] * len(some), _products(left[some], right[:reach])))
            rows = _keep(rows, q_ids, v_ids, k)
        for i in np.flatnonzero((cosines >= 0.7) & (cosines <= 1 + 1e-9)):
            places = _feasible(left[i] / q_norms[i], units, min(1.0, cosines[i]))
            rows.append((i, places, _products(left[i:i + 1], right[places])[0]))
        rows = _keep(rows, q_ids, v_ids, k)
        return pd.DataFrame(np.concatenate([np.c_[np.full(len(p), q_ids[i]), v_ids[p], s] for i, p, s in rows]),
                            columns=["query_id", "vec_id", "score"]) if rows else empty
    return search


def _keep(rows: list[tuple], q_ids: np.ndarray, v_ids: np.ndarray, k: int) -> list[tuple]:
    """The ``k`` best of each query's products, ties to the smaller id, without itself."""
    kept = []
    for i, places, scores in rows:
        other = v_ids[places] != q_ids[i]
        places, scores = places[other], scores[other]
        if len(scores) > k:
            high = scores >= np.partition(scores, len(scores) - k)[len(scores) - k]
            places, scores = places[high], scores[high]
        order = np.lexsort((v_ids[places], -scores))[:k]
        kept.append((i, places[order], scores[order]))
    return kept


def nearest_by_product(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` vectors of largest inner product with each query, exactly.

    Both tables have ``vec_id`` and ``vector`` (whole numbers; a shorter vector
    is padded with zeros).  A query is not compared with the vector of its own
    id.  The result has ``query_id``, ``rank`` (from 1), ``vec_id`` and
    ``score``; ties go to the smaller id.

    Vectors are grouped by length into buckets of bounded size, and queries
    into blocks.  Each block first meets the bucket of the longest vectors,
    which gives every query a score that its result must reach.  In each other
    bucket that score becomes a cosine threshold: if high, vectors are
    pruned by their coordinates, if low, by their length; the rest are verified
    by their products.  Rows that are null or hold null are left out; repeated
    ids are separate vectors.
    """
    def measured(df: DataFrame) -> DataFrame:
        square = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
        return (df.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>"))
                .filter("vec_id is not null and vector is not null and not exists(vector, x -> x is null)")
                .withColumn("norm", F.sqrt(square)))

    vectors, queries = store(measured(vectors), "vectors"), measured(queries)
    n_groups = min(LENGTH_GROUPS, math.ceil(vectors.count() / BUCKET_ROWS))
    cuts = vectors.approxQuantile("norm", [i / n_groups for i in range(1, n_groups)], 0.1 / n_groups) if n_groups > 1 else []
    cuts = sorted(set(cuts), reverse=True)
    by_length = F.size(F.filter(F.array(*map(F.lit, cuts)), lambda c: c > F.col("norm"))) if cuts else F.lit(0)
    grouped = vectors.withColumn("length_group", by_length)
    first_bucket, parts, n_buckets = {}, {}, 0
    for group, rows in sorted(grouped.groupBy("length_group").count().collect()):
        first_bucket[group], parts[group] = n_buckets, math.ceil(rows / BUCKET_ROWS)
        n_buckets += parts[group]
    if not n_buckets:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")

    def of_group(values: dict[int, int]) -> Column:
        return F.create_map(*[F.lit(x) for item in values.items() for x in item])[F.col("length_group")]

    part = F.pmod(F.xxhash64("vec_id"), of_group(parts))
    bucketed = grouped.select("vec_id", "vector", "norm", (of_group(first_bucket) + part).cast("int").alias("bucket"))
    n_blocks = max(1, math.ceil(queries.count() / QUERY_ROWS))
    blocked = queries.withColumn("block", F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(n_blocks)).cast("int"))

    def search(asked: DataFrame, low: int, high: int) -> DataFrame:
        """Best products of ``asked`` in the buckets from ``low`` to ``high``."""
        left = asked.withColumn("bucket", F.explode(F.sequence(F.lit(low), F.lit(high))))
        right = (bucketed.filter(F.col("bucket").between(low, high))
                 .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))))
        return (left.groupBy("block", "bucket").cogroup(right.groupBy("block", "bucket"))
                .applyInPandas(_best(k), "query_id long, vec_id long, score long"))

    first = store(search(blocked.withColumn("floor", F.lit(-math.inf)), 0, 0), "first-products")
    floors = (first.groupBy(F.col("query_id").alias("vec_id"))
              .agg(F.when(F.count("*") >= k, F.min("score").cast("double")).otherwise(-math.inf).alias("floor")))
    found = first
    if n_buckets > 1:
        asked = blocked.join(floors, "vec_id", "left").fillna(-math.inf, "floor")
        found = first.unionAll(search(asked, 1, n_buckets - 1))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
