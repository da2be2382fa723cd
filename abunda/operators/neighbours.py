"""Nearest-neighbour search over feature arrays, exact and approximate.

Exact search (``nearest_neighbours``) deals queries and candidates into blocks
and lets every pair of blocks meet in a cell.  Blocks are as large as a task can
hold, so a row is copied to few cells however many rows there are, and only its
entries other than zero travel.  Inside a cell, candidates are grouped around
sampled centres.  By the triangle inequality a group whose centre lies farther
away than a query's k-th distance so far plus the group's radius holds no
neighbour, and is skipped.  Only k rows per query leave a cell.  A final window
per query merges the cells: ordered by (distance to 9 decimals, candidate id),
so ties resolve the same way in every run.

The approximate search (``approx_neighbours``) clusters the candidates with
MLlib k-means and only compares a query with the members of its nearest
clusters (an inverted-file search), still in bounded blocks.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from abunda.session import store

_SEP = "\u001f"
#: At most so many numbers are held at once when distances are taken.
CELL_NUMBERS = 8_000_000
#: A block has at most so many rows, and so many entries other than zero.
BLOCK_ROWS, BLOCK_NUMBERS = 131_072, 6_000_000
#: Up to so many blocks a side are made to keep all cores busy.
SPREAD = 8
MOST_CENTRES = 256
CENTRE_ROWS = 1024
# Distances equal to this many decimals are ties, resolved by candidate id,
# so that rounding noise of the float arithmetic cannot reorder true ties.
TIE_DIGITS = 9


def _group_key(by):
    return F.concat_ws(_SEP, *[F.col(c).cast("string") for c in by]) if by else F.lit("")


def _packed(df: DataFrame) -> DataFrame:
    """``features`` as two binary columns, the places (``at``) and values (``v``) of the entries other than zero."""
    kept = [c for c in df.columns if c != "features"]
    kinds = "".join(f"`{c}` {t}, " for c, t in df.dtypes if c != "features")

    def pack(batches):
        for batch in batches:
            entries = [(np.flatnonzero(x), x) for x in map(np.asarray, batch["features"])]
            yield batch[kept].assign(at=[at.astype(np.int32).tobytes() for at, _ in entries],
                                     v=[x[at].astype(float).tobytes() for at, x in entries])
    return df.mapInPandas(pack, f"{kinds}at binary, v binary")


def _spans(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its count, one span after the other."""
    return np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


class PackedVectors:
    """Packed rows of a block; any of them can be had as a matrix."""

    def __init__(self, rows: pd.DataFrame):
        self.at = np.frombuffer(b"".join(rows["at"]), np.int32)
        self.v = np.frombuffer(b"".join(rows["v"]), float)
        self.counts = np.array([len(x) // 4 for x in rows["at"]], int)
        self.starts = np.cumsum(self.counts) - self.counts
        self.width = int(self.at.max(initial=0)) + 1

    def __len__(self) -> int:
        return len(self.counts)

    def take(self, rows: np.ndarray, width: int) -> np.ndarray:
        out, counts = np.zeros((len(rows), width)), self.counts[rows]
        entries = _spans(self.starts[rows], counts)
        out[np.repeat(np.arange(len(rows)), counts), self.at[entries]] = self.v[entries]
        return out


def _exact_distances(q: np.ndarray, c: np.ndarray, metric: str) -> np.ndarray:
    """Distances between the rows of q and c at the same places, by differences."""
    diff = q - c
    return np.abs(diff).sum(axis=1) if metric == "manhattan" else np.sqrt(np.einsum("ij,ij->i", diff, diff))


def _bounds(q: np.ndarray, c: np.ndarray, metric: str) -> tuple[np.ndarray, np.ndarray]:
    """Lower bounds of all distances between rows of q and c, and each row's part in
    what upper bounds add to them: upper = lower + part of q + part of c.

    Euclidean distances are squared and come from one matrix product in single
    precision, whose rounding errors the bounds allow for; others are exact.
    """
    if metric == "manhattan":
        step = max(1, CELL_NUMBERS // max(1, c.size))
        return (np.concatenate([np.abs(q[i:i + step, None, :] - c[None, :, :]).sum(axis=2) for i in range(0, len(q), step)]),
                (np.zeros(len(q)), np.zeros(len(c))))
    error = (q.shape[1] + 16) * 2.0 ** -23
    lengths = [(x * x).sum(axis=1) for x in (q, c)]
    lower = (-2 * q).astype(np.float32) @ c.astype(np.float32).T
    lower += ((1 - error) * lengths[0]).astype(np.float32)[:, None]
    lower += ((1 - error) * lengths[1]).astype(np.float32)
    return lower, tuple(2 * error * x for x in lengths)


def _first_k(at: np.ndarray, k: int) -> np.ndarray:
    """Which entries of the sorted ``at`` are among the first k of their value."""
    return np.arange(len(at)) - np.searchsorted(at, at) < k


class _Groups:
    """The candidates of a cell, grouped around centres sampled from them."""

    def __init__(self, rows: PackedVectors, width: int, metric: str, cluster_rows: int):
        self.rows, self.width, self.metric = rows, width, metric
        n = max(1, min(MOST_CENTRES, len(rows) // cluster_rows))
        self.centres = rows.take(np.linspace(0, len(rows) - 1, n).astype(int), width)
        self.step = max(1, min(4096, CELL_NUMBERS // width))
        home, away = np.empty(len(rows), int), np.empty(len(rows))
        for i in range(0, len(rows), self.step):
            x = rows.take(np.arange(i, min(i + self.step, len(rows))), width)
            home[i:i + self.step] = self.away(x).argmin(axis=1)
            away[i:i + self.step] = _exact_distances(x, self.centres[home[i:i + self.step]], metric)
        order = np.argsort(home, kind="stable")
        self.members = np.split(order, np.searchsorted(home[order], np.arange(1, n)))
        self.radii = np.array([away[m].max(initial=0) for m in self.members])

    def away(self, x: np.ndarray) -> np.ndarray:
        """Distances of the centres, or slightly less."""
        middle = self.centres.mean(axis=0)
        lower = np.maximum(_bounds(x - middle, self.centres - middle, self.metric)[0], 0)
        return lower if self.metric == "manhattan" else np.sqrt(lower)

    def nearest(self, x: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The k nearest candidates of each row of x: (row, candidate, distance) in order."""
        power = 1 if self.metric == "manhattan" else 2
        away, reach = self.away(x), np.full(len(x), np.inf)
        found = np.empty(0, int), np.empty(0, int), np.empty(0)
        for g in away.sum(axis=0).argsort():
            who = np.flatnonzero(in_reach(away[:, [g]], self.radii[[g]], reach)[:, 0])
            for i in range(0, len(self.members[g]) if len(who) else 0, self.step):
                members = self.members[g][i:i + self.step]
                # seen from the centre, near rows are small, and so are the rounding errors
                lower, (part, parts) = _bounds(x[who] - self.centres[g], self.rows.take(members, self.width) - self.centres[g], self.metric)
                limit = reach[who] ** power
                if np.isinf(limit).any() and len(members) > k:
                    best = np.argpartition(lower, k - 1, axis=1)[:, :k]
                    limit = np.minimum(limit, (np.take_along_axis(lower, best, 1) + parts[best]).max(axis=1) + part)
                at, near = np.nonzero(lower <= (limit + 1e-6 * np.abs(limit) + 10.0 ** -TIE_DIGITS)[:, None])
                if not len(at):
                    continue
                at, near = who[at], members[near]
                some = max(1, CELL_NUMBERS // self.width)
                distance = np.concatenate([_exact_distances(x[at[j:j + some]], self.rows.take(near[j:j + some], self.width), self.metric)
                                           for j in range(0, len(at), some)])
                at, near, distance = (np.concatenate(both) for both in zip(found, (at, near, distance)))
                order = np.lexsort((near, np.round(distance, TIE_DIGITS), at))
                order = order[_first_k(at[order], k)]
                found = at[order], near[order], distance[order]
                full = np.flatnonzero(np.bincount(found[0], minlength=len(x)) == k)
                reach[full] = found[2][np.searchsorted(found[0], full, "right") - 1] + 2 * 10.0 ** -TIE_DIGITS
        return found


def _local_topk(k: int, metric: str, exclude_self: bool, carry: list[str], cluster_rows: int = CENTRE_ROWS):
    def run(key, qs: pd.DataFrame, cs: pd.DataFrame) -> pd.DataFrame:
        """The k nearest of a cell.  Equal queries are searched once; of equal
        candidates only those with the smallest ids can be among the nearest."""
        if len(qs) == 0 or len(cs) == 0:
            return pd.DataFrame({c: [] for c in ("_g", "qid", "cid", "distance", *carry)})
        vector = ["at", "v"]
        cs = cs.sort_values("cid", kind="stable")
        most = k + (int(cs["cid"].value_counts().iloc[0]) if exclude_self else 0)
        cs = cs[cs.groupby(vector, sort=False).cumcount() < most]
        same = qs.groupby(vector, sort=False).ngroup().to_numpy()
        queries, candidates = PackedVectors(qs[~qs.duplicated(vector)]), PackedVectors(cs)
        width = max(queries.width, candidates.width)
        groups = _Groups(candidates, width, metric, cluster_rows)
        home = np.concatenate([groups.away(queries.take(np.arange(i, min(i + groups.step, len(queries))), width)).argmin(axis=1)
                               for i in range(0, len(queries), groups.step)])
        order, parts = np.argsort(home, kind="stable"), []
        for i in range(0, len(order), groups.step):
            rows = order[i:i + groups.step]
            at, near, distance = groups.nearest(queries.take(rows, width), most)
            parts.append((rows[at], near, distance))
        at, near, distance = (np.concatenate(x) for x in zip(*parts))
        order = np.argsort(at, kind="stable")
        starts, ends = (np.searchsorted(at[order], same, side) for side in ("left", "right"))
        at, of = np.repeat(np.arange(len(qs)), ends - starts), order[_spans(starts, ends - starts)]
        qid, cid = qs["qid"].to_numpy()[at], cs["cid"].to_numpy()[near[of]]
        if exclude_self:
            others = qid != cid
            at, of, qid, cid = at[others], of[others], qid[others], cid[others]
        first = _first_k(at, k)
        return pd.DataFrame({"_g": key[0], "qid": qid[first], "cid": cid[first], "distance": distance[of][first],
                             **{name: cs[name].to_numpy()[near[of][first]] for name in carry}})
    return run


def in_reach(away: np.ndarray, radii: np.ndarray, reach: np.ndarray) -> np.ndarray:
    """Which clusters may hold a row within ``reach`` of each query, given the
    distances ``away`` of their centres."""
    return away - radii <= reach[:, None] + 1e-8 * (1 + np.abs(away))


def _topk_cells(queries: DataFrame, candidates: DataFrame, k: int, metric: str,
                exclude_self: bool, carry: list[str], carry_types: dict[str, str],
                cluster_rows: int = CENTRE_ROWS) -> DataFrame:
    """Cogroup keyed query and candidate rows on (_g, _cell); local top k."""
    schema = "_g string, qid string, cid string, distance double" + "".join(
        f", {c} {carry_types[c]}" for c in carry)
    fn = _local_topk(k, metric, exclude_self, carry, cluster_rows)
    return (queries.groupBy("_g", "_cell")
            .cogroup(candidates.groupBy("_g", "_cell"))
            .applyInPandas(lambda key, a, b: fn((key[0],), a, b), schema))


def _best_k(cells: DataFrame, k: int) -> DataFrame:
    w = Window.partitionBy("_g", "qid").orderBy(F.round("distance", TIE_DIGITS), "cid")
    return (cells.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k))


def _blocks(rows: DataFrame, block_rows: int) -> dict[str, int]:
    """Into how many blocks the rows of each group are dealt."""
    sizes = rows.groupBy("_g").agg(F.count("*").alias("n"), (F.sum(F.length("v")) / 8).alias("numbers")).collect()
    return {r["_g"]: max(min(SPREAD, math.ceil(r["n"] / block_rows)), math.ceil(r["n"] / BLOCK_ROWS),
                         math.ceil(r["numbers"] / BLOCK_NUMBERS)) for r in sizes}


def nearest_neighbours(queries: DataFrame, candidates: DataFrame, k: int,
                       by=("dataset",), query_id: str = "sample_id",
                       candidate_id: str = "sample_id", features: str = "features",
                       metric: str = "euclidean", exclude_self: bool = False,
                       carry=(), block_rows: int = 1024, cluster_rows: int = CENTRE_ROWS) -> DataFrame:
    """The k nearest candidates of every query row within its group, exactly.

    Returns (by..., qid, cid, rank 1..k, distance, carry...) where ``carry``
    are candidate columns passed along (such as the label).  Ties in
    distance go to the smaller candidate id.  ``exclude_self`` skips the
    candidate with the query's own id.  Groups of up to ``block_rows`` rows are
    one block; larger ones are dealt into a few blocks, see ``_blocks``.  Inside a
    cell there is a centre for every ``cluster_rows`` candidates.
    """
    by, carry = list(by), list(carry)
    carry_types = dict(candidates.dtypes)
    q = store(_packed(queries.select(*by, _group_key(by).alias("_g"), F.col(query_id).cast("string").alias("qid"),
                                     F.col(features).alias("features"))), "queries")
    c = store(_packed(candidates.select(_group_key(by).alias("_g"), F.col(candidate_id).cast("string").alias("cid"),
                                        F.col(features).alias("features"), *carry)), "candidates")
    own, other = _blocks(q, block_rows), _blocks(c, block_rows)
    counts = queries.sparkSession.createDataFrame(
        [(g, own[g], other[g]) for g in own if g in other], "_g string, _qn int, _cn int")

    def dealt(rows: DataFrame, key: str, n: str, copies: str) -> DataFrame:
        """Each row once for every block of the other side."""
        return (rows.join(F.broadcast(counts), "_g").withColumn(f"{n}b", F.pmod(F.xxhash64(key), F.col(n)))
                .withColumn(f"{copies}b", F.explode(F.sequence(F.lit(0), F.col(copies) - 1)))
                .withColumn("_cell", F.concat_ws(":", "_qnb", "_cnb")))

    found = _topk_cells(dealt(q, "qid", "_qn", "_cn").select("_g", "_cell", "qid", "at", "v"),
                        dealt(c, "cid", "_cn", "_qn").select("_g", "_cell", "cid", "at", "v", *carry),
                        k, metric, exclude_self, carry, carry_types, cluster_rows)
    keys = q.select("_g", *by).distinct()
    return (_best_k(found, k).join(keys, "_g")
            .select(*by, "qid", "cid", F.col("rank").cast("int"), "distance", *carry))


def minority_rows(df: DataFrame, label: str = "healthy", by=("dataset",),
                  split_col: str = "split") -> DataFrame:
    """Train rows of each group's minority label (0 on a tie)."""
    by = list(by)
    train = df.where(F.col(split_col) == "train")
    counts = train.groupBy(*by, label).agg(F.count(F.lit(1)).alias("_n"))
    pick = counts.groupBy(*by).agg(F.min(F.struct("_n", label)).alias("_m"))
    mins = pick.select(*by, F.col(f"_m.{label}").alias(label))
    return train.join(mins, by + [label], "left_semi")


def minority_neighbours(df: DataFrame, k: int = 5, label: str = "healthy",
                        by=("dataset",), block_rows: int = 1024) -> DataFrame:
    """Each minority train row's k nearest other minority rows, exactly."""
    rows = minority_rows(df, label, by)
    nn = nearest_neighbours(rows, rows, k, by=by, exclude_self=True, block_rows=block_rows)
    return nn.select(*by, F.col("qid").alias("sample_id"), "rank",
                     F.col("cid").alias("neighbour_id"), "distance")


def approx_neighbours(queries: DataFrame, candidates: DataFrame, k: int, by=("dataset",),
                      query_id: str = "sample_id", candidate_id: str = "sample_id",
                      features: str = "features", exclude_self: bool = False,
                      probes: int = 4, cluster_rows: int = 256, block_rows: int = 1024,
                      seed: int = 42) -> DataFrame:
    """Approximate k nearest neighbours by an inverted-file search.

    Candidates are clustered by MLlib k-means, fitted per group, with about
    ``cluster_rows`` rows a cluster but never more than 1,024 clusters, so that
    the centres stay small; a query is compared with the members of its
    ``probes`` nearest centres only.  Listed distances are exact; recall
    grows with ``probes``.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    by = list(by)
    q = queries.select(*by, _group_key(by).alias("_g"),
                       F.col(query_id).cast("string").alias("qid"),
                       F.col(features).alias("features"))
    c = candidates.select(*by, _group_key(by).alias("_g"),
                          F.col(candidate_id).cast("string").alias("cid"),
                          F.col(features).alias("features"))
    groups = [r._g for r in c.select("_g").distinct().collect()]
    q_parts, c_parts = [], []
    for g in groups:
        cg = c.where(F.col("_g") == g)
        n = cg.count()
        n_clusters = max(2, min(n, MOST_CENTRES * 4, math.ceil(n / cluster_rows)))
        km = KMeans(k=n_clusters, seed=seed, featuresCol="_v", predictionCol="_cl",
                    maxIter=20).fit(cg.withColumn("_v", array_to_vector("features")))
        centres = np.array([np.asarray(v) for v in km.clusterCenters()])
        near = _nearest_centres(queries.sparkSession, centres, min(probes, len(centres)))
        c_parts.append(cg.withColumn("_cl", near(F.col("features"))[0]))
        q_parts.append(q.where(F.col("_g") == g)
                       .withColumn("_cl", F.explode(near(F.col("features")))))
    cq = c_parts[0]
    qq = q_parts[0]
    for a, b in zip(c_parts[1:], q_parts[1:]):
        cq, qq = cq.unionByName(a), qq.unionByName(b)
    # split big clusters into blocks, as in the exact search
    sizes = (cq.groupBy("_g", "_cl").agg(F.count(F.lit(1)).alias("_n"))
             .select("_g", "_cl", F.greatest(F.lit(1), F.ceil(F.col("_n") / F.lit(block_rows)))
                     .cast("int").alias("_cn")))
    c_rep = (cq.join(sizes, ["_g", "_cl"])
             .withColumn("_cell", F.concat_ws(":", "_cl", F.pmod(F.xxhash64("cid"), F.col("_cn"))))
             .select("_g", "_cell", "cid", "features"))
    q_rep = (qq.join(sizes, ["_g", "_cl"])
             .withColumn("_b", F.explode(F.sequence(F.lit(0), F.col("_cn") - 1)))
             .withColumn("_cell", F.concat_ws(":", "_cl", "_b"))
             .select("_g", "_cell", "qid", "features"))
    cells = _topk_cells(_packed(q_rep), _packed(c_rep), k, "euclidean", exclude_self, [], {})
    keys = q.select("_g", *by).distinct()
    return (_best_k(cells, k).join(keys, "_g")
            .select(*by, "qid", "cid", F.col("rank").cast("int"), "distance"))


def _nearest_centres(spark, centres: np.ndarray, probes: int):
    """Column function: indices of the ``probes`` centres nearest to a vector.

    The centres (clusters x dimensions, the fitted state of k-means) are
    broadcast once; each Arrow batch is one NumPy distance matrix.
    """
    shared = spark.sparkContext.broadcast(centres)

    @pandas_udf("array<int>")
    def near(vectors: pd.Series) -> pd.Series:
        if len(vectors) == 0:
            return pd.Series([], dtype=object)
        x = np.stack(vectors.to_numpy()).astype(float)
        c = shared.value
        d = (x * x).sum(axis=1)[:, None] - 2 * x @ c.T + (c * c).sum(axis=1)[None, :]
        order = np.argsort(d, axis=1, kind="stable")[:, :probes]
        return pd.Series([row.astype(int).tolist() for row in order])

    return near
