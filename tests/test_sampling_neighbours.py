"""Invariants of splitting, balancing and neighbour search."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from abunda.operators import neighbours as nb
from abunda.operators import sampling as sa
from abunda.operators.oversample import smote
from abunda.session import store


def _labelled(spark, n=200, positives=60):
    rows = [(f"id{i:04d}", 1 if i < positives else 0) for i in range(n)]
    return spark.createDataFrame(rows, "sample_id string, healthy int")


def test_split_counts_and_partition_independence(spark):
    df = _labelled(spark)
    a = {r.sample_id: r.split for r in sa.stratified_split(df).collect()}
    b = {r.sample_id: r.split for r in sa.stratified_split(df.repartition(7)).collect()}
    assert a == b
    test, val = sa.split_quotas({0: 140, 1: 60})
    counts = {}
    for r in sa.stratified_split(df).collect():
        counts[(r.split, r.healthy)] = counts.get((r.split, r.healthy), 0) + 1
    assert counts[("test", 0)] == test[0] and counts[("test", 1)] == test[1]
    assert counts[("val", 0)] == val[0] and counts[("val", 1)] == val[1]


def test_undersample_balances_train_only(spark):
    split = sa.stratified_split(_labelled(spark))
    out = sa.undersample(split)
    train = out.where(F.col("split") == "train").groupBy("healthy").count().collect()
    assert len({r["count"] for r in train}) == 1
    assert (out.where(F.col("split") != "train").count()
            == split.where(F.col("split") != "train").count())


def test_undersample_shuffles_no_vectors(spark):
    rows = store(sa.stratified_split(_labelled(spark)).withColumn("features", F.array(F.lit(1.0))), "split-rows")
    plan = sa.undersample(rows)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


def test_undersample_counts_rows_of_one_key_apart(spark):
    rows = [("same", 0, "train")] * 7 + [("a", 1, "train"), ("b", 1, "train"), ("c", 1, "train"), ("d", 0, "val")]
    out = sa.undersample(spark.createDataFrame(rows, "sample_id string, healthy int, split string"))
    counts = {(r.split, r.healthy): r["count"] for r in out.groupBy("split", "healthy").count().collect()}
    assert counts == {("train", 0): 3, ("train", 1): 3, ("val", 0): 1}


def test_folds_are_balanced(spark):
    df = _labelled(spark, 103, 31).withColumn("dataset", F.lit("d"))
    folds = sa.stratified_folds(df).toPandas()
    per = folds.groupby(["healthy", "fold"]).size().unstack()
    assert (per.max(axis=1) - per.min(axis=1)).max() <= 1
    total = folds.groupby("fold").size()
    assert total.max() - total.min() <= 1


def test_minority_class_tie_goes_to_zero(spark):
    df = spark.createDataFrame([("d", "a", 0), ("d", "b", 1)],
                               "dataset string, sample_id string, healthy int")
    r = sa.minority_class(df).first()
    assert r.minority_label == 0 and r.minority_rows == 1 and r.majority_rows == 1


def _vectors(spark, n=120, d=4, seed=3, dup=True):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, d)).round(1)
    if dup:
        x[5] = x[6]  # a duplicate vector
    rows = [("d", "train", f"s{i:03d}", 1, [float(v) for v in x[i]]) for i in range(n)]
    return spark.createDataFrame(
        rows, "dataset string, split string, sample_id string, healthy int, "
              "features array<double>"), x


def _brute(x, k, exclude_self=True):
    out = {}
    ids = [f"s{i:03d}" for i in range(len(x))]
    for i in range(len(x)):
        d = np.sqrt(((x - x[i]) ** 2).sum(axis=1))
        order = sorted((round(d[j], 9), ids[j]) for j in range(len(x)) if not (exclude_self and j == i))
        out[ids[i]] = [c for _, c in order[:k]]
    return out


def test_blocked_search_equals_brute_force(spark):
    df, x = _vectors(spark)
    got = nb.nearest_neighbours(df, df, 5, exclude_self=True, block_rows=16).toPandas()
    lists = got.sort_values(["qid", "rank"]).groupby("qid")["cid"].apply(list).to_dict()
    assert lists == _brute(x, 5)


def test_approximate_search_recall(spark):
    df, x = _vectors(spark, n=300, d=3)
    exact = _brute(x, 5)
    got = nb.approx_neighbours(df, df, 5, exclude_self=True, cluster_rows=40,
                               probes=4).toPandas()
    pairs = set(zip(got.qid, got.cid))
    hits = sum((q, c) in pairs for q, cs in exact.items() for c in cs)
    assert hits / (5 * len(exact)) >= 0.9
    d = {(f"s{i:03d}", f"s{j:03d}"): float(np.sqrt(((x[i] - x[j]) ** 2).sum()))
         for i in range(len(x)) for j in range(len(x))}
    assert all(abs(dist - d[(q, c)]) < 1e-9 for q, c, dist in zip(got.qid, got.cid, got.distance))


def test_smote_rows_lie_between_parents(spark):
    df, x = _vectors(spark, n=40, d=3, dup=False)
    df = df.withColumn("healthy", F.when(F.col("sample_id") < "s010", 1).otherwise(0))
    out = smote(df).toPandas()
    synth = out[out.synthetic]
    assert len(synth) == 30 - 10
    assert set(synth.healthy) == {1}
    assert synth.sample_id.is_unique
    minority = np.stack(out[(~out.synthetic) & (out.healthy == 1)].features.to_numpy())
    lo, hi = minority.min(axis=0), minority.max(axis=0)
    for v in synth.features:
        assert (np.asarray(v) >= lo - 1e-9).all() and (np.asarray(v) <= hi + 1e-9).all()


def test_smote_needs_enough_minority_rows(spark):
    df, _ = _vectors(spark, n=20, d=2, dup=False)
    df = df.withColumn("healthy", F.when(F.col("sample_id") < "s003", 1).otherwise(0))
    with pytest.raises(ValueError):
        smote(df)


@pytest.mark.parametrize("metric", ["euclidean", "manhattan"])
@pytest.mark.parametrize("width", [2, 1500])
def test_pruned_search_equals_all_distances(spark, metric, width):
    """Ties, a third of equal rows and groups of unlike size; wide rows take no more than short lists."""
    rng = np.random.default_rng(8)
    x = np.round(rng.normal(size=(400, width)), 1) + 50 * rng.integers(0, 6, 400)[:, None]
    x[::3] = x[0]
    group = np.where(np.arange(400) < 330, "big", "small")
    rows = [(str(group[i]), f"s{i:03}", x[i].tolist(), i) for i in range(400)]
    df = spark.createDataFrame(rows, "dataset string, sample_id string, features array<double>, tag int")
    found = nb.nearest_neighbours(df, df, 4, metric=metric, exclude_self=True, carry=["tag"], block_rows=32, cluster_rows=40).collect()
    got = {(r.qid, r.rank): (r.cid, r.tag) for r in found}
    power = 1 if metric == "manhattan" else 2
    want = {}
    for i in range(400):
        d = np.round((np.abs(x - x[i]) ** power).sum(axis=1) ** (1 / power), 9)
        order = [j for j in np.lexsort((np.arange(400), d)) if group[j] == group[i] and j != i][:4]
        want |= {(f"s{i:03}", rank): (f"s{j:03}", j) for rank, j in enumerate(order, 1)}
    assert got == want


def test_far_clusters_are_ruled_out():
    rng = np.random.default_rng(9)
    centres = 100.0 * np.arange(5)[:, None] * np.ones(3)
    rows = np.concatenate([c + rng.normal(size=(50, 3)) for c in centres])
    away = np.linalg.norm(rows[:, None] - centres, axis=2)
    radii = np.array([away[i * 50:(i + 1) * 50, i].max() for i in range(5)])
    visited = nb.in_reach(away, radii, np.full(250, 2.0))
    assert visited.sum() == 250 and nb.in_reach(away, radii, np.full(250, np.inf)).all()


def test_rows_are_copied_to_few_cells(spark, monkeypatch):
    """However small the blocks asked for, a row meets only a few blocks of the other side."""
    df, x = _vectors(spark, n=400, d=3)
    copies, cells = [], nb._topk_cells

    def count_copies(queries, candidates, *rest):
        copies.extend([queries.count(), candidates.count()])
        return cells(queries, candidates, *rest)

    monkeypatch.setattr(nb, "_topk_cells", count_copies)
    got = nb.nearest_neighbours(df, df, 5, exclude_self=True, block_rows=16).toPandas()
    assert max(copies) <= 8 * len(x)
    lists = got.sort_values(["qid", "rank"]).groupby("qid")["cid"].apply(list).to_dict()
    assert lists == _brute(x, 5)
