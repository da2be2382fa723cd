"""Comparisons of samples, studies and models: SQL statements, brute force and laws."""

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from abunda.operators import (
    differential, left_out, model_difference,
    svc_search, variation,
)
from abunda.plans import statistics
from abunda.session import scratch_path
from abunda.sources import summaries

from helpers import data_dir

MODEL = ["run_id", "dataset", "model"]


def _profiles(spark, rng, n, taxa):
    """Few distinct values, so that ties are common; taxon 0 is the same in all samples."""
    dense = rng.choice([0, 0, 1, 2, 3], (n, taxa)).astype(float)
    dense[:, 0] = 2
    dense[: n // 2, 1] += 4
    rows = [(f"s{i}", f"t{j:02}", float(dense[i, j])) for i in range(n) for j in range(taxa) if dense[i, j]]
    return dense, spark.createDataFrame(rows, "sample_id string, taxon string, rel_abundance double")


def test_differential_taxa_by_brute_force(spark):
    rng = np.random.default_rng(1)
    dense, rows = _profiles(spark, rng, 60, 25)
    healthy = np.arange(60) < 25
    cohort = spark.createDataFrame([(f"s{i}", int(h)) for i, h in enumerate(healthy)], "sample_id string, healthy int")
    found = {r.taxon: r for r in differential.differential_taxa(rows, cohort).collect()}
    p = {}
    for j in range(dense.shape[1]):
        a, b = dense[healthy, j], dense[~healthy, j]
        effect = np.mean([(x > y) + (x == y) / 2 for x in a for y in b])
        ties = sum(t ** 3 - t for t in np.unique(dense[:, j], return_counts=True)[1])
        s = math.sqrt(max(0, 25 * 35 / 12 * (61 - ties / (60 * 59))))
        z = (effect - 0.5) * 25 * 35 / s if s else 0
        r = found[f"t{j:02}"]
        assert (r.prevalence_1, r.prevalence_0, r.effect, r.z) == pytest.approx(((a > 0).mean(), (b > 0).mean(), effect, z))
        p[f"t{j:02}"] = math.erfc(abs(z) / math.sqrt(2))
    order = sorted(p.values())
    limit = max((v for i, v in enumerate(order, 1) if v <= 0.05 * i / len(order)), default=-1)
    assert {t for t, r in found.items() if r.significant} == {t for t, v in p.items() if v <= limit} and found["t01"].significant
    lone = differential.differential_taxa(rows, cohort.withColumn("healthy", F.lit(0))).first()
    assert (lone.prevalence_1, lone.effect, lone.z, lone.significant) == (None,) * 4 and lone.prevalence_0 > 0


def test_model_differences_by_all_pairs(spark):
    rng = np.random.default_rng(2)
    rows = [("r", "d", m, f"s{i}", int(i % 3 == 0), round(float(rng.random()), 1)) for m in "abc" for i in range(40) if m != "c" or i < 31]
    rows += [("r", "one", m, f"s{i}", int(i == 0), float(i * (m == "a"))) for m in "ab" for i in range(6)]
    rows += [("r", "none", m, f"s{i}", 0, 0.5) for m in "ab" for i in range(6)]
    table = spark.createDataFrame(rows, "run_id string, dataset string, model string, sample_id string, label int, score double")
    found = {(r.dataset, r.model_a, r.model_b): r for r in model_difference.model_differences(table.unionAll(table)).collect()}
    assert set(found) == {("d", *p) for p in itertools.combinations("abc", 2)} | {("one", "a", "b")}
    assert found["one", "a", "b"].std_error is None and found["one", "a", "b"].differ is None
    for a, b in itertools.combinations("abc", 2):
        scores = {m: {s: (lab, x) for _, d, mm, s, lab, x in rows if d == "d" and mm == m} for m in (a, b)}
        shared = sorted(set(scores[a]) & set(scores[b]))
        labels = np.array([scores[a][s][0] for s in shared])
        v = []
        for m in (a, b):
            x = np.array([scores[m][s][1] for s in shared])
            wins = (x[labels == 1][:, None] > x[labels == 0]) + (x[labels == 1][:, None] == x[labels == 0]) / 2
            v.append((wins.mean(1), wins.mean(0)))
        error = math.sqrt(sum(np.var(v[0][i] - v[1][i], ddof=1) / len(v[0][i]) for i in (0, 1)))
        r = found["d", a, b]
        assert (r.auc_a, r.auc_b, r.std_error) == pytest.approx((v[0][0].mean(), v[1][0].mean(), error))
        assert r.differ == (abs(r.auc_a - r.auc_b) > 1.96 * error)


def _studies(spark, flip=None):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(240, 4))
    y = (x[:, 0] + rng.normal(size=240) > 0.3).astype(int)
    rows = [(f"study{i % 5}", f"s{i}", int(y[i]) if f"study{i % 5}" != flip else 1 - int(y[i]), x[i].tolist()) for i in range(240)]
    return rows, spark.createDataFrame(rows, "study_name string, sample_id string, healthy int, features array<double>")


def test_every_left_out_fit_is_optimal(spark):
    rows, table = _studies(spark)
    numbered = table.withColumn("left_out", F.substring("study_name", 6, 1).cast("int"))
    weights = left_out.fit_left_out(numbered, 5, C=2.0)
    for k in range(5):
        x = np.array([[*r[3], 1] for r in rows if r[0] != f"study{k}"])
        y = np.array([r[2] for r in rows if r[0] != f"study{k}"])
        gradient = 2 * ((1 / (1 + np.exp(-x @ weights[k])) - y) @ x) + np.append(weights[k][:-1], 0)
        assert np.abs(gradient).max() < 1e-6


def test_own_labels_never_change_own_scores(spark):
    before, after = ({r.sample_id: r.score for r in left_out.cross_study_scores(_studies(spark, flip)[1]).collect()}
                     for flip in (None, "study2"))
    assert len(before) == 240
    for i in range(240):
        assert (before[f"s{i}"] == pytest.approx(after[f"s{i}"], abs=1e-9)) == (i % 5 == 2)


def test_studies_need_both_labels_outside(spark):
    _, table = _studies(spark)
    one_label = table.withColumn("healthy", F.when(F.col("study_name") == "study1", F.col("healthy")).otherwise(0))
    scored = left_out.cross_study_scores(one_label)
    assert {r.study_name for r in scored.select("study_name").distinct().collect()} == {"study0", "study2", "study3", "study4"}
    assert left_out.cross_study_scores(table.withColumn("healthy", F.lit(1))).count() == 0


def test_variation_without_divisors_is_null(spark):
    _, rows = _profiles(spark, np.random.default_rng(4), 6, 5)
    cohort = spark.createDataFrame([(f"s{i}", "all", f"own{i}", None if i else "x") for i in range(6)],
                                   "sample_id string, same string, own string, single string")
    found = {r.factor: r for r in variation.variation_by_factor(rows, cohort, ["same", "own", "single"]).collect()}
    assert (found["same"].r2, found["same"].pseudo_f) == (pytest.approx(0), None)
    assert (found["own"].r2, found["own"].pseudo_f) == (pytest.approx(1), None)
    assert (found["single"].samples, found["single"].r2, found["single"].pseudo_f) == (1, None, None)


def test_summary_cells_survive_csv(spark):
    """The texts are made up to be hard on CSV."""
    texts = [None, "", " ", "NA", "null", '"', '""', 'a"b,c', "\\", '\\"', "line\nbreak", "dos\r\nbreak", "\r", "\n", "\ttab ", "é\U0001F600",
             "#", ",", "0", "NaN", " 'x' "]
    schema = T.StructType([T.StructField("a", T.StringType()), T.StructField("n", T.LongType()), T.StructField('odd "name", b', T.StringType()),
                           T.StructField("x", T.DoubleType())])
    rows = [(t, None if i % 4 == 0 else i, texts[-i], None if i % 3 == 0 else i / 7) for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, schema)
    path = scratch_path(spark, "hostile-summary")
    summaries.write_summary(table, path, ["a"])
    back = summaries.read_summary(spark, path, schema)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)
    cells = summaries.summary_cells(back, "t", ["a"]).collect()
    assert len(cells) == 4 * len(texts) and {c.table_name for c in cells} == {"t"}
    assert [c.text for c in sorted(cells, key=lambda c: c.line) if c.column_name == "a"] == sorted(texts, key=lambda t: (t is not None, (t or "").encode()))


def test_summary_export_equals_the_tables(spark):
    root = data_dir("odd")
    cells = statistics.export_summary_tables(spark, root).toPandas()
    from abunda.plans import queries
    for name in ("condition_counts", "distinct_values", "study_age_summary", "study_bmi_summary"):
        table = getattr(queries, name)(spark, root)
        part = cells[cells.table_name == name]
        assert len(part) == table.count() * len(table.columns)
        for f in table.schema:
            column = part[part.column_name == f.name]
            want = [r[0] for r in table.select(f.name).collect()]
            got = column.text if isinstance(f.dataType, T.StringType) else column.number
            clean = lambda values: sorted(("" if v is None or v != v else str(v) if isinstance(v, str) else repr(float(v))) for v in values)
            assert clean(got) == clean(want)


def test_svc_search_reaches_every_optimum(spark):
    """Conditions of the optimum: the gradient balances the L2 penalty, and stays
    within the L1 penalty wherever a weight is 0."""
    rng = np.random.default_rng(6)
    x = rng.normal(size=(150, 6)) * [5, 1, 1, 0.2, 1, 1]
    y = (x[:, 0] / 5 + x[:, 1] + rng.normal(size=150) > 0.5).astype(int)
    rows = spark.createDataFrame([(x[i].tolist(), int(y[i]), i % 5) for i in range(150)], "features array<double>, healthy int, fold int")
    fits = [svc_search.Fit(p, c, f) for p in ("l1", "l2") for c in (0.001, 0.1, 10.0) for f in (-1, 2)]
    weights, objectives = svc_search.fit_all(rows, fits, tolerance=1e-12)
    for fit, w, objective in zip(fits, weights, objectives):
        seen = np.arange(150) % 5 != fit.left_out
        z, s = np.c_[x, np.ones(150)][seen], 2 * y[seen] - 1
        slack = np.maximum(0, 1 - s * (z @ w))
        gradient, scale = -2 * fit.c * (slack * s) @ z, 1e-4 * (1 + fit.c * 150)
        if fit.penalty == "l2":
            assert np.abs(gradient + w).max() < scale and objective == pytest.approx(fit.c * (slack ** 2).sum() + (w ** 2).sum() / 2)
        else:
            assert np.abs(gradient[w == 0]).max(initial=0) <= 1 + scale and np.abs(gradient + np.sign(w))[w != 0].max(initial=0) < scale
    table, best = svc_search.search_linear_svc(rows)
    found = table.orderBy("rank").collect()
    assert [r["rank"] for r in found] == list(range(1, 11)) and (best["penalty"], best["c"]) == (found[0].penalty, found[0].c)
    order = [(-round(r.mean_accuracy, 12), r.c, r.penalty) for r in found]
    assert order == sorted(order) and found[0].mean_accuracy > 0.7
    for penalty in ("l1", "l2"):
        minima = [r.objective for r in sorted(found, key=lambda r: r.c) if r.penalty == penalty]
        assert minima == sorted(minima)
