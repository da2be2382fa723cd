"""Known answers of the metric, split and transform operators on small inputs."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from abunda.operators import features as fe
from abunda.operators import metrics as me
from abunda.operators.sampling import split_quotas


def _preds(spark, labels, scores, preds=None):
    preds = preds or [int(s > 0.5) for s in scores]
    rows = [("r", "d", "m", "test", f"s{i}", y, p, float(s))
            for i, (y, s, p) in enumerate(zip(labels, scores, preds))]
    return spark.createDataFrame(
        rows, "run_id string, dataset string, model string, split string, sample_id string, "
              "label int, prediction int, score double")


def test_areas_of_a_small_example(spark):
    df = _preds(spark, [1, 1, 0, 1, 0, 0], [0.9, 0.7, 0.7, 0.4, 0.3, 0.1])
    assert me.roc_auc(df).first()["roc_auc"] == pytest.approx(0.833333, abs=1e-6)
    assert me.pr_auc(df).first()["pr_auc"] == pytest.approx(0.847222, abs=1e-6)


def test_areas_of_a_constant_score(spark):
    df = _preds(spark, [1, 1, 1, 0, 0, 0, 0, 0, 0, 0], [0.4] * 10)
    assert me.roc_auc(df).first()["roc_auc"] == pytest.approx(0.5)
    assert me.pr_auc(df).first()["pr_auc"] == pytest.approx(0.65)


def test_one_class_has_no_roc_auc(spark):
    df = _preds(spark, [1, 1, 1], [0.2, 0.5, 0.9])
    assert me.roc_auc(df).first()["roc_auc"] is None


def test_majority_report_of_the_study(spark):
    labels = [0] * 860 + [1] * 374
    df = _preds(spark, labels, [0.0] * len(labels), [0] * len(labels))
    rep = {r["class"]: r for r in me.classification_report(df).collect()}
    ev = me.evaluate(df).first()
    assert ev["accuracy"] == pytest.approx(0.696921, abs=1e-6)
    assert rep["1"]["precision"] == 0.0
    assert rep["macro avg"]["f1"] == pytest.approx(0.410697, abs=1e-6)
    assert rep["weighted avg"]["f1"] == pytest.approx(0.572447, abs=1e-6)


def test_comparator_report_of_published_counts(spark):
    # made-up comparator name and cohort; the counts are the worked example
    counts = spark.createDataFrame([(1, "index", "cohort", 91, 27, 167, 394)],
                                   "count_id long, comparator string, cohort string, "
                                   "tp long, fn long, fp long, tn long")
    r = me.comparator_report(counts).first()
    assert r["accuracy"] == pytest.approx(0.714286, abs=1e-6)
    assert r["macro_recall"] == pytest.approx(0.736752, abs=1e-6)
    assert round(r["macro_f1"], 3) == 0.643
    assert r["support"] == 679


def test_all_zero_counts_give_zero_metrics(spark):
    counts = spark.createDataFrame([(1, "c", "x", 0, 0, 0, 0)],
                                   "count_id long, comparator string, cohort string, "
                                   "tp long, fn long, fp long, tn long")
    r = me.comparator_report(counts).first()
    assert r["accuracy"] == 0.0 and r["macro_f1"] == 0.0


def test_confusion_cells_round_half_away(spark):
    reports = spark.createDataFrame(
        [("r", "d", "m", "test", 0.702, 561.0, 0.771, 118.0)],
        "run string, dataset string, model string, split string, recall_0 double, "
        "support_0 double, recall_1 double, support_1 double")
    cells = {(r.label, r.prediction): r.n for r in me.confusion_cells(reports).collect()}
    assert cells[(0, 0)] == 394 and cells[(1, 1)] == 91
    assert cells[(0, 1)] == 167 and cells[(1, 0)] == 27


def test_split_quotas_of_the_study():
    test, val = split_quotas({0: 5732, 1: 2489})
    assert test == {0: 860, 1: 374} and val == {0: 860, 1: 374}


def test_clr_of_a_profile(spark):
    rows = spark.createDataFrame([("a", "t1", 60.0), ("a", "t2", 30.0), ("a", "t3", 10.0)],
                                 "sample_id string, taxon string, rel_abundance double")
    out = {r.taxon: r for r in fe.clr_long(rows, dimension=4).collect()}
    assert out["t1"].clr == pytest.approx(5.098690, abs=1e-6)
    assert out["t2"].clr == pytest.approx(4.405543, abs=1e-6)
    assert out["t3"].clr == pytest.approx(3.306931, abs=1e-6)
    assert out["t1"].zero_clr == pytest.approx(-12.811165, abs=1e-6)
    total = sum(r.clr for r in out.values()) + out["t1"].zero_clr
    assert total == pytest.approx(0.0, abs=1e-9)


def test_dense_clr_over_two_taxa(spark):
    df = spark.createDataFrame([([60.0, 30.0],)], "features array<double>")
    v = df.select(fe.clr_dense("features").alias("c")).first()["c"]
    assert v[0] == pytest.approx(0.346574, abs=1e-6)
    assert v[1] == pytest.approx(-0.346574, abs=1e-6)
    assert math.isclose(sum(v), 0.0, abs_tol=1e-12)


def test_roc_curve_drops_collinear_points(spark):
    df = _preds(spark, [1, 1, 0, 0], [0.9, 0.8, 0.3, 0.2])
    pts = sorted((r.point, r.fpr, r.tpr) for r in me.roc_curve(df).collect())
    assert pts[0] == (0, 0.0, 0.0)
    assert pts[-1][1:] == (1.0, 1.0)
    assert pts == [(0, 0.0, 0.0), (1, 0.0, 0.5), (2, 0.0, 1.0), (3, 1.0, 1.0)]
    xs = np.array([p[1] for p in pts])
    assert (np.diff(xs) >= 0).all()


def test_scores_tied_across_labels_count_half(spark):
    df = _preds(spark, [1, 0], [0.5, 0.5])
    assert me.roc_auc(df).first()["roc_auc"] == 0.5
    pr = sorted((r.point, r.recall, r.precision) for r in me.pr_curve(df).collect())
    assert pr == [(0, 1.0, 0.5), (1, 0.0, 1.0)]
    assert F is not None


def test_species_are_named_once_per_taxon(spark, monkeypatch):
    """Panel taxa are picked from the few distinct lineages, not row by row."""
    named = spark.sparkContext.accumulator(0)

    def species(taxon):
        named.add(1)
        return "s__" + taxon.split("s__")[1]

    monkeypatch.setattr(fe, "species_name", F.udf(species).asNondeterministic())
    rows = spark.createDataFrame([(f"s{i}", f"k__A|s__T{t}", 1.0) for i in range(200) for t in range(3)],
                                 "sample_id string, taxon string, rel_abundance double")
    out = fe.panel_profiles(rows, rows.select("sample_id").distinct(), spark.createDataFrame([("s__T1",)], "species string"))
    assert {(r.taxon, r.species) for r in out.collect()} == {("k__A|s__T1", "s__T1")}
    assert named.value < 200
