"""Comparison tables on made-up report rows, and PCA against NumPy."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from abunda.operators import compare as cmp
from abunda.operators.pca import fit_pca

REPORT_COLS = ("run string, dataset string, model string, split string, macro_recall double, "
               "macro_f1 double, weighted_f1 double")


def _reports(spark):
    # made-up metrics of a few models and folders
    rows = [
        ("r", "baseline", "Random_Forest_Optimized", "test", 0.70051, 0.6, 0.65),
        ("r", "baseline_smote", "XGBoost_Optimized", "test", 0.7215, 0.61, 0.66),
        ("r", "50SPC_CLR_undersampled", "KNN_Optimized", "test", 0.5, None, 0.4),
        ("r", "50SPC", "KNN_Optimized", "test", 0.9, 0.9, 0.9),
        ("r", "baseline", "Majority_Class_Classifier", "test", 0.5, 0.4, 0.5),
        ("r", "HEALTH_INDEX", "HealthIdx", "test", 0.737, 0.643, 0.747),
        ("r", "baseline", "Random_Forest_Optimized", "train", 0.99, 0.99, 0.99),
    ]
    return spark.createDataFrame(rows, REPORT_COLS)


def test_leaderboard_rows(spark):
    rows = {(r.metric, r.balance, r.dataset, r.model): r.value
            for r in cmp.leaderboards(_reports(spark)).collect()}
    assert rows[("macro_recall", "none", "Baseline", "RF")] == pytest.approx(70.1)
    assert rows[("macro_recall", "smote", "Baseline", "XGB")] == pytest.approx(0.722)
    assert rows[("macro_f1", "undersampled", "50SPC", "KNN")] is None
    assert not any(k[2] == "50SPC" and k[1] == "none" for k in rows)
    assert not any(k[3] == "Majority_Class_Classifier" for k in rows)
    comp = {k[1] for k in rows if k[3] == "HealthIdx" and k[0] == "macro_f1"}
    assert comp == {"none", "undersampled", "smote"}


def test_leaderboard_table_has_model_columns(spark):
    boards = cmp.leaderboards(_reports(spark))
    table = cmp.leaderboard_table(boards, "macro_recall", "none", ["HealthIdx"])
    assert table.columns == ["run", "dataset", "RF", "XGB", "SVC", "LogReg", "KNN", "NN",
                             "HealthIdx"]


def test_split_comparison(spark):
    out = {(r.dataset, r.model, r.metric): r for r in
           cmp.split_comparison(_reports(spark)).collect()}
    r = out[("baseline", "Random_Forest_Optimized", "macro_recall")]
    assert r.train == 0.99 and r.test == 0.70051 and r.val is None


def test_rank_models_orders_and_breaks_ties(spark):
    rows = [("r", "a", "m1", "test", 0.8), ("r", "a", "m2", "test", 0.8),
            ("r", "b", "m1", "test", None), ("r", "b", "m0", "test", 0.9),
            ("r", "a", "m3", "train", 1.0)]
    df = spark.createDataFrame(rows, "run_id string, dataset string, model string, "
                                     "split string, roc_auc double")
    got = {(r.dataset, r.model): (r.rank_overall, r.rank_in_dataset)
           for r in cmp.rank_models(df).collect()}
    assert got == {("b", "m0"): (1, 1), ("a", "m1"): (2, 1), ("a", "m2"): (3, 2),
                   ("b", "m1"): (4, 2)}


def test_pca_matches_numpy(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(60, 5)) @ np.diag([5.0, 3.0, 1.0, 0.2, 0.1])
    df = spark.createDataFrame([(f"s{i}", "train", [float(v) for v in x[i]]) for i in range(60)],
                               "sample_id string, split string, features array<double>")
    fit = fit_pca(df)
    cov = np.cov(x, rowvar=False)
    vals, vecs = np.linalg.eigh(cov)
    vals, vecs = vals[::-1], vecs[:, ::-1]
    ratios = vals / vals.sum()
    assert np.allclose(fit.ratios, ratios, atol=1e-9)
    k = int(np.searchsorted(np.cumsum(ratios), 0.95, side="right") + 1)
    assert fit.k == k
    proj = np.array([r.projection for r in fit.project(df).orderBy(
        F.expr("int(substr(sample_id, 2))")).collect()])
    for j in range(k):
        v = vecs[:, j] * np.sign(vecs[np.argmax(np.abs(vecs[:, j])), j])
        assert np.allclose(proj[:, j], (x - x.mean(axis=0)) @ v, atol=1e-8)
    assert np.allclose(proj.mean(axis=0), 0, atol=1e-9)
