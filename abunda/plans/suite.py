"""The model suite: eleven classifiers on every feature dataset, one table.

Each dataset's rows are cached once; the fits of different datasets run as
concurrent Spark jobs.  All scores land in one predictions table (run_id,
dataset, model, split, sample_id, label, prediction, score) that the
evaluation jobs read in a single pass, and the winning parameters of the
tuned models go to a parameter log keyed by run.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from abunda.operators import models as mo
from abunda.operators.forest_search import fit_forest_of, search_forest
from abunda.session import cut_lineage


@dataclass
class SuiteConfig:
    """Sizes and grids of the suite; the defaults are the study's settings."""
    forest_trees: int = 100
    boosted_rounds: int = 100
    forest_grid: dict = field(default_factory=lambda: dict(mo.FOREST_GRID))
    boosted_grid: dict = field(default_factory=lambda: dict(mo.BOOSTED_GRID))
    logistic_grid: dict = field(default_factory=lambda: dict(mo.LOGISTIC_GRID))
    elastic_grid: dict = field(default_factory=lambda: dict(mo.ELASTIC_NET_GRID))
    svc_grid: dict = field(default_factory=lambda: dict(mo.SVC_GRID))
    knn_grid: dict = field(default_factory=lambda: dict(mo.KNN_GRID))
    folds: int = 5
    parallelism: int = 4


def _best(rows: DataFrame, fit_score, grid: dict, cfg: SuiteConfig, metric=mo.balanced_accuracy_of) -> dict:
    candidates = mo.expand_grid(grid)
    if len(candidates) == 1:
        return candidates[0]
    return mo.grid_search(rows.where(F.col("split") == "train"), fit_score, grid,
                          cfg.folds, parallelism=cfg.parallelism, metric=metric).best


def run_dataset(rows: DataFrame, cfg: SuiteConfig = SuiteConfig()):
    """Fit and score the eleven models on one dataset's rows.

    Returns (predictions, params): predictions are (model, split, sample_id,
    healthy, prediction, score); params are (model, param, value) of the
    tuned models.
    """
    out, params = [], []

    def add(name, scored):
        out.append(scored.withColumn("model", F.lit(name)))

    def log(name, chosen):
        params.extend((name, k, str(v)) for k, v in chosen.items())

    add("Random_Forest_Basic", mo.fit_forest(rows, trees=cfg.forest_trees)[0])
    p = search_forest(rows.where(F.col("split") == "train"), cfg.forest_grid, cfg.folds, parallelism=cfg.parallelism).best
    log("Random_Forest_Optimized", p)
    add("Random_Forest_Optimized", fit_forest_of(rows, **p))
    add("XGBoost_Basic", mo.fit_boosted(rows, rounds=cfg.boosted_rounds))
    p = _best(rows, mo.boosted_fit_score, cfg.boosted_grid, cfg)
    log("XGBoost_Optimized", p)
    add("XGBoost_Optimized", mo.boosted_fit_score(rows, p))
    p = _best(rows, lambda r, q: mo.fit_linear_svc(r, q["C"]), cfg.svc_grid, cfg, mo.accuracy_of)
    log("Linear_SVC_Optimized", p)
    add("Linear_SVC_Optimized", mo.calibrated_svc(rows, p["C"]))
    p = _best(rows, lambda r, q: mo.fit_logistic(r, q["C"]), cfg.logistic_grid, cfg)
    log("Logistic_Regression_Best", p)
    add("Logistic_Regression_Best", mo.fit_logistic(rows, p["C"]))
    p = _best(rows, lambda r, q: mo.fit_elastic_net(r, q["C"], q["l1_ratio"]),
              cfg.elastic_grid, cfg)
    log("Elastic_Net_Logistic_Regression_Best", p)
    add("Elastic_Net_Logistic_Regression_Best", mo.fit_elastic_net(rows, p["C"], p["l1_ratio"]))
    p = _best(rows, lambda r, q: mo.knn_classifier(r, q["k"], q["weights"], q["metric"]),
              cfg.knn_grid, cfg)
    log("KNN_Optimized", p)
    add("KNN_Optimized", mo.knn_classifier(rows, p["k"], p["weights"], p["metric"]))
    add("Majority_Class_Classifier", mo.majority_classifier(rows))
    add("Chance_Class_Classifier", mo.chance_classifier(rows))
    add("Neural_Network", mo.fit_mlp(rows))
    preds = out[0]
    for o in out[1:]:
        preds = preds.unionByName(o)
    return preds, params


def run_suite(spark: SparkSession, datasets: DataFrame, run_id: str,
              cfg: SuiteConfig = SuiteConfig(), names=None):
    """Run the suite on every dataset of ``datasets`` (rows with a dataset
    column).  Returns (predictions, params) as DataFrames."""
    names = names or sorted(r.dataset for r in datasets.select("dataset").distinct().collect())

    def one(name):
        rows = cut_lineage(datasets.where(F.col("dataset") == name)
                           .select("split", "sample_id", "healthy", "features"))
        preds, params = run_dataset(rows, cfg)
        preds = cut_lineage(preds.withColumn("dataset", F.lit(name)))
        return preds, [(name, *p) for p in params]

    with ThreadPoolExecutor(max_workers=max(1, cfg.parallelism)) as pool:
        results = list(pool.map(one, names))
    preds = results[0][0]
    for p, _ in results[1:]:
        preds = preds.unionByName(p)
    predictions = preds.select(
        F.lit(run_id).alias("run_id"), "dataset", "model", "split", "sample_id",
        F.col("healthy").cast("int").alias("label"), "prediction", "score")
    rows = [(run_id, *r) for _, ps in results for r in ps]
    params = spark.createDataFrame(
        rows, "run string, dataset string, model string, param string, value string")
    return predictions, params
