"""Comparing models: leaderboards, split tables, rankings and curve sets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from abunda.operators.ordering import rank_within

# Report model names of the final models and their short leaderboard names,
# in leaderboard column order.
FINAL_MODELS = {
    "Random_Forest_Optimized": "RF",
    "XGBoost_Optimized": "XGB",
    "Linear_SVC_Optimized": "SVC",
    "Elastic_Net_Logistic_Regression_Best": "LogReg",
    "KNN_Optimized": "KNN",
    "Neural_Network": "NN",
}
# Dataset families shown on the leaderboards and their display names.
FAMILIES = {"baseline": "Baseline", "50SPC_CLR": "50SPC", "CLR_PCA_LowAbFilt": "PCA_LAF"}
COMPARATOR_FOLDER = "HEALTH_INDEX"
BALANCES = ("none", "undersampled", "smote")
LEADERBOARD_METRICS = ("macro_recall", "macro_f1", "weighted_f1")
SPLITS = ("train", "val", "test")


def _map_column(col, mapping: dict[str, str]):
    return F.element_at(F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv]), col)


def balance_of(dataset):
    return (F.when(dataset.endswith("_undersampled"), "undersampled")
            .when(dataset.endswith("_smote"), "smote").otherwise("none"))


def family_of(dataset):
    return F.regexp_replace(dataset, "_(undersampled|smote)$", "")


def leaderboards(reports: DataFrame) -> DataFrame:
    """Long leaderboard rows (run, metric, balance, dataset, model, value).

    Test rows only; the six final models get their short names, the
    comparator of the comparator folder keeps its own name and appears under
    every balance setting.  value is rounded half-even to 3 places, then
    times 100 when balance is 'none'.
    """
    test = reports.where(F.col("split") == "test")
    ds = F.col("dataset")
    models = (test.where(F.col("model").isin(*FINAL_MODELS))
              .withColumn("balance", balance_of(ds))
              .withColumn("dataset", _map_column(family_of(ds), FAMILIES))
              .where(F.col("dataset").isNotNull())
              .withColumn("model", _map_column(F.col("model"), FINAL_MODELS)))
    comp = (test.where(ds == COMPARATOR_FOLDER)
            .withColumn("balance", F.explode(F.array(*[F.lit(b) for b in BALANCES]))))
    rows = models.unionByName(comp)
    metrics = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("raw"))
                        for m in LEADERBOARD_METRICS])
    long = rows.select("run", "balance", "dataset", "model", F.inline(metrics))
    value = F.bround("raw", 3)
    value = F.when(F.col("balance") == "none", value * 100).otherwise(value)
    return long.select("run", "metric", "balance", "dataset", "model",
                       value.cast("double").alias("value"))


def leaderboard_table(boards: DataFrame, metric: str, balance: str,
                      extra_models=()) -> DataFrame:
    """One leaderboard: a row per (run, dataset), models as columns.

    A (run, dataset, model) present twice is an error, not silently merged.
    """
    one = boards.where((F.col("metric") == metric) & (F.col("balance") == balance))
    dup = one.groupBy("run", "dataset", "model").count().where(F.col("count") > 1).limit(1)
    if dup.count():
        raise ValueError(f"duplicate leaderboard entries for {metric}/{balance}")
    names = list(FINAL_MODELS.values()) + list(extra_models)
    return one.groupBy("run", "dataset").pivot("model", names).agg(F.first("value"))


def wide_leaderboards(boards: DataFrame) -> DataFrame:
    """All leaderboards with a row per (run, metric, balance, dataset) and a
    column per final model; the comparator's column is HealthIdx."""
    models = [*FINAL_MODELS.values(), "HealthIdx"]
    return (boards.where(F.col("model").isin(*models)).groupBy("run", "metric", "balance", "dataset")
            .pivot("model", models).agg(F.first("value")))


def rank_imported(reports: DataFrame, auc_scores: DataFrame, by: str = "macro_recall") -> DataFrame:
    """Final models of each run's test reports with their ROC AUC (null if no
    file gives one), ranked by ``by`` per run and per dataset: descending,
    nulls last, ties by model and dataset."""
    baseline = F.lit(False)
    for part in ("Basic", "Deterministic", "Chance_Class_Classifier", "Majority_Class_Classifier"):
        baseline |= F.col("model").contains(part)
    final = reports.where((F.col("split") == "test") & ~baseline
                          & (F.col("model") != "Logistic_Regression_Best"))
    rows = final.join(auc_scores, ["run", "dataset", "model"], "left").select(
        "run", "dataset", "model", "roc_auc", "macro_recall", "macro_f1", "weighted_f1")
    order = [F.col(by).desc_nulls_last(), F.col("model"), F.col("dataset")]
    ranked = rank_within(rank_within(rows, ["run"], order, rank_col="_o"), ["run", "dataset"], order, rank_col="_d")
    return ranked.select(*rows.columns, (F.col("_o") + 1).cast("int").alias("rank_overall"),
                         (F.col("_d") + 1).cast("int").alias("rank_in_dataset"))


def write_leaderboards(boards: DataFrame, path: str) -> list[str]:
    """Write the nine tables (metric x balance) as CSV folders under ``path``."""
    extra = [r.model for r in boards.select("model").distinct().collect()
             if r.model not in FINAL_MODELS.values()]
    written = []
    for metric in LEADERBOARD_METRICS:
        for balance in BALANCES:
            out = f"{path}/{balance}_{metric}"
            (leaderboard_table(boards, metric, balance, sorted(extra))
             .write.mode("overwrite").option("header", True).csv(out))
            written.append(out)
    return written


def split_comparison(reports: DataFrame, datasets=None, models=None,
                     metrics=LEADERBOARD_METRICS) -> DataFrame:
    """Train, val and test values side by side per (run, dataset, model, metric)."""
    rows = reports
    if datasets:
        rows = rows.where(F.col("dataset").isin(*datasets))
    if models:
        rows = rows.where(F.col("model").isin(*models))
    arr = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in metrics])
    long = rows.select("run", "dataset", "model", "split", F.inline(arr))
    return (long.groupBy("run", "dataset", "model", "metric")
            .pivot("split", list(SPLITS)).agg(F.first("value")))


def rank_models(evaluated: DataFrame, by: str = "roc_auc") -> DataFrame:
    """Rank test-split models by a metric, overall per run and per dataset.

    Descending, nulls last, ties broken by model then dataset; ranks start at
    1 without gaps.  Both ranks are exact distributed ranks.
    """
    test = evaluated.where(F.col("split") == "test").select(
        "run_id", "dataset", "model", F.col(by).alias("value"))
    order = [F.col("value").desc_nulls_last(), F.col("model"), F.col("dataset")]
    overall = rank_within(test, ["run_id"], order, rank_col="_o")
    both = rank_within(overall, ["run_id", "dataset"], order, rank_col="_d")
    return both.select("run_id", "dataset", "model", "value",
                       (F.col("_o") + 1).cast("int").alias("rank_overall"),
                       (F.col("_d") + 1).cast("int").alias("rank_in_dataset"))


def compare_curves(roc_points: DataFrame, pr_points: DataFrame, roc_areas: DataFrame,
                   pr_areas: DataFrame, split: str = "test", models=None,
                   keys=("run_id", "dataset", "model", "split")) -> DataFrame:
    """ROC and precision-recall points of chosen groups with their areas."""
    keys = list(keys)

    def pick(df):
        df = df.where(F.col("split") == split)
        return df.where(F.col("model").isin(*models)) if models else df

    roc = (pick(roc_points).join(roc_areas, keys, "left")
           .select(*keys, F.lit("roc").alias("curve"), "point", F.col("fpr").alias("x"),
                   F.col("tpr").alias("y"), F.col("roc_auc").alias("area")))
    pr = (pick(pr_points).join(pr_areas, keys, "left")
          .select(*keys, F.lit("pr").alias("curve"), "point", F.col("recall").alias("x"),
                  F.col("precision").alias("y"), F.col("pr_auc").alias("area")))
    return roc.unionByName(pr)
