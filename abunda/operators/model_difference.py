"""Whether two models differ in ROC AUC by more than chance on the same samples.

The test compares placement values: for a positive sample, the share of
negatives that its model scores lower, and for a negative one, the share of
positives scored higher.  Their mean is the AUC, and since both models score
the same samples, the spread of the differences gives the error of the
difference between the two AUCs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from abunda.operators.ordering import rank_within
from abunda.session import store

RUN = ["run_id", "dataset"]
PAIR = [*RUN, "model_a", "model_b"]


def shared_samples(preds: DataFrame) -> DataFrame:
    """One row per pair of models and sample that both score with the same label."""
    rows = preds.select(*RUN, "sample_id", "label", "model", "score").dropDuplicates([*RUN, "sample_id", "model"])
    keys = [*RUN, "sample_id", "label"]
    a = rows.withColumnsRenamed({"model": "model_a", "score": "score_a"})
    b = rows.withColumnsRenamed({"model": "model_b", "score": "score_b"})
    return a.join(b, keys).where(F.col("model_a") < F.col("model_b"))


def placements(pairs: DataFrame) -> DataFrame:
    """Placement values of every score of either model of a pair.

    Scores are first reduced to one row per distinct value; exact running counts
    then give the samples below and above it, equal scores counting half.  The
    work per pair grows with its samples, not with the pairs among them.
    """
    sides = F.inline(F.array(F.struct(F.lit("a").alias("side"), F.col("score_a").alias("score")),
                             F.struct(F.lit("b").alias("side"), F.col("score_b").alias("score"))))
    positive = (F.col("label") == 1).cast("long")
    counts = (pairs.select(*PAIR, "label", sides).groupBy(*PAIR, "side", "score")
              .agg(F.sum(positive).alias("c1"), F.sum(1 - positive).alias("c0")))
    ordered = rank_within(counts, [*PAIR, "side"], ["score"], sum_cols=["c1", "c0"])
    totals = counts.where(F.col("side") == "a").groupBy(*PAIR).agg(F.sum("c1").alias("m"), F.sum("c0").alias("n"))
    lower = (F.col("cum_c0") - F.col("c0") / 2) / F.col("n")
    higher = (F.col("m") - F.col("cum_c1") + F.col("c1") / 2) / F.col("m")
    return (ordered.join(totals.where("m > 0 and n > 0"), PAIR)
            .select(*PAIR, "side", "score", lower.alias("as_positive"), higher.alias("as_negative")))


def model_differences(preds: DataFrame, z: float = 1.96) -> DataFrame:
    """Both AUCs of every pair of models, the error of their difference, and
    whether it exceeds ``z`` errors.

    ``preds`` holds one split.  Pairs that share no sample of one of the labels
    give no row; with a single sample of a label, the error is unknown (null).
    """
    pairs = store(shared_samples(preds), "model-pairs")
    placed = store(placements(pairs), "placements")
    rows = pairs
    for side in ("a", "b"):
        one = placed.where(F.col("side") == side).select(*PAIR, F.col("score").alias(f"score_{side}"),
                                                         F.struct("as_positive", "as_negative").alias(f"at_{side}"))
        rows = rows.join(one, [*PAIR, f"score_{side}"])
    positive = F.col("label") == 1
    value = {s: F.when(positive, F.col(f"at_{s}.as_positive")).otherwise(F.col(f"at_{s}.as_negative")) for s in "ab"}
    rows = rows.select(*PAIR, "label", value["a"].alias("a"), value["b"].alias("b"), (value["a"] - value["b"]).alias("d"))
    sums = rows.groupBy(*PAIR).agg(
        F.avg(F.when(positive, F.col("a"))).alias("auc_a"), F.avg(F.when(positive, F.col("b"))).alias("auc_b"),
        F.var_samp(F.when(positive, F.col("d"))).alias("var1"), F.var_samp(F.when(~positive, F.col("d"))).alias("var0"),
        F.count_if(positive).alias("m"), F.count_if(~positive).alias("n"))

    def amount(x):
        return F.when(F.abs(x) < 1e-12, 0.0).otherwise(x)

    error = amount(F.sqrt(F.col("var1") / F.col("m") + F.col("var0") / F.col("n")))
    return sums.withColumn("std_error", error).select(
        *PAIR, "auc_a", "auc_b", "std_error",
        (amount(F.abs(F.col("auc_a") - F.col("auc_b"))) > z * F.col("std_error")).alias("differ"))


MODEL_DIFFERENCES_SQL = """
WITH p AS (SELECT DISTINCT run_id, dataset, model, sample_id, label, score FROM model_predictions WHERE split = 'test'),
j AS (SELECT run_id, dataset, a.model AS model_a, b.model AS model_b, label, a.score AS sa, b.score AS sb
      FROM p a JOIN p b USING (run_id, dataset, sample_id, label) WHERE a.model < b.model),
c AS (SELECT *, sum(label) OVER k AS m, sum(1 - label) OVER k AS n,
        sum(1 - label) OVER (k ORDER BY sa) AS a0, sum(label) OVER (k ORDER BY sa) AS a1,
        sum(1 - label) OVER (k ORDER BY sb) AS b0, sum(label) OVER (k ORDER BY sb) AS b1,
        sum(1 - label) OVER ka AS same_a0, sum(label) OVER ka AS same_a1,
        sum(1 - label) OVER kb AS same_b0, sum(label) OVER kb AS same_b1
      FROM j WINDOW k AS (PARTITION BY run_id, dataset, model_a, model_b),
        ka AS (PARTITION BY run_id, dataset, model_a, model_b, sa), kb AS (PARTITION BY run_id, dataset, model_a, model_b, sb)),
v AS (SELECT run_id, dataset, model_a, model_b, label,
        CASE label WHEN 1 THEN (a0 - same_a0 / 2) / n ELSE (m - a1 + same_a1 / 2) / m END AS va,
        CASE label WHEN 1 THEN (b0 - same_b0 / 2) / n ELSE (m - b1 + same_b1 / 2) / m END AS vb
      FROM c WHERE m > 0 AND n > 0),
g AS (SELECT run_id, dataset, model_a, model_b, avg(va) FILTER (label = 1) AS auc_a, avg(vb) FILTER (label = 1) AS auc_b,
        sqrt(var_samp(va - vb) FILTER (label = 1) / count(*) FILTER (label = 1)
             + var_samp(va - vb) FILTER (label = 0) / count(*) FILTER (label = 0)) AS e
      FROM v GROUP BY ALL),
r AS (SELECT * EXCLUDE e, CASE WHEN e < 1e-12 THEN 0 ELSE e END AS std_error,
        CASE WHEN abs(auc_a - auc_b) < 1e-12 THEN 0 ELSE abs(auc_a - auc_b) END AS gap FROM g)
SELECT * EXCLUDE gap, gap > 1.96 * std_error AS differ FROM r
"""
