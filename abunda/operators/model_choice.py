"""Choosing cutoffs and models on validation rows, and where models work worse."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from abunda.operators import metrics as me
from abunda.operators.cohort import LATEST_SAMPLES_SQL, latest_samples

MODEL = ["run_id", "dataset", "model"]
GROUPINGS = ["study_name", "country", "gender", "age_category"]


def validation_choice(preds: DataFrame) -> DataFrame:
    """Each model's decision cutoff and rank chosen on the val split, and how the
    choice does on test.

    The cutoff is the val score that gives the highest balanced accuracy if all
    rows from it on count as 1; ties go to the higher one.  Models are compared by
    whole-number fractions, so equal values are equal.  Only models whose val rows
    hold both labels take part, and test rows never affect the choice.
    """
    steps = me.score_steps(preds.where(F.col("split") == "val"), MODEL).where("P > 0 and N > 0")
    hits = F.col("tp") * F.col("N") + (F.col("N") - F.col("fp")) * F.col("P")
    best = steps.groupBy(*MODEL).agg(F.max(F.struct(hits.alias("hits"), "score")).alias("best"), F.first("P").alias("P"), F.first("N").alias("N"))
    chosen = best.select(*MODEL, F.col("best.score").alias("cutoff"), (F.col("best.hits") / (2 * F.col("P") * F.col("N"))).alias("val_balanced_accuracy"))
    order = Window.partitionBy("run_id", "dataset").orderBy(F.desc("val_balanced_accuracy"), "model")
    test = preds.where(F.col("split") == "test")
    cut = test.join(chosen.select(*MODEL, "cutoff"), MODEL).withColumn("prediction", (F.col("score") >= F.col("cutoff")).cast("int"))
    return (chosen.withColumn("val_rank", F.row_number().over(order))
            .join(me.balanced_accuracy(cut, MODEL).withColumnRenamed("balanced_accuracy", "test_balanced_accuracy"), MODEL, "left")
            .join(me.balanced_accuracy(test, MODEL).withColumnRenamed("balanced_accuracy", "test_default"), MODEL, "left")
            .select(*MODEL, "cutoff", "val_balanced_accuracy", "test_balanced_accuracy", "test_default", "val_rank"))


def performance_by_group(preds: DataFrame, sample_meta: DataFrame) -> DataFrame:
    """Quality of every model on the test rows of each study, country, sex, age
    group, and of people seen or not seen in training.

    ``gap`` is a group's balanced accuracy less that of all test rows of the
    model.  Samples without a value or without metadata form the level null.
    """
    samples = latest_samples(sample_meta).select("sample_id", "subject_id", *GROUPINGS)
    test = preds.where(F.col("split") == "test").join(samples, "sample_id", "left")
    seen = (preds.where(F.col("split") == "train").select("run_id", "dataset", "sample_id").distinct()
            .join(samples.select("sample_id", "subject_id"), "sample_id").where(F.col("subject_id").isNotNull())
            .select("run_id", "dataset", "subject_id").distinct().withColumn("seen", F.lit("yes")))
    known = F.when(F.col("subject_id").isNotNull(), F.coalesce("seen", F.lit("no")))
    # Joins drop null keys, so levels pass as text that is never null.
    levels = F.inline(F.array(*[F.struct(F.lit(f).alias("factor"), F.coalesce(F.concat(F.lit("="), c), F.lit("")).alias("_level"))
                                for f, c in [*((f, F.col(f)) for f in GROUPINGS), ("seen_subject", known)]]))
    rows = test.join(seen, ["run_id", "dataset", "subject_id"], "left").select(*MODEL, "label", "prediction", "score", levels)
    keys = [*MODEL, "factor", "_level"]
    whole = me.balanced_accuracy(test, MODEL).withColumnRenamed("balanced_accuracy", "_all")
    counts = rows.groupBy(*keys).agg(F.count("*").alias("rows"), F.count_if(F.col("label") == 1).alias("positives"))
    return (counts.join(me.balanced_accuracy(rows, keys), keys).join(me.roc_auc(rows, keys), keys).join(whole, MODEL)
            .select(*MODEL, "factor", F.when(F.col("_level") != "", F.substr("_level", F.lit(2))).alias("level"), "rows", "positives",
                    "balanced_accuracy", "roc_auc", (F.col("balanced_accuracy") - F.col("_all")).alias("gap")))


VALIDATION_CHOICE_SQL = """
WITH v AS (SELECT run_id, dataset, model, score, sum(label) AS c1, sum(1 - label) AS c0 FROM model_predictions WHERE split = 'val' GROUP BY ALL),
s AS (SELECT *, sum(c1) OVER (m ORDER BY score DESC) AS tp, sum(c0) OVER (m ORDER BY score DESC) AS fp, sum(c1) OVER m AS p, sum(c0) OVER m AS n
      FROM v WINDOW m AS (PARTITION BY run_id, dataset, model)),
c AS (SELECT run_id, dataset, model, score AS cutoff, (tp * n + (n - fp) * p) / (2 * p * n) AS val_balanced_accuracy FROM s WHERE p > 0 AND n > 0
      QUALIFY row_number() OVER (PARTITION BY run_id, dataset, model ORDER BY tp * n + (n - fp) * p DESC, score DESC) = 1),
r AS (SELECT run_id, dataset, model, label, avg(CAST(CAST(score >= cutoff AS INTEGER) = label AS INTEGER)) AS cut,
             avg(CAST(prediction = label AS INTEGER)) AS delivered
      FROM model_predictions JOIN c USING (run_id, dataset, model) WHERE split = 'test' GROUP BY ALL),
t AS (SELECT run_id, dataset, model, avg(cut) AS test_balanced_accuracy, avg(delivered) AS test_default FROM r GROUP BY ALL)
SELECT c.*, test_balanced_accuracy, test_default,
       row_number() OVER (PARTITION BY run_id, dataset ORDER BY val_balanced_accuracy DESC, model) AS val_rank
FROM c LEFT JOIN t USING (run_id, dataset, model)
"""

PERFORMANCE_BY_GROUP_SQL = f"""
WITH s AS ({LATEST_SAMPLES_SQL}),
e AS (SELECT DISTINCT run_id, dataset, subject_id FROM model_predictions JOIN s USING (sample_id) WHERE split = 'train' AND subject_id IS NOT NULL),
t AS (SELECT p.*, s.study_name, s.country, s.gender, s.age_category,
             CASE WHEN s.subject_id IS NULL THEN NULL WHEN e.subject_id IS NULL THEN 'no' ELSE 'yes' END AS seen_subject
      FROM model_predictions p LEFT JOIN s USING (sample_id)
      LEFT JOIN e ON e.run_id = p.run_id AND e.dataset = p.dataset AND e.subject_id = s.subject_id WHERE split = 'test'),
f AS ({" UNION ALL ".join(f"SELECT run_id, dataset, model, '{f}' AS factor, {f} AS level, label, prediction, score FROM t" for f in [*GROUPINGS, "seen_subject"])}),
r AS (SELECT *, rank() OVER (PARTITION BY run_id, dataset, model, factor, level ORDER BY score)
                + (count(*) OVER (PARTITION BY run_id, dataset, model, factor, level, score) - 1) / 2 AS rank FROM f),
a AS (SELECT run_id, dataset, model, factor, level, count(*) AS rows, sum(label) AS positives,
             sum(rank) FILTER (label = 1) AS ranks, avg(prediction) FILTER (label = 1) AS r1, avg(1 - prediction) FILTER (label = 0) AS r0
      FROM r GROUP BY ALL),
w AS (SELECT run_id, dataset, model, avg(prediction) FILTER (label = 1) AS w1, avg(1 - prediction) FILTER (label = 0) AS w0
      FROM t GROUP BY ALL)
SELECT run_id, dataset, model, factor, level, rows, positives, (coalesce(r1, r0) + coalesce(r0, r1)) / 2 AS balanced_accuracy,
       (ranks - positives * (positives + 1) / 2) / nullif(positives * (rows - positives), 0) AS roc_auc,
       (coalesce(r1, r0) + coalesce(r0, r1)) / 2 - (coalesce(w1, w0) + coalesce(w0, w1)) / 2 AS gap
FROM a JOIN w USING (run_id, dataset, model)
"""
