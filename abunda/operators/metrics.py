"""Exact evaluation of binary predictions, for every model at once.

Input rows are predictions (group keys..., label, prediction, score); all
metrics group by the keys, so one job evaluates every run, dataset, model
and split.  Counts come from one aggregate pass (partial aggregation
map-side).  Curves and areas first reduce to one row per (group, distinct
score) and then use exact running sums from ``rank_within``, so a group with
millions of rows never has to sit in one task.  No metric depends on MLlib.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from abunda.functions import ratio_or_zero
from abunda.operators.ordering import rank_within

GROUP = ["run_id", "dataset", "model", "split"]


def confusion_counts(preds: DataFrame, keys=GROUP) -> DataFrame:
    """Per group: rows, tp, fn, fp, tn (class 1 positive)."""
    y, p = F.col("label"), F.col("prediction")
    return preds.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y == 1) & (p != 1)).alias("fn"),
        F.count_if((y != 1) & (p == 1)).alias("fp"),
        F.count_if((y != 1) & (p != 1)).alias("tn"),
    )


def accuracy_by_model(preds: DataFrame, keys=GROUP) -> DataFrame:
    """rows, correct and accuracy per group."""
    return preds.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("prediction") == F.col("label")).alias("correct"),
    ).withColumn("accuracy", F.col("correct") / F.col("rows"))


def _class_stats(tp: Column, fp: Column, fn: Column):
    precision = ratio_or_zero(tp, tp + fp)
    recall = ratio_or_zero(tp, tp + fn)
    f1 = ratio_or_zero(F.lit(2.0) * precision * recall, precision + recall)
    return precision, recall, f1


def _with_class_metrics(counts: DataFrame) -> DataFrame:
    """Per-class and mean metrics from the four confusion counts.

    Classes are those present in label or prediction; the means run over
    them, the weighted one by support (rows with that label).
    """
    tp, fn, fp, tn = (F.col(c) for c in ("tp", "fn", "fp", "tn"))
    p1, r1, f1 = _class_stats(tp, fp, fn)
    p0, r0, f0 = _class_stats(tn, fn, fp)
    s1, s0 = tp + fn, tn + fp
    has1 = ((tp + fn + fp) > 0).cast("double")
    has0 = ((tn + fp + fn) > 0).cast("double")
    k = has0 + has1
    total = (s0 + s1).cast("double")
    out = counts
    cols = {
        "precision_0": p0, "recall_0": r0, "f1_0": f0, "support_0": s0,
        "precision_1": p1, "recall_1": r1, "f1_1": f1, "support_1": s1,
        "macro_precision": (has0 * p0 + has1 * p1) / k,
        "macro_recall": (has0 * r0 + has1 * r1) / k,
        "macro_f1": (has0 * f0 + has1 * f1) / k,
        "weighted_precision": ratio_or_zero(s0 * p0 + s1 * p1, total),
        "weighted_recall": ratio_or_zero(s0 * r0 + s1 * r1, total),
        "weighted_f1": ratio_or_zero(s0 * f0 + s1 * f1, total),
        "_has0": has0 > 0, "_has1": has1 > 0,
    }
    return out.withColumns(cols)


def balanced_accuracy(preds: DataFrame, keys=GROUP) -> DataFrame:
    """Mean recall over the label values present in each group."""
    c = confusion_counts(preds, keys)
    tp, fn, fp, tn = (F.col(x) for x in ("tp", "fn", "fp", "tn"))
    n1, n0 = tp + fn, tn + fp
    r1 = F.try_divide(tp.cast("double"), n1)
    r0 = F.try_divide(tn.cast("double"), n0)
    present = (n1 > 0).cast("int") + (n0 > 0).cast("int")
    value = (F.coalesce(r0, F.lit(0.0)) + F.coalesce(r1, F.lit(0.0))) / present
    return c.select(*keys, value.alias("balanced_accuracy"))


def classification_report(preds: DataFrame, keys=GROUP) -> DataFrame:
    """One row per (group, class) for classes '0', '1', 'macro avg', 'weighted avg'."""
    m = _with_class_metrics(confusion_counts(preds, keys))

    def entry(name, p, r, f, s, present):
        return F.when(present, F.struct(F.lit(name).alias("class"), p.alias("precision"),
                                         r.alias("recall"), f.alias("f1"),
                                         s.cast("bigint").alias("support")))

    rows = F.col("rows")
    entries = F.filter(F.array(
        entry("0", F.col("precision_0"), F.col("recall_0"), F.col("f1_0"), F.col("support_0"),
              F.col("_has0")),
        entry("1", F.col("precision_1"), F.col("recall_1"), F.col("f1_1"), F.col("support_1"),
              F.col("_has1")),
        entry("macro avg", F.col("macro_precision"), F.col("macro_recall"), F.col("macro_f1"),
              rows, F.lit(True)),
        entry("weighted avg", F.col("weighted_precision"), F.col("weighted_recall"),
              F.col("weighted_f1"), rows, F.lit(True)),
    ), lambda e: e.isNotNull())
    return m.select(*keys, F.inline(entries))


def score_steps(preds: DataFrame, keys=GROUP) -> DataFrame:
    """One row per (group, distinct score) with exact cumulative counts.

    Columns: pos and neg at that score; tp and fp, the label-1 and label-0
    rows scoring at least it; P, N and m (distinct scores) of the group; and
    asc, its 0-based position in ascending score order.
    """
    base = preds.groupBy(*keys, "score").agg(
        F.count_if(F.col("label") == 1).alias("pos"),
        F.count_if(F.col("label") != 1).alias("neg"))
    totals = base.groupBy(*keys).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"),
                                     F.count(F.lit(1)).alias("m"))
    ranked = rank_within(base, keys, [F.col("score")], rank_col="asc",
                         sum_cols=["pos", "neg"])
    return (ranked.join(totals, keys)
            .withColumn("tp", F.col("P") - F.col("cum_pos") + F.col("pos"))
            .withColumn("fp", F.col("N") - F.col("cum_neg") + F.col("neg"))
            .drop("cum_pos", "cum_neg"))


def roc_auc_from_steps(steps: DataFrame, keys=GROUP) -> DataFrame:
    """Probability that a label-1 row outscores a label-0 row, ties half."""
    above = F.col("tp") - F.col("pos")
    pairs = F.col("neg") * (above + F.lit(0.5) * F.col("pos"))
    return steps.groupBy(*keys).agg(
        F.try_divide(F.sum(pairs), F.first("P") * F.first("N")).alias("_auc"),
        F.first("P").alias("_P"), F.first("N").alias("_N"),
    ).select(*keys, F.when((F.col("_P") > 0) & (F.col("_N") > 0), F.col("_auc"))
             .cast("double").alias("roc_auc"))


def roc_auc(preds: DataFrame, keys=GROUP) -> DataFrame:
    return roc_auc_from_steps(score_steps(preds, keys), keys)


def _pr_points(steps: DataFrame, keys) -> DataFrame:
    precision = F.col("tp") / (F.col("tp") + F.col("fp"))
    recall = F.when(F.col("P") > 0, F.col("tp") / F.col("P")).otherwise(F.lit(1.0))
    pts = steps.select(*keys, F.col("asc").cast("int").alias("point"),
                       F.col("score").alias("threshold"),
                       recall.alias("recall"), precision.cast("double").alias("precision"),
                       "P", "m")
    return pts


def pr_curve_from_steps(steps: DataFrame, keys=GROUP) -> DataFrame:
    pts = _pr_points(steps, keys)
    ends = (steps.groupBy(*keys).agg(F.first("m").alias("m"))
            .select(*keys, F.col("m").cast("int").alias("point"),
                    F.lit(None).cast("double").alias("threshold"),
                    F.lit(0.0).alias("recall"), F.lit(1.0).alias("precision")))
    return pts.drop("P", "m").unionByName(ends)


def pr_curve(preds: DataFrame, keys=GROUP) -> DataFrame:
    """Precision-recall points: one per distinct score ascending, then (0, 1)."""
    return pr_curve_from_steps(score_steps(preds, keys), keys)


def pr_auc_from_steps(steps: DataFrame, keys=GROUP) -> DataFrame:
    """Trapezoid area under the precision-recall points (not average precision)."""
    pts = pr_curve_from_steps(steps, keys)
    nxt = pts.select(*keys, (F.col("point") - 1).alias("point"),
                     F.col("recall").alias("r2"), F.col("precision").alias("p2"))
    seg = F.abs(F.col("recall") - F.col("r2")) * (F.col("precision") + F.col("p2")) / 2
    has_pos = steps.groupBy(*keys).agg((F.first("P") > 0).alias("_pos"))
    area = pts.join(nxt, keys + ["point"]).groupBy(*keys).agg(F.sum(seg).alias("_a"))
    return (has_pos.join(area, keys, "left")
            .select(*keys, F.when(F.col("_pos"), F.coalesce(F.col("_a"), F.lit(0.0)))
                    .cast("double").alias("pr_auc")))


def pr_auc(preds: DataFrame, keys=GROUP) -> DataFrame:
    return pr_auc_from_steps(score_steps(preds, keys), keys)


def roc_curve_from_steps(steps: DataFrame, keys=GROUP) -> DataFrame:
    """ROC points from (0, 0) by descending score, collinear inner points dropped.

    Of the points of distinct scores, the first and the last are always kept;
    (0, 0) goes in front of what is left.  An inner point is dropped when
    the fp and tp steps into it equal the steps out of it (zero second
    difference).  Equal steps are found with a join on the neighbouring
    position, then the kept points are renumbered by a second exact rank.
    """
    # the next point in descending order is the one just below in score
    lower = steps.select(*keys, (F.col("asc") + 1).alias("asc"),
                         F.col("pos").alias("_pos_lo"), F.col("neg").alias("_neg_lo"))
    joined = steps.join(lower, keys + ["asc"], "left")
    is_first = (F.col("tp") == F.col("pos")) & (F.col("fp") == F.col("neg"))
    keep = ((F.col("asc") == 0) | is_first
            | (F.col("pos") != F.col("_pos_lo")) | (F.col("neg") != F.col("_neg_lo")))
    kept = joined.where(keep)
    numbered = rank_within(kept, keys, [F.col("score").desc()], rank_col="_k")
    fpr = F.when(F.col("N") > 0, F.col("fp") / F.col("N"))
    tpr = F.when(F.col("P") > 0, F.col("tp") / F.col("P"))
    pts = numbered.select(*keys, (F.col("_k") + 1).cast("int").alias("point"),
                          F.col("score").alias("threshold"),
                          fpr.cast("double").alias("fpr"), tpr.cast("double").alias("tpr"))
    origin = (steps.groupBy(*keys).agg(F.first("P").alias("P"), F.first("N").alias("N"))
              .select(*keys, F.lit(0).alias("point"),
                      F.lit(float("inf")).alias("threshold"),
                      F.when(F.col("N") > 0, F.lit(0.0)).alias("fpr"),
                      F.when(F.col("P") > 0, F.lit(0.0)).alias("tpr")))
    return pts.unionByName(origin)


def roc_curve(preds: DataFrame, keys=GROUP) -> DataFrame:
    return roc_curve_from_steps(score_steps(preds, keys), keys)


def evaluate(preds: DataFrame, keys=GROUP) -> DataFrame:
    """All scalar metrics per group in one table."""
    m = _with_class_metrics(confusion_counts(preds, keys))
    acc = (F.col("tp") + F.col("tn")) / F.col("rows")
    bal_n1 = F.col("tp") + F.col("fn")
    bal_n0 = F.col("tn") + F.col("fp")
    present = (bal_n1 > 0).cast("int") + (bal_n0 > 0).cast("int")
    bal = (F.coalesce(F.try_divide(F.col("tp").cast("double"), bal_n1), F.lit(0.0))
           + F.coalesce(F.try_divide(F.col("tn").cast("double"), bal_n0), F.lit(0.0))) / present
    scalars = m.select(*keys, F.col("rows").cast("bigint"), acc.cast("double").alias("accuracy"),
                       bal.cast("double").alias("balanced_accuracy"),
                       "macro_precision", "macro_recall", "macro_f1",
                       "weighted_precision", "weighted_recall", "weighted_f1")
    steps = score_steps(preds, keys)
    return (scalars.join(roc_auc_from_steps(steps, keys), keys, "left")
            .join(pr_auc_from_steps(steps, keys), keys, "left"))


def comparator_report(counts: DataFrame) -> DataFrame:
    """Full report of a published confusion matrix (tp, fn, fp, tn)."""
    tp, fn, fp, tn = (F.col(c) for c in ("tp", "fn", "fp", "tn"))
    p1, r1, f1 = _class_stats(tp, fp, fn)
    p0, r0, f0 = _class_stats(tn, fn, fp)
    s1, s0 = tp + fn, tn + fp
    total = tp + fn + fp + tn
    return counts.select(
        "count_id", "comparator", "cohort",
        ratio_or_zero(tp + tn, total).alias("accuracy"),
        p0.alias("precision_0"), r0.alias("recall_0"), f0.alias("f1_0"),
        p1.alias("precision_1"), r1.alias("recall_1"), f1.alias("f1_1"),
        ((p0 + p1) / 2).alias("macro_precision"), ((r0 + r1) / 2).alias("macro_recall"),
        ((f0 + f1) / 2).alias("macro_f1"),
        ratio_or_zero(s0 * p0 + s1 * p1, total).alias("weighted_precision"),
        ratio_or_zero(s0 * r0 + s1 * r1, total).alias("weighted_recall"),
        ratio_or_zero(s0 * f0 + s1 * f1, total).alias("weighted_f1"),
        total.cast("bigint").alias("support"))


def report_text(report: DataFrame, name_col: str = "comparator") -> DataFrame:
    """Render report rows in the text layout of the study's model reports.

    ``report`` holds the columns of ``comparator_report`` plus the class
    supports ``_s0`` and ``_s1``.  One (name, body) row per report; the body
    holds a test section with class lines, accuracy and the two means.
    """
    def line(prefix, p, r, f, s):
        return F.format_string(
            prefix + ": {'precision': %s, 'recall': %s, 'f1-score': %s, 'support': %s}",
            F.col(p).cast("string"), F.col(r).cast("string"), F.col(f).cast("string"), s)
    body = F.concat_ws(
        "\n",
        F.format_string("%s - test - Accuracy: %s", F.col(name_col), F.col("accuracy").cast("string")),
        F.lit("Classification Report:"),
        line("0", "precision_0", "recall_0", "f1_0", F.col("_s0").cast("string")),
        line("1", "precision_1", "recall_1", "f1_1", F.col("_s1").cast("string")),
        F.concat(F.lit("accuracy: "), F.col("accuracy").cast("string")),
        line("macro avg", "macro_precision", "macro_recall", "macro_f1",
             F.col("support").cast("string")),
        line("weighted avg", "weighted_precision", "weighted_recall", "weighted_f1",
             F.col("support").cast("string")),
        F.lit(""))
    return report.select(name_col, body.alias("body"))


def confusion_cells(reports: DataFrame, keys=("run", "dataset", "model", "split")) -> DataFrame:
    """The four confusion cells recovered from per-class recall and support.

    TN and TP are recall x support rounded half away from zero; FP and FN
    are the rest of each class.  share is each cell's percentage of the four.
    """
    keys = list(keys)
    ok = reports.where(F.col("recall_0").isNotNull() & F.col("recall_1").isNotNull()
                       & F.col("support_0").isNotNull() & F.col("support_1").isNotNull())
    tn = F.round(F.col("recall_0") * F.col("support_0"), 0)
    tp = F.round(F.col("recall_1") * F.col("support_1"), 0)
    cells = ok.select(*keys, tn.alias("tn"), tp.alias("tp"),
                      (F.col("support_0") - tn).alias("fp"),
                      (F.col("support_1") - tp).alias("fn"))
    arr = F.array(*[F.struct(F.lit(lab).alias("label"), F.lit(pred).alias("prediction"),
                             F.col(c).cast("bigint").alias("n"))
                    for lab, pred, c in ((0, 0, "tn"), (0, 1, "fp"), (1, 0, "fn"), (1, 1, "tp"))])
    total = F.col("tn") + F.col("tp") + F.col("fp") + F.col("fn")
    out = cells.select(*keys, total.alias("_total"), F.inline(arr))
    return out.select(*keys, "label", "prediction", "n",
                      F.when(F.col("_total") != 0, F.lit(100.0) * F.col("n") / F.col("_total"))
                      .alias("share"))


# ----- the same results in SQL, for checking against another engine -----

_COUNTS_SQL = """
SELECT run_id, dataset, model, split, count(*) AS rows,
       count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
       count(*) FILTER (WHERE label = 1 AND prediction <> 1) AS fn,
       count(*) FILTER (WHERE label <> 1 AND prediction = 1) AS fp,
       count(*) FILTER (WHERE label <> 1 AND prediction <> 1) AS tn
FROM model_predictions GROUP BY ALL
"""

ACCURACY_BY_MODEL_SQL = """
SELECT run_id, dataset, model, split, count(*) AS rows,
       count(*) FILTER (WHERE prediction = label) AS correct,
       count(*) FILTER (WHERE prediction = label) / count(*) AS accuracy
FROM model_predictions GROUP BY ALL
"""

BALANCED_ACCURACY_SQL = """
SELECT run_id, dataset, model, split, avg(recall) AS balanced_accuracy FROM (
  SELECT run_id, dataset, model, split, label,
         count(*) FILTER (WHERE prediction = label) / count(*) AS recall
  FROM model_predictions GROUP BY ALL) GROUP BY ALL
"""

CLASS_REPORT_SQL = f"""
WITH c AS ({_COUNTS_SQL}),
k AS (
  SELECT run_id, dataset, model, split, rows, '0' AS class, tn AS t, fn AS f_p, fp AS f_n,
         tn + fp AS support, (tn + fp + fn) > 0 AS present FROM c
  UNION ALL
  SELECT run_id, dataset, model, split, rows, '1', tp, fp, fn, tp + fn, (tp + fn + fp) > 0 FROM c
),
m AS (
  SELECT *, coalesce(t / nullif(t + f_p, 0), 0) AS precision,
            coalesce(t / nullif(t + f_n, 0), 0) AS recall FROM k WHERE present
),
m2 AS (SELECT *, coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1 FROM m)
SELECT run_id, dataset, model, split, class, precision, recall, f1, support FROM m2
UNION ALL
SELECT run_id, dataset, model, split, 'macro avg', avg(precision), avg(recall), avg(f1), any_value(rows)
FROM m2 GROUP BY ALL
UNION ALL
SELECT run_id, dataset, model, split, 'weighted avg',
       coalesce(sum(support * precision) / nullif(sum(support), 0), 0),
       coalesce(sum(support * recall) / nullif(sum(support), 0), 0),
       coalesce(sum(support * f1) / nullif(sum(support), 0), 0), any_value(rows)
FROM m2 GROUP BY ALL
"""

_STEPS_SQL = """
WITH b AS (
  SELECT run_id, dataset, model, split, score,
         count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label <> 1) AS neg
  FROM model_predictions GROUP BY ALL
)
SELECT *,
  sum(pos) OVER (PARTITION BY run_id, dataset, model, split ORDER BY score DESC) AS tp,
  sum(neg) OVER (PARTITION BY run_id, dataset, model, split ORDER BY score DESC) AS fp,
  sum(pos) OVER (PARTITION BY run_id, dataset, model, split) AS P,
  sum(neg) OVER (PARTITION BY run_id, dataset, model, split) AS N,
  row_number() OVER (PARTITION BY run_id, dataset, model, split ORDER BY score) - 1 AS asc_pos,
  count(*) OVER (PARTITION BY run_id, dataset, model, split) AS m
FROM b
"""

ROC_AUC_SQL = f"""
SELECT run_id, dataset, model, split,
       CASE WHEN any_value(P) > 0 AND any_value(N) > 0
            THEN sum(neg * (tp - pos + 0.5 * pos)) / (any_value(P) * any_value(N)) END AS roc_auc
FROM ({_STEPS_SQL}) GROUP BY ALL
"""

PR_CURVE_SQL = f"""
SELECT run_id, dataset, model, split, CAST(asc_pos AS INTEGER) AS point, score AS threshold,
       CASE WHEN P > 0 THEN tp / P ELSE 1.0 END AS recall, tp / (tp + fp) AS precision
FROM ({_STEPS_SQL})
UNION ALL
SELECT DISTINCT run_id, dataset, model, split, CAST(m AS INTEGER), NULL, 0.0, 1.0 FROM ({_STEPS_SQL})
"""

PR_AUC_SQL = f"""
WITH p AS ({PR_CURVE_SQL}),
s AS (
  SELECT *, lead(recall) OVER w AS r2, lead(precision) OVER w AS p2
  FROM p WINDOW w AS (PARTITION BY run_id, dataset, model, split ORDER BY point)
),
g AS (SELECT DISTINCT run_id, dataset, model, split, P FROM ({_STEPS_SQL}))
SELECT run_id, dataset, model, split,
       CASE WHEN any_value(g.P) > 0 THEN coalesce(sum(abs(recall - r2) * (precision + p2) / 2), 0) END
         AS pr_auc
FROM s JOIN g USING (run_id, dataset, model, split) GROUP BY ALL
"""

ROC_CURVE_SQL = f"""
WITH s AS ({_STEPS_SQL}),
q AS (
  SELECT *, lead(pos) OVER w AS pos_next, lead(neg) OVER w AS neg_next
  FROM s WINDOW w AS (PARTITION BY run_id, dataset, model, split ORDER BY score DESC)
),
k AS (
  SELECT * FROM q WHERE pos_next IS NULL OR pos <> pos_next OR neg <> neg_next
     OR (tp = pos AND fp = neg)
)
SELECT run_id, dataset, model, split,
       CAST(row_number() OVER (PARTITION BY run_id, dataset, model, split ORDER BY score DESC)
            AS INTEGER) AS point,
       score AS threshold,
       CASE WHEN N > 0 THEN fp / N END AS fpr, CASE WHEN P > 0 THEN tp / P END AS tpr
FROM k
UNION ALL
SELECT DISTINCT run_id, dataset, model, split, 0, 'Infinity'::DOUBLE,
       CASE WHEN N > 0 THEN 0.0 END, CASE WHEN P > 0 THEN 0.0 END
FROM s
"""

COMPARATOR_REPORT_SQL = """
WITH c AS (
  SELECT *, tp + fn AS s1, tn + fp AS s0, tp + fn + fp + tn AS total,
         coalesce(tp / nullif(tp + fp, 0), 0) AS p1, coalesce(tp / nullif(tp + fn, 0), 0) AS r1,
         coalesce(tn / nullif(tn + fn, 0), 0) AS p0, coalesce(tn / nullif(tn + fp, 0), 0) AS r0
  FROM published_counts
), f AS (
  SELECT *, coalesce(2 * p1 * r1 / nullif(p1 + r1, 0), 0) AS f1,
            coalesce(2 * p0 * r0 / nullif(p0 + r0, 0), 0) AS f0 FROM c
)
SELECT count_id, comparator, cohort, coalesce((tp + tn) / nullif(total, 0), 0) AS accuracy,
       p0 AS precision_0, r0 AS recall_0, f0 AS f1_0, p1 AS precision_1, r1 AS recall_1, f1 AS f1_1,
       (p0 + p1) / 2 AS macro_precision, (r0 + r1) / 2 AS macro_recall, (f0 + f1) / 2 AS macro_f1,
       coalesce((s0 * p0 + s1 * p1) / nullif(total, 0), 0) AS weighted_precision,
       coalesce((s0 * r0 + s1 * r1) / nullif(total, 0), 0) AS weighted_recall,
       coalesce((s0 * f0 + s1 * f1) / nullif(total, 0), 0) AS weighted_f1,
       total AS support
FROM f
"""
