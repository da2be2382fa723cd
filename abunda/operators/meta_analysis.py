"""Taxa that differ between healthy and other samples in the same way across studies."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from abunda.operators.cohort import LABELED_COHORT_SQL
from abunda.operators.differential import step_up, two_sided_p
from abunda.operators.features import clr_long
from abunda.operators.profiles import CURRENT_PROFILES_SQL
from abunda.session import store


def study_differences(rows: DataFrame, cohort: DataFrame) -> DataFrame:
    """Per taxon and study: ``d``, the mean log-ratio of healthy samples less that
    of the others, and ``v``, the variance of that difference.

    A sample without a taxon has the log-ratio its other taxa imply.  Such values
    enter through sums per study and label, so absent taxa never become rows of
    samples.  Only studies with two samples of each label count.
    """
    ratios = clr_long(rows).join(cohort.select("sample_id", "study_name", "healthy"), "sample_id")
    zeros = ratios.groupBy("sample_id", "study_name", "healthy").agg(F.first("zero_clr").alias("z"))
    groups = zeros.groupBy("study_name", "healthy").agg(
        F.count("*").alias("n"), F.avg("z").alias("mean_z"), (F.var_pop("z") * F.count("*")).alias("square_z"))
    both = (groups.where("n > 1").groupBy("study_name").agg(F.count("*").alias("labels")).where("labels = 2")
            .join(groups, "study_name").drop("labels"))
    # Values are taken from the mean of the absent ones, to keep sums of squares small.
    x, z = F.col("clr") - F.col("mean_z"), F.col("zero_clr") - F.col("mean_z")
    present = (ratios.join(both, ["study_name", "healthy"]).groupBy("study_name", "healthy", "taxon")
               .agg(F.sum(x - z).alias("more"), F.sum(x * x - z * z).alias("more_square")))
    studies = [r["study_name"] for r in both.select("study_name").distinct().collect()]
    grid = rows.select("taxon").distinct().withColumn("study_name", F.explode(F.array(*map(F.lit, studies)) if studies else F.array().cast("array<string>")))
    stats = (grid.join(both, "study_name").join(present, ["study_name", "healthy", "taxon"], "left").fillna(0.0, ["more", "more_square"])
             .select("taxon", "study_name", "healthy", "n", (F.col("mean_z") + F.col("more") / F.col("n")).alias("mean"),
                     ((F.col("square_z") + F.col("more_square") - F.col("more") * F.col("more") / F.col("n")) / (F.col("n") - 1)).alias("var")))
    one = F.col("healthy") == 1
    sign = F.when(one, 1.0).otherwise(-1.0)
    return stats.groupBy("taxon", "study_name").agg(F.sum(sign * F.col("mean")).alias("d"), F.sum(F.col("var") / F.col("n")).alias("v"))


def random_effects(d: np.ndarray, v: np.ndarray) -> tuple[float, float, float]:
    """Effect, standard error and variance between studies, from the studies'
    differences ``d`` and their variances ``v``."""
    u = 1 / v
    q = (u * (d - (u * d).sum() / u.sum()) ** 2).sum()
    tau2 = max(0.0, (q - len(d) + 1) / (u.sum() - (u ** 2).sum() / u.sum())) if len(d) > 1 else 0.0
    r = 1 / (v + tau2)
    return (r * d).sum() / r.sum(), 1 / np.sqrt(r.sum()), tau2


def taxon_meta_analysis(rows: DataFrame, cohort: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Random-effects summary of every taxon's difference over the studies.

    Studies weigh by the inverse of their variance plus ``tau2``, the variance
    between studies, so that no single large study decides.  Studies without
    variance are left out for a taxon.
    """
    @pandas_udf("effect double, std_error double, tau2 double")
    def combined(differences: pd.Series, variances: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([random_effects(d, v) for d, v in zip(differences, variances)], columns=["effect", "std_error", "tau2"])

    lists = (study_differences(rows, cohort).where("v >= 1e-12").groupBy("taxon")
             .agg(F.collect_list(F.struct("d", "v")).alias("s")))
    result = store(lists.select("taxon", F.size("s").cast("long").alias("studies"), combined("s.d", "s.v").alias("c"))
                   .select("taxon", "studies", "c.*"), "meta-analysis")
    tested = result.withColumn("_z", F.col("effect") / F.col("std_error")).withColumn("_p", two_sided_p("_z"))
    return step_up(tested, "_p", "taxon", alpha).drop("_z", "_p")


# All columns but ``significant``, which needs the normal distribution.
META_ANALYSIS_SQL = f"""
WITH s AS ({LABELED_COHORT_SQL}),
r AS (SELECT * FROM ({CURRENT_PROFILES_SQL}) WHERE sample_id IN (SELECT sample_id FROM s)),
x AS (SELECT sample_id, study_name, healthy, taxon, ln(coalesce(rel_abundance, 0) + 1e-6) AS v
      FROM (SELECT sample_id, study_name, healthy FROM s) CROSS JOIN (SELECT DISTINCT taxon FROM r)
      LEFT JOIN (SELECT sample_id, taxon, rel_abundance FROM r) USING (sample_id, taxon)),
c AS (SELECT *, v - avg(v) OVER (PARTITION BY sample_id) AS clr FROM x),
g AS (SELECT taxon, study_name, healthy, avg(clr) AS m, var_samp(clr) / count(*) AS v FROM c GROUP BY ALL HAVING count(*) > 1),
d AS (SELECT taxon, a.m - b.m AS d, a.v + b.v AS v FROM g a JOIN g b USING (taxon, study_name) WHERE a.healthy = 1 AND b.healthy = 0 AND a.v + b.v >= 1e-12),
f AS (SELECT *, sum(d / v) OVER t / sum(1 / v) OVER t AS m FROM d WINDOW t AS (PARTITION BY taxon)),
q AS (SELECT taxon, CASE WHEN count(*) = 1 THEN 0 ELSE greatest(0, (sum((d - m) ** 2 / v) - count(*) + 1) / (sum(1 / v) - sum(1 / v ** 2) / sum(1 / v))) END AS tau2
      FROM f GROUP BY taxon)
SELECT taxon, count(*) AS studies, sum(d / (v + tau2)) / sum(1 / (v + tau2)) AS effect, 1 / sqrt(sum(1 / (v + tau2))) AS std_error, any_value(tau2) AS tau2
FROM d JOIN q USING (taxon) GROUP BY taxon
"""
