"""Taxa whose abundance differs between healthy and other samples.

A taxon is compared by ranks: how often does a healthy sample hold more of it
than another sample?  Profiles stay sparse.  All samples without a taxon share
the value zero, so they form one group of ties whose size follows from counts,
and no row is ever made for them.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from abunda.operators.cohort import LABELED_COHORT_SQL
from abunda.operators.ordering import rank_within
from abunda.operators.profiles import CURRENT_PROFILES_SQL


def two_sided_p(z: str) -> Column:
    """Chance that a standard normal value lies at least as far from 0 as ``z``."""
    @pandas_udf("double")
    def chance(values: pd.Series) -> pd.Series:
        return values.map(lambda x: math.erfc(abs(x) / math.sqrt(2)), na_action="ignore")

    return chance(F.col(z))


def step_up(tests: DataFrame, p_value: str, key: str, alpha: float = 0.05) -> DataFrame:
    """Add ``significant``: Benjamini-Hochberg over all rows with a p-value.

    With m tests, the largest p-value that is at most alpha * rank / m sets the
    limit for all.  Null p-values take no part and stay null.
    """
    valid = tests.where(F.col(p_value).isNotNull())
    m = valid.count()
    ranked = rank_within(valid.select(key, p_value), [], [p_value, key], rank_col="_rank")
    limit = ranked.where(F.col(p_value) <= F.lit(alpha) * (F.col("_rank") + 1) / F.lit(m or 1)).agg(F.max(p_value)).first()[0]
    return tests.withColumn("significant", F.col(p_value) <= F.lit(-1.0 if limit is None else limit))


def rank_sums(rows: DataFrame, cohort: DataFrame) -> DataFrame:
    """Per taxon: prevalence in both classes, effect and z of the rank-sum test.

    ``rows`` are (sample_id, taxon, rel_abundance) with positive values,
    ``cohort`` is (sample_id, healthy).  ``effect`` is the share of (healthy,
    other) pairs in which the healthy sample holds more, ties counting half;
    ``z`` is its deviation from one half, with ties in the variance.
    Both are null if a class is empty.
    """
    sizes = cohort.agg(F.count_if(F.col("healthy") == 1).alias("n1"), F.count_if(F.col("healthy") != 1).alias("n0")).first()
    n1, n0 = sizes["n1"], sizes["n0"]
    n = float(n1 + n0)
    healthy = (F.col("healthy") == 1).cast("long")
    values = (rows.join(cohort.select("sample_id", "healthy"), "sample_id")
              .groupBy("taxon", "rel_abundance").agg(F.sum(healthy).alias("c1"), F.sum(1 - healthy).alias("c0")))
    ordered = rank_within(values, ["taxon"], ["rel_abundance"], sum_cols=["c0"])

    def ties(t):
        return t * t * t - t

    c1, c0 = F.col("c1").cast("double"), F.col("c0").cast("double")
    lower = F.col("cum_c0") - c0 / 2  # others below this value, but for those at zero
    sums = ordered.groupBy("taxon").agg(
        F.sum("c1").alias("p1"), F.sum("c0").alias("p0"), F.sum(c1 * lower).alias("above"),
        F.sum(ties(c1 + c0)).alias("ties"), F.max(c1 + c0).alias("largest"))
    z1, z0 = F.lit(float(n1)) - F.col("p1"), F.lit(float(n0)) - F.col("p0")
    pairs = float(n1) * n0
    wins = F.col("above") + F.col("p1") * z0 + z1 * z0 / 2
    all_ties = F.col("ties") + ties(z1 + z0)
    deviation = F.sqrt(F.lit(pairs / 12) * (n + 1 - all_ties / (n * (n - 1)))) if n > 1 else F.lit(0.0)
    constant = F.greatest(F.col("largest"), z1 + z0) == n
    effect = wins / pairs if pairs else F.lit(None).cast("double")
    out = sums.withColumn("effect", effect)
    z = F.when(F.col("effect").isNotNull(), F.when(constant, 0.0).otherwise((F.col("effect") - 0.5) * pairs / deviation))
    return out.select("taxon", F.try_divide(F.col("p1"), F.lit(n1)).alias("prevalence_1"),
                      F.try_divide(F.col("p0"), F.lit(n0)).alias("prevalence_0"), "effect", z.alias("z"))


def differential_taxa(rows: DataFrame, cohort: DataFrame, alpha: float = 0.05) -> DataFrame:
    """``rank_sums`` of every taxon, and whether it is significant among all of them."""
    tested = rank_sums(rows, cohort).withColumn("_p", two_sided_p("z"))
    return step_up(tested, "_p", "taxon", alpha).drop("_p")


# All columns but ``significant``, which needs the normal distribution.
RANK_SUMS_SQL = f"""
WITH s AS (SELECT sample_id, healthy FROM ({LABELED_COHORT_SQL})),
n AS (SELECT count(*) FILTER (healthy = 1) AS n1, count(*) FILTER (healthy = 0) AS n0, count(*) AS n FROM s),
r AS (SELECT taxon, rel_abundance AS v, healthy FROM ({CURRENT_PROFILES_SQL}) JOIN s USING (sample_id)),
t AS (SELECT taxon, n1 - count(*) FILTER (healthy = 1) AS z1, n0 - count(*) FILTER (healthy = 0) AS z0
      FROM r, n GROUP BY taxon, n1, n0),
v AS (SELECT taxon, v, count(*) FILTER (healthy = 1) AS c1, count(*) FILTER (healthy = 0) AS c0 FROM r GROUP BY taxon, v
      UNION ALL SELECT taxon, 0, z1, z0 FROM t),
c AS (SELECT *, sum(c0) OVER (PARTITION BY taxon ORDER BY v) - c0 / 2 AS lower FROM v),
g AS (SELECT taxon, sum(c1 * lower) AS wins, sum(CAST(c1 + c0 AS DOUBLE) ** 3 - (c1 + c0)) AS ties,
             sum(c1) FILTER (v > 0) AS p1, sum(c0) FILTER (v > 0) AS p0 FROM c GROUP BY taxon),
e AS (SELECT taxon, p1 / n1 AS prevalence_1, p0 / n0 AS prevalence_0, wins / (n1 * n0) AS effect, n1 * n0 AS pairs,
             sqrt(n1 * n0 / 12 * (n + 1 - ties / (n * (n - 1)))) AS s FROM g, n)
SELECT taxon, prevalence_1, prevalence_0, effect,
       CASE WHEN s = 0 THEN 0 ELSE (effect - 0.5) * pairs / s END AS z
FROM e
"""
