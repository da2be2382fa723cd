"""How much of the variation between profiles goes with study, condition or demographics.

Distances are those between centred log-ratios over all taxa.  With
u = ln(x + eps) - ln(eps), an absent taxon has u = 0, and centring takes off a
sample's mean of u.  So every squared length, of a sample or of a mean profile,
is sum(u^2) - sum(u)^2 / D over present taxa alone, and sums of squares come
from sparse rows: no vector over all taxa is ever built.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from abunda.operators.cohort import LABELED_COHORT_SQL
from abunda.operators.features import PSEUDOCOUNT
from abunda.operators.profiles import CURRENT_PROFILES_SQL

FACTORS = ["study_name", "study_condition", "country", "gender", "diet", "smoker", "ever_smoker", "alcohol", "healthy"]


def variation_by_factor(rows: DataFrame, cohort: DataFrame, factors=FACTORS, eps: float = PSEUDOCOUNT) -> DataFrame:
    """Per factor: its samples and levels, the share of variation between
    levels (``r2``) and the ratio of mean squares (``pseudo_f``).

    ``rows`` are the profiles (sample_id, taxon, rel_abundance) of the samples
    in ``cohort``.  Samples without a value of a factor do not count for it.  A
    result with a zero divisor is null.
    """
    d = float(max(1, rows.select("taxon").distinct().count()))
    levels = cohort.select("sample_id", F.explode(F.array(*[
        F.struct(F.lit(f).alias("factor"), F.col(f).cast("string").alias("level")) for f in factors])).alias("at")).select(
        "sample_id", "at.*").where(F.col("level").isNotNull())
    u = rows.select("sample_id", "taxon", F.log1p(F.col("rel_abundance") / eps).alias("u"))

    def squared(squares, total):
        return squares - total * total / d

    lengths = u.groupBy("sample_id").agg(squared(F.sum(F.col("u") * F.col("u")), F.sum("u")).alias("length"))
    own = levels.join(lengths, "sample_id").groupBy("factor", "level").agg(
        F.count("*").alias("n"), F.sum("length").alias("lengths"))
    sums = u.join(levels, "sample_id").groupBy("factor", "level", "taxon").agg(F.sum("u").alias("s"))
    of_level = sums.groupBy("factor", "level").agg(squared(F.sum(F.col("s") * F.col("s")), F.sum("s")).alias("sum_length"))
    of_all = (sums.groupBy("factor", "taxon").agg(F.sum("s").alias("s")).groupBy("factor")
              .agg(squared(F.sum(F.col("s") * F.col("s")), F.sum("s")).alias("sum_length")))
    parts = (own.join(of_level, ["factor", "level"]).groupBy("factor")
             .agg(F.sum("n").alias("samples"), F.count("*").alias("levels"), F.sum("lengths").alias("lengths"),
                  F.sum(F.col("sum_length") / F.col("n")).alias("between")))

    def rest(explained):
        """What ``explained`` leaves of all lengths; rounding errors count as nothing."""
        left = F.col("lengths") - explained
        return F.when(left > 1e-11 * F.col("lengths"), left).otherwise(0.0)

    out = (parts.join(of_all, "factor").withColumn("total", rest(F.col("sum_length") / F.col("samples")))
           .withColumn("within", rest(F.col("between"))))
    explained = F.try_divide(F.col("total") - F.col("within"), F.col("levels") - 1)
    return out.select("factor", "samples", "levels", (1 - F.try_divide("within", "total")).alias("r2"),
                      F.try_divide(explained, F.try_divide("within", F.col("samples") - F.col("levels"))).alias("pseudo_f"))


VARIATION_SQL = f"""
WITH s AS ({LABELED_COHORT_SQL}),
r AS (SELECT * FROM ({CURRENT_PROFILES_SQL}) WHERE sample_id IN (SELECT sample_id FROM s)),
x AS (SELECT sample_id, taxon, ln(coalesce(rel_abundance, 0) + 1e-6) AS v
      FROM (SELECT sample_id FROM s) CROSS JOIN (SELECT DISTINCT taxon FROM r) LEFT JOIN r USING (sample_id, taxon)),
c AS (SELECT sample_id, taxon, v - avg(v) OVER (PARTITION BY sample_id) AS clr FROM x),
f AS ({" UNION ALL ".join(f"SELECT sample_id, '{f}' AS factor, CAST({f} AS VARCHAR) AS level FROM s WHERE {f} IS NOT NULL" for f in FACTORS)}),
w AS (SELECT factor, sum(v) AS within FROM (
        SELECT factor, count(*) * var_pop(clr) AS v FROM f JOIN c USING (sample_id) GROUP BY factor, level, taxon) GROUP BY factor),
t AS (SELECT factor, sum(v) AS total FROM (
        SELECT factor, count(*) * var_pop(clr) AS v FROM f JOIN c USING (sample_id) GROUP BY factor, taxon) GROUP BY factor),
n AS (SELECT factor, count(*) AS samples, count(DISTINCT level) AS levels FROM f GROUP BY factor)
SELECT factor, samples, levels, 1 - within / nullif(total, 0) AS r2,
       (total - within) / nullif(levels - 1, 0) / nullif(within / nullif(samples - levels, 0), 0) AS pseudo_f
FROM n JOIN w USING (factor) JOIN t USING (factor)
"""
