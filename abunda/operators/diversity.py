"""Richness, diversity and the dominant clade of profiles at every taxonomic rank."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from abunda.operators.profiles import CURRENT_PROFILES_SQL

RANKS = ["k", "p", "c", "o", "f", "g", "s"]


def clades(taxa: DataFrame) -> DataFrame:
    """(taxon, rank, clade): every taxon cut off after its first part of each rank.

    A taxon without a part of a rank is a clade of its own there.
    """
    def cut(rank: str):
        found = F.regexp_extract("taxon", rf"^((?:[^|]*\|)*?{rank}__[^|]*)", 1)
        return F.struct(F.lit(rank).alias("rank"), F.when(found != "", found).otherwise(F.col("taxon")).alias("clade"))

    return taxa.select("taxon").distinct().select("taxon", F.inline(F.array(*map(cut, RANKS))))


def diversity_by_rank(current: DataFrame, taxa: DataFrame) -> DataFrame:
    """Per sample and rank: clades present, Shannon diversity of their shares, and
    the first clade in byte order among those of the largest share.

    ``taxa`` holds at least the taxa of ``current``, repeats allowed.  Shares are relative to the sample's total, so fractions and percentages
    compare alike.  The clades of one sample, a short list, are weighed together.
    Every row counts at seven ranks, so the rows of a sample are brought together
    before they multiply, and the clades, a dictionary of the taxa, are broadcast.
    """
    sums = (current.join(F.broadcast(clades(taxa)), "taxon").groupBy("sample_id", "rank", "clade")
            .agg(F.sum("rel_abundance").alias("amount")))
    lists = sums.groupBy("sample_id", "rank").agg(F.sum("amount").alias("total"), F.collect_list(F.struct("clade", "amount")).alias("parts"))
    shares = lists.withColumn("parts", F.transform("parts", lambda p: F.struct(p["clade"].alias("clade"), (p["amount"] / F.col("total")).alias("share"))))
    top = F.array_max(F.transform("parts", lambda p: p["share"]))
    entropy = -F.aggregate("parts", F.lit(0.0), lambda a, p: a + p["share"] * F.log(p["share"]))
    first = F.array_min(F.transform(F.filter("parts", lambda p: p["share"] >= F.col("top_share") - 1e-9), lambda p: p["clade"]))
    return (shares.withColumn("top_share", top).withColumn("entropy", entropy)
            .select("sample_id", "rank", F.size("parts").cast("long").alias("clades"),
                    F.when(F.col("entropy") < 1e-9, 0.0).otherwise(F.col("entropy")).alias("shannon"), first.alias("top_clade"), "top_share"))


DIVERSITY_SQL = f"""
WITH c AS ({CURRENT_PROFILES_SQL}),
r AS ({" UNION ALL ".join(
    f"SELECT sample_id, '{r}' AS rank, coalesce(nullif(regexp_extract(taxon, '^(([^|]*[|])*?{r}__[^|]*)', 1), ''), taxon) AS clade, rel_abundance FROM c"
    for r in RANKS)}),
a AS (SELECT sample_id, rank, clade, sum(rel_abundance) AS amount FROM r GROUP BY sample_id, rank, clade),
s AS (SELECT *, amount / sum(amount) OVER (PARTITION BY sample_id, rank) AS share FROM a),
m AS (SELECT *, max(share) OVER (PARTITION BY sample_id, rank) AS top_share FROM s)
SELECT sample_id, rank, count(*) AS clades, CASE WHEN -sum(share * ln(share)) < 1e-9 THEN 0 ELSE -sum(share * ln(share)) END AS shannon,
       min(clade) FILTER (share >= top_share - 1e-9) AS top_clade, any_value(top_share) AS top_share
FROM m GROUP BY sample_id, rank
"""
