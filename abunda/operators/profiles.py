"""Delivered profile rows -> each sample's current, valid profile.

A profile is delivered as long rows (sample_id, taxon, rel_abundance,
released_at, loaded_at).  A sample may be re-released; the latest release
replaces every earlier row of that sample, whatever order the rows arrived
in.  Exact repeats count once.  Within the current release a value is valid
when it is a positive number; a (sample, taxon) delivered twice with
different values is a conflict and both rows are dropped.

Plan: copies collapse map-side before anything is shuffled.  Delivered rows
are reduced per (sample_id, taxon, released_at) with a partial aggregate, so
the exchange carries at most one row per such triple from each task, and a
sample delivered many times is spread over tasks by taxon.  A second exchange
brings the distinct rows of a sample together, where its latest release is
found.  The result stays clustered and sorted by sample_id, so later steps per
sample need no exchange of their own.  Lineages and study names are long texts
that repeat in every row; both exchanges carry their hashes, and the texts are
looked up at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PROFILE_COLUMNS = ["sample_id", "taxon", "study_name", "rel_abundance", "released_at"]
REJECT_REASONS = ("null_value", "nan_value", "negative_value", "conflicting_repeat")


def _keep_latest(rows: DataFrame) -> DataFrame:
    """Rows of ``rows`` whose released_at is their sample's latest."""
    latest = rows.groupBy("sample_id").agg(F.max("released_at").alias("released_at"))
    return rows.join(latest, ["sample_id", "released_at"], "left_semi")


def latest_release_rows(profile_counts: DataFrame) -> DataFrame:
    """Distinct rows of each sample's latest release (invalid values kept)."""
    distinct = profile_counts.select(*PROFILE_COLUMNS).dropDuplicates(PROFILE_COLUMNS)
    return _keep_latest(distinct).select(*PROFILE_COLUMNS)


def _pair_state(rows: DataFrame) -> DataFrame:
    """Reduce rows to one per (sample_id, taxon, released_at): its value range.
    Exact copies agree on it, so they count once without a separate distinct.

    A null counts as minus infinity: it is as invalid as any negative value, and
    contradicts a value delivered beside it.  Taxon and study travel as numbers;
    ``_with_texts`` turns them back into their names."""
    v = F.coalesce("rel_abundance", F.lit(float("-inf")))
    return (rows.groupBy("sample_id", F.xxhash64("taxon").alias("_taxon"), "released_at")
            .agg(F.min(v).alias("_lo"), F.max(v).alias("rel_abundance"),
                 F.max(F.xxhash64("study_name")).alias("_study")))


def _with_texts(rows: DataFrame, profile_counts: DataFrame, names: tuple[str, ...]) -> DataFrame:
    """Add the ``names`` asked for, taxon or study_name, from ``_taxon`` and ``_study``.

    The distinct names are a short dictionary, whatever the number of rows, so
    they are broadcast: joined by key, all rows of a study would meet in one task."""
    for name in names:
        number = "_taxon" if name == "taxon" else "_study"
        texts = profile_counts.select(name).distinct().withColumn(number, F.xxhash64(name))
        rows = rows.join(F.broadcast(texts), number)
    return rows


def _conflict(lo, hi, any_null, any_value):
    return (lo != hi) | (any_null & any_value)


def current_profiles(profile_counts: DataFrame, columns: list[str] = PROFILE_COLUMNS) -> DataFrame:
    """One row per (sample_id, taxon) of each sample's current valid profile.

    Values are kept as delivered (never rescaled); zero means absent.  What is
    not among ``columns`` is not shuffled either.
    """
    latest = F.max("released_at").over(Window.partitionBy("sample_id"))
    pairs = (_pair_state(profile_counts.where(F.col("sample_id").isNotNull()))
             .withColumn("_latest", latest).where(F.col("released_at") == F.col("_latest")))
    v = F.col("rel_abundance")
    valid = pairs.where((F.col("_lo") == v) & (v > 0) & ~F.isnan(v))
    names = tuple(c for c in ("taxon", "study_name") if c in columns)
    return _with_texts(valid, profile_counts, names).select(*columns)


def profile_rejections(profile_counts: DataFrame, sample_meta: DataFrame) -> DataFrame:
    """Rows and samples that fail validation, one reason each.

    Row reasons (first that applies): null_value, nan_value, negative_value,
    conflicting_repeat.  Sample reasons (taxon null): no_metadata, else
    fraction_scale when the valid values sum to at most 1.5, a profile
    delivered as fractions rather than percent.
    """
    rows = latest_release_rows(profile_counts)
    pair = Window.partitionBy("sample_id", "taxon")
    v = F.col("rel_abundance")
    conflict = _conflict(F.min(v).over(pair), F.max(v).over(pair),
                         F.max(v.isNull()).over(pair), F.count(v).over(pair) > 0)
    reason = (F.when(v.isNull(), "null_value")
              .when(F.isnan(v), "nan_value")
              .when(v < 0, "negative_value")
              .when(conflict, "conflicting_repeat"))
    flagged = rows.withColumn("reason", reason)
    row_rejects = flagged.where(F.col("reason").isNotNull()).select(
        "sample_id", "taxon", "rel_abundance", "reason")

    sample_sums = (flagged.groupBy("sample_id")
                   .agg(F.sum(F.when(F.col("reason").isNull(), v)).alias("_valid_sum")))
    known = sample_meta.select("sample_id").distinct()
    sample_rejects = (sample_sums.join(known.withColumn("_known", F.lit(True)),
                                       "sample_id", "left")
                      .withColumn("reason",
                                  F.when(F.col("_known").isNull(), "no_metadata")
                                  .when(F.col("_valid_sum") <= 1.5, "fraction_scale"))
                      .where(F.col("reason").isNotNull())
                      .select("sample_id", F.lit(None).cast("string").alias("taxon"),
                              F.lit(None).cast("double").alias("rel_abundance"), "reason"))
    return row_rejects.unionByName(sample_rejects)


def quarantine_profiles(profile_counts: DataFrame, sample_meta: DataFrame,
                        quarantine_path: str) -> DataFrame:
    """Write the rejected rows and samples to ``quarantine_path`` (Parquet,
    partitioned by reason) and return the current valid profiles, so that no
    invalid value reaches the features."""
    (profile_rejections(profile_counts, sample_meta)
     .write.mode("overwrite").partitionBy("reason").parquet(quarantine_path))
    return current_profiles(profile_counts)


CURRENT_PROFILES_SQL = """
WITH d AS (
  SELECT DISTINCT sample_id, taxon, study_name, rel_abundance, released_at FROM profile_counts
), l AS (
  SELECT * FROM d QUALIFY released_at = max(released_at) OVER (PARTITION BY sample_id)
)
SELECT sample_id, taxon, max(study_name) AS study_name, max(rel_abundance) AS rel_abundance,
       max(released_at) AS released_at
FROM l
GROUP BY sample_id, taxon
HAVING count(*) = count(DISTINCT rel_abundance) AND count(*) = 1
   AND max(rel_abundance) > 0 AND NOT isnan(max(rel_abundance))
"""

PROFILE_REJECTIONS_SQL = """
WITH d AS (
  SELECT DISTINCT sample_id, taxon, study_name, rel_abundance, released_at FROM profile_counts
), l AS (
  SELECT * FROM d QUALIFY released_at = max(released_at) OVER (PARTITION BY sample_id)
), f AS (
  SELECT *, CASE
      WHEN rel_abundance IS NULL THEN 'null_value'
      WHEN isnan(rel_abundance) THEN 'nan_value'
      WHEN rel_abundance < 0 THEN 'negative_value'
      WHEN count(*) OVER (PARTITION BY sample_id, taxon) > 1 THEN 'conflicting_repeat'
    END AS reason
  FROM l
), s AS (
  SELECT sample_id, sum(CASE WHEN reason IS NULL THEN rel_abundance END) AS valid_sum
  FROM f GROUP BY sample_id
)
SELECT sample_id, taxon, rel_abundance, reason FROM f WHERE reason IS NOT NULL
UNION ALL
SELECT sample_id, NULL, NULL,
       CASE WHEN sample_id NOT IN (SELECT sample_id FROM sample_meta) THEN 'no_metadata'
            ELSE 'fraction_scale' END
FROM s
WHERE sample_id NOT IN (SELECT sample_id FROM sample_meta) OR valid_sum <= 1.5
"""
