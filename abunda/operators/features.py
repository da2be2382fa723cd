"""Feature building: taxon dictionary, panels, encodings, CLR, abundance filters.

Abundances stay long and sparse -- (sample_id, taxon, value), a missing row
meaning zero -- until a dataset needs dense vectors.  Dense vectors are
``array<double>`` in a fixed taxon order set by an explicit dictionary.
Only bounded state reaches the driver: category levels, a taxon count, a
mean and a deviation.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from abunda.functions import species_name
from abunda.operators.ordering import rank_within
from abunda.operators.cohort import LABELED_COHORT_SQL
from abunda.operators.profiles import CURRENT_PROFILES_SQL
from abunda.session import cut_lineage

PSEUDOCOUNT = 1e-6
ONE_HOT_COLUMNS = ["gender", "country", "diet", "smoker", "ever_smoker", "alcohol"]


def taxon_species(current: DataFrame) -> DataFrame:
    """(taxon, species) for every distinct taxon of the current profiles."""
    return (current.select("taxon").distinct()
            .select("taxon", species_name("taxon").alias("species")))


def index_taxa(taxa: DataFrame, col: str = "taxon", idx: str = "idx") -> DataFrame:
    """0-based position of each distinct value in ascending byte order."""
    return (rank_within(taxa.select(col).distinct(), [], [F.col(col)], rank_col=idx)
            .withColumn(idx, F.col(idx).cast("int")))


def taxon_dictionary(current: DataFrame, taxon_tree: DataFrame) -> DataFrame:
    """Every profiled taxon with its index, species and tree membership."""
    tree = taxon_tree.select(F.col("lineage").alias("taxon"),
                             F.col("taxon_id").alias("tree_id"))
    return (index_taxa(current)
            .join(tree, "taxon", "left")
            .select("taxon", "idx", species_name("taxon").alias("species"),
                    F.col("tree_id").isNotNull().alias("in_tree"), "tree_id"))


def scan_panel(panel_lines: DataFrame) -> DataFrame:
    """Clean species names of a panel file: trimmed, non-empty, distinct.

    ``first_line`` is the smallest line number that gives the name.
    """
    name = F.regexp_replace("line", r"^\s+|\s+$", "")
    return (panel_lines.select(name.alias("species"), "line_no")
            .where(F.col("species") != "")
            .groupBy("species").agg(F.min("line_no").alias("first_line")))


def read_panel_text(spark, path: str) -> DataFrame:
    """Read a panel text file (one name per line) as (line_no, line) rows."""
    lines = spark.read.text(path).withColumnRenamed("value", "line")
    return (rank_within(lines.withColumn("_pos", F.monotonically_increasing_id()), [],
                        [F.col("_pos")], rank_col="line_no")
            .select((F.col("line_no") + 1).alias("line_no"), "line"))


def panel_profiles(current: DataFrame, cohort: DataFrame, panel: DataFrame) -> DataFrame:
    """Current rows of cohort samples whose species is listed in the panel.

    Species are named once per taxon, not per row.  The panel, a short list of
    taxa, comes first: only its rows then have to meet the cohort.
    """
    listed = taxon_species(current).join(panel.select("species"), "species", "left_semi")
    return (current.join(F.broadcast(listed), "taxon")
            .join(cohort.select("sample_id"), "sample_id", "left_semi")
            .select("sample_id", "taxon", "species", "rel_abundance"))


def dense_vectors(rows: DataFrame, dictionary: DataFrame, samples: DataFrame,
                  size: int, value: str = "rel_abundance",
                  out: str = "features", fill=None) -> DataFrame:
    """One array of ``size`` doubles per sample of ``samples``.

    ``rows`` are long (sample_id, taxon, value); ``dictionary`` maps taxon to
    idx.  Entry i is the value of taxon i or 0; a sample without rows gets
    all zeros.  ``fill`` (a column of ``samples``) replaces 0 for absent
    entries.  Rows are collected per sample (one sample's profile, bounded
    by the dictionary size).
    """
    fill = F.lit(0.0) if fill is None else F.coalesce(fill, F.lit(0.0))
    entries = (rows.join(dictionary.select("taxon", "idx"), "taxon")
               .groupBy("sample_id")
               .agg(F.map_from_entries(F.collect_list(F.struct("idx", F.col(value).alias("v")))).alias("_m")))
    # the entries in order, each after as many fills as lie between it and the one before
    parts = F.array_sort(F.map_entries(F.coalesce("_m", F.create_map().cast("map<int,double>"))))
    spread = samples.join(entries, "sample_id", "left").withColumn("_e", parts).withColumn("_fill", fill)
    before = lambda i: F.when(i == 0, -1).otherwise(F.get("_e", i - 1)["key"])
    last = F.when(F.size("_e") == 0, -1).otherwise(F.get("_e", F.size("_e") - 1)["key"])
    filled = F.transform("_e", lambda e, i: F.concat(
        F.array_repeat("_fill", e["key"] - before(i) - 1), F.array(F.coalesce(e["value"], "_fill"))))
    vec = F.concat(F.flatten(filled), F.array_repeat("_fill", F.lit(size - 1) - last))
    return spread.withColumn(out, vec).drop("_m", "_e", "_fill")


def panel_feature_vectors(current: DataFrame, cohort: DataFrame, panel: DataFrame):
    """Dense panel vectors with labels, and the feature names.

    Returns (vectors, feature_names): vectors are (sample_id, healthy,
    features) for every cohort sample, names are (idx, taxon) in lineage order.
    """
    rows = panel_profiles(current, cohort, panel)
    names = index_taxa(rows)
    size = names.count()
    vectors = dense_vectors(rows, names, cohort.select("sample_id", "healthy"), size)
    return vectors.select("sample_id", "healthy", "features"), names.select("idx", "taxon")


def one_hot_levels(cohort: DataFrame, columns=ONE_HOT_COLUMNS) -> dict[str, list[str]]:
    """Sorted distinct non-null levels per column, first level dropped."""
    sets = cohort.agg(*[F.array_sort(F.collect_set(c)).alias(c) for c in columns]).first()
    return {c: list(sets[c])[1:] for c in columns}


def one_hot_features(cohort: DataFrame, levels: dict[str, list[str]]):
    """Feature columns '<col>_<level>' as a list of (name, int column)."""
    feats = []
    for c, lv in levels.items():
        for level in lv:
            feats.append((f"{c}_{level}",
                          F.coalesce((F.col(c) == F.lit(level)).cast("int"), F.lit(0))))
    return feats


def one_hot_demographics(cohort: DataFrame, columns=ONE_HOT_COLUMNS) -> DataFrame:
    """Long (sample_id, feature, value) one-hot rows; first level of each dropped."""
    feats = one_hot_features(cohort, one_hot_levels(cohort, columns))
    if not feats:
        return cohort.sparkSession.createDataFrame([], "sample_id string, feature string, value int")
    arr = F.array(*[F.struct(F.lit(n).alias("feature"), v.alias("value")) for n, v in feats])
    return cohort.select("sample_id", F.inline(arr))


def standardize(df: DataFrame, col: str = "age", out: str | None = None) -> DataFrame:
    """(x - mean) / population deviation over non-null rows; 0 if constant.

    Rows with a null value are dropped.
    """
    out = out or f"{col}_z"
    kept = df.where(F.col(col).isNotNull())
    stats = kept.agg(F.avg(col).alias("m"), F.stddev_pop(col).alias("s")).first()
    m, s = stats["m"], stats["s"]
    if m is None:
        return kept.withColumn(out, F.lit(None).cast("double"))
    z = F.lit(0.0) if not s else (F.col(col) - F.lit(m)) / F.lit(s)
    return kept.withColumn(out, z.cast("double"))


def clr_long(current: DataFrame, eps: float = PSEUDOCOUNT, dimension: int | None = None) -> DataFrame:
    """Centred log-ratio of long profiles over a dictionary of D taxa.

    With u = log1p(x / eps), ln(x + eps) - g = u - (sum of u over present
    taxa) / D, since absent taxa have u = 0.  So one per-sample sum over the
    present rows is enough, and each absent taxon takes zero_clr = -sum / D.
    The window is partitioned by sample_id, which current_profiles is already
    clustered by, so it adds no shuffle.  Unless D is given, the sums are stored
    before the taxa are counted, so that the profiles are computed once.
    """
    rows = (current.select("sample_id", "taxon", F.log1p(F.col("rel_abundance") / F.lit(eps)).alias("_u"))
            .withColumn("_sum", F.sum("_u").over(Window.partitionBy("sample_id"))))
    if dimension is None:
        rows = cut_lineage(rows)
        dimension = rows.select("taxon").distinct().count()
    return (rows.withColumn("zero_clr", -F.col("_sum") / F.lit(float(dimension)))
            .select("sample_id", "taxon", (F.col("_u") + F.col("zero_clr")).alias("clr"),
                    "zero_clr"))


def clr_dense(col: str = "features", eps: float = PSEUDOCOUNT, keep: list[int] | None = None):
    """CLR of dense vectors: ln(x + eps) minus its mean over the vector,
    optionally keeping only the positions ``keep``.

    An Arrow-batched pandas UDF: each batch is one NumPy matrix, so a row
    costs O(D).  (The same formula as nested SQL lambdas re-evaluates the
    row mean for every element.)
    """
    positions = None if keep is None else np.asarray(keep, dtype=int)

    @pandas_udf("array<double>")
    def clr(vectors: pd.Series) -> pd.Series:
        if len(vectors) == 0:
            return pd.Series([], dtype=object)
        logs = np.log(np.stack(vectors.to_numpy()).astype(float) + eps)
        out = logs - logs.mean(axis=1, keepdims=True)
        if positions is not None:
            out = out[:, positions]
        return pd.Series(list(out))

    return clr(F.col(col))


def taxon_share(rows: DataFrame, value: str = "rel_abundance") -> DataFrame:
    """Per taxon: total and share = 100 x total / grand total.

    The grand total is a window over the per-taxon totals, a table of one
    row per taxon.
    """
    totals = rows.groupBy("taxon").agg(F.sum(value).alias("total"))
    grand = F.sum("total").over(Window.partitionBy())
    return totals.withColumn("share", F.lit(100.0) * F.col("total") / grand)


def vector_share(vectors: DataFrame, col: str = "features") -> DataFrame:
    """Per vector position: total and share of the grand total (idx, total, share).

    Whole vectors are added up, so no row is made per entry.
    """
    summed = vectors.agg(Summarizer.sum(array_to_vector(col)).alias("s"))
    totals = summed.select(F.posexplode(vector_to_array("s")).alias("idx", "total"))
    grand = F.sum("total").over(Window.partitionBy())
    return totals.withColumn("share", F.lit(100.0) * F.col("total") / grand)


def low_abundance_filter(shares: DataFrame, min_pct: float = 0.1) -> DataFrame:
    """Taxa whose share is at least ``min_pct`` percent."""
    return shares.where(F.col("share") >= F.lit(min_pct))


# ----- the same results in SQL, for checking against another engine -----


_SPECIES_EXPR = ("'s__' || CASE WHEN instr(taxon, 's__') > 0 "
                 "THEN substr(taxon, instr(taxon, 's__') + 3) ELSE taxon END")

TAXON_SPECIES_SQL = f"""
SELECT DISTINCT taxon, {_SPECIES_EXPR} AS species FROM ({CURRENT_PROFILES_SQL})
"""

TAXON_DICTIONARY_SQL = f"""
WITH t AS (SELECT DISTINCT taxon FROM ({CURRENT_PROFILES_SQL}))
SELECT t.taxon, CAST(row_number() OVER (ORDER BY t.taxon) - 1 AS INTEGER) AS idx,
       {_SPECIES_EXPR.replace('taxon', 't.taxon')} AS species,
       tr.taxon_id IS NOT NULL AS in_tree, tr.taxon_id AS tree_id
FROM t LEFT JOIN taxon_tree tr ON tr.lineage = t.taxon
"""

SCAN_PANEL_SQL = """
SELECT species, min(line_no) AS first_line FROM (
  SELECT regexp_replace(line, '^\\s+|\\s+$', '', 'g') AS species, line_no FROM panel_lines)
WHERE species <> '' GROUP BY species
"""

PANEL_PROFILES_SQL = f"""
SELECT sample_id, taxon, {_SPECIES_EXPR} AS species, rel_abundance
FROM ({CURRENT_PROFILES_SQL})
WHERE sample_id IN (SELECT sample_id FROM ({LABELED_COHORT_SQL}))
  AND {_SPECIES_EXPR} IN (SELECT species FROM ({SCAN_PANEL_SQL}))
"""

ONE_HOT_DEMOGRAPHICS_SQL = f"""
WITH c AS ({LABELED_COHORT_SQL}),
v AS (
  {" UNION ALL ".join(f"SELECT '{c}' AS col, {c} AS val, sample_id FROM c" for c in ONE_HOT_COLUMNS)}
),
lv AS (
  SELECT col, val FROM (
    SELECT col, val, row_number() OVER (PARTITION BY col ORDER BY val) AS r
    FROM (SELECT DISTINCT col, val FROM v WHERE val IS NOT NULL))
  WHERE r > 1
)
SELECT v.sample_id, lv.col || '_' || lv.val AS feature,
       CASE WHEN v.val = lv.val THEN 1 ELSE 0 END AS value
FROM v JOIN lv USING (col)
"""

STANDARDIZE_AGE_SQL = f"""
WITH c AS (SELECT * FROM ({LABELED_COHORT_SQL}) WHERE age IS NOT NULL)
SELECT sample_id, CASE WHEN stddev_pop(age) OVER () = 0 THEN 0.0
  ELSE (age - avg(age) OVER ()) / stddev_pop(age) OVER () END AS age_z FROM c
"""

CLR_TRANSFORM_SQL = f"""
WITH c AS ({CURRENT_PROFILES_SQL}),
d AS (SELECT count(DISTINCT taxon) AS d FROM c),
s AS (
  SELECT sample_id, (sum(ln(rel_abundance + 1e-6)) + (any_value(d.d) - count(*)) * ln(1e-6))
         / any_value(d.d) AS g
  FROM c, d GROUP BY sample_id
)
SELECT c.sample_id, c.taxon, ln(c.rel_abundance + 1e-6) - s.g AS clr, ln(1e-6) - s.g AS zero_clr
FROM c JOIN s USING (sample_id)
"""

TAXON_SHARE_SQL = f"""
SELECT taxon, sum(rel_abundance) AS total,
       100 * sum(rel_abundance) / sum(sum(rel_abundance)) OVER () AS share
FROM ({CURRENT_PROFILES_SQL})
WHERE sample_id IN (SELECT sample_id FROM ({LABELED_COHORT_SQL}))
GROUP BY taxon
"""
