"""Sample metadata -> study cohorts, labels and cohort summaries.

Curation exports may deliver a sample twice; the row with the latest
``ingested_at`` is the sample's metadata.  Text is compared exactly, as
delivered: 'Control' and 'control ' are not controls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from abunda.functions import nan_to_null
from abunda.operators.profiles import CURRENT_PROFILES_SQL

SURGERY_HISTORY = "carcinoma_surgery_history"
DEMOGRAPHICS = ["age", "gender", "country", "diet", "smoker", "ever_smoker", "alcohol"]


def latest_samples(sample_meta: DataFrame) -> DataFrame:
    """One metadata row per sample_id: its latest export; NaN BMI and alt as null."""
    cols = sample_meta.columns
    order = [F.col("ingested_at").desc()] + [F.col(c).asc_nulls_last() for c in cols
                                             if c != "ingested_at"]
    w = Window.partitionBy("sample_id").orderBy(*order)
    out = (sample_meta.withColumn("_pick", F.row_number().over(w))
           .where(F.col("_pick") == 1).drop("_pick"))
    for c in ("BMI", "alt"):
        if c in cols:
            out = out.withColumn(c, nan_to_null(c))
    return out


def adult_stool(samples: DataFrame, site: str = "stool", min_age: int = 18) -> DataFrame:
    """Samples of one body site at or above an age; null site or age drops out."""
    return samples.where((F.col("body_site") == site) & (F.col("age") >= min_age))


def cohort_samples(sample_meta: DataFrame, site: str = "stool", min_age: int = 18) -> DataFrame:
    """The starting cohort with every metadata column."""
    return adult_stool(latest_samples(sample_meta), site, min_age)


def select_cohort(sample_meta: DataFrame, site: str = "stool", min_age: int = 18) -> DataFrame:
    """Adult stool samples: sample_id, study_name, study_condition, age, subject_id."""
    return cohort_samples(sample_meta, site, min_age).select(
        "sample_id", "study_name", "study_condition", "age", "subject_id")


def healthy_samples(sample_meta: DataFrame) -> DataFrame:
    """Cohort rows with study_condition 'control' and disease 'healthy' (no BMI test)."""
    return cohort_samples(sample_meta).where(
        (F.col("study_condition") == "control") & (F.col("disease") == "healthy"))


def exclude_conditions(df: DataFrame, values=(SURGERY_HISTORY,)) -> DataFrame:
    """Drop rows whose study_condition is null or one of ``values``."""
    return df.where(F.col("study_condition").isNotNull()
                    & ~F.col("study_condition").isin(*values))


def health_label(bmi_range=(18.5, 25.0)):
    """1 for a control with BMI in [lo, hi); 0 otherwise, including null BMI.

    ``bmi_range=None`` labels every control 1, whatever its BMI.
    """
    cond = F.col("study_condition") == "control"
    if bmi_range is not None:
        lo, hi = bmi_range
        cond = cond & (F.col("BMI") >= lo) & (F.col("BMI") < hi)
    return F.when(cond, 1).otherwise(0).cast("int")


def labeled_cohort(sample_meta: DataFrame, current: DataFrame,
                   bmi_range=(18.5, 25.0)) -> DataFrame:
    """Clean cohort with a ``healthy`` label, limited to samples with a profile.

    ``current`` is the output of ``current_profiles``; only its sample ids
    are used (a left-semi join, so the profile side is reduced to distinct keys).
    """
    profiled = current.select("sample_id").distinct()
    return (exclude_conditions(cohort_samples(sample_meta))
            .join(profiled, "sample_id", "left_semi")
            .withColumn("healthy", health_label(bmi_range))
            .select("sample_id", "study_name", "study_condition", "BMI", *DEMOGRAPHICS,
                    "healthy"))


def drop_empty_columns(cohort: DataFrame) -> DataFrame:
    """(column_name, non_null) for every column with at least one value.

    One aggregate pass counts all columns at once; NaN counts as missing.
    Columns that are null throughout give no row and can be dropped.
    """
    types = dict(cohort.dtypes)
    counts = []
    for c in cohort.columns:
        col = F.col(f"`{c}`")
        if types[c] in ("double", "float"):
            col = nan_to_null(col)
        counts.append(F.count(col).alias(c))
    wide = cohort.agg(*counts)
    stacked = F.expr("stack({}, {})".format(
        len(cohort.columns),
        ", ".join(f"'{c}', `{c}`" for c in cohort.columns)))
    return (wide.select(stacked.alias("column_name", "non_null"))
            .where(F.col("non_null") > 0)
            .select("column_name", F.col("non_null").cast("bigint")))


def non_empty_columns(cohort: DataFrame) -> DataFrame:
    """The cohort without its all-null columns (a bounded list of names)."""
    keep = [r.column_name for r in drop_empty_columns(cohort).collect()]
    return cohort.select(*[c for c in cohort.columns if c in keep])


def condition_counts(cohort: DataFrame) -> DataFrame:
    """Samples per study_condition, largest first, with blank annotations.

    The rank runs over one row per condition, a bounded set.
    """
    counts = (cohort.where(F.col("study_condition").isNotNull())
              .groupBy("study_condition").agg(F.count(F.lit(1)).alias("samples")))
    w = Window.orderBy(F.col("samples").desc(), F.col("study_condition").asc())
    blank = F.lit(None).cast("string")
    return counts.select("study_condition", "samples",
                         F.row_number().over(w).alias("rank"),
                         blank.alias("abbreviation"), blank.alias("description"),
                         blank.alias("diagnosis"))


def distinct_values(cohort: DataFrame, columns=("study_condition", "age_category")) -> DataFrame:
    """(column_name, value) for the distinct values of each column; null included."""
    parts = [cohort.select(F.lit(c).alias("column_name"),
                           F.col(c).cast("string").alias("value")) for c in columns]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def cohort_size(cohort: DataFrame, excluded=(SURGERY_HISTORY,)) -> DataFrame:
    """Rows before and after the exclusion, and distinct subjects left.

    A null subject_id counts as one subject when present.
    """
    known = cohort.where(F.col("study_condition").isNotNull())
    kept = ~F.col("study_condition").isin(*excluded)
    return known.agg(
        F.count(F.lit(1)).alias("rows_before"),
        F.count_if(kept).alias("rows_after"),
        (F.count_distinct(F.when(kept, F.col("subject_id")))
         + F.max(F.when(kept & F.col("subject_id").isNull(), 1).otherwise(0)))
        .alias("subjects"),
    ).select(F.col("rows_before").cast("bigint"), F.col("rows_after").cast("bigint"),
             F.col("subjects").cast("bigint"))


def _countries():
    return F.array_join(F.array_sort(F.collect_set("country")), ", ")


def _study_common():
    return [
        F.count(F.lit(1)).alias("samples"),
        F.when(F.size(F.collect_set("country")) > 0, _countries()).alias("countries"),
        F.count_if(F.col("gender") == "male").alias("males"),
        F.count_if(F.col("gender") == "female").alias("females"),
    ]


def study_age_summary(healthy: DataFrame) -> DataFrame:
    """Per study: samples, countries, gender counts, age median/min/max (truncated).

    Partial aggregation runs map-side; the exact median needs the ages of a
    study in one task, a bounded list of small integers per study.
    """
    return healthy.groupBy("study_name").agg(
        *_study_common(),
        F.median("age").cast("int").alias("median_age"),
        F.min("age").cast("int").alias("min_age"),
        F.max("age").cast("int").alias("max_age"),
    ).select("study_name", F.col("samples").cast("bigint"), "countries",
             F.col("males").cast("bigint"), F.col("females").cast("bigint"),
             "median_age", "min_age", "max_age")


def study_bmi_summary(healthy: DataFrame) -> DataFrame:
    """Per study: samples, countries, gender and age-category counts, BMI range."""
    bmi = nan_to_null("BMI")
    return healthy.groupBy("study_name").agg(
        *_study_common(),
        F.count_if(F.col("age_category") == "adult").alias("adult"),
        F.count_if(F.col("age_category") == "senior").alias("senior"),
        F.count_if(F.col("age_category") == "schoolage").alias("schoolage"),
        F.min(bmi).alias("min_bmi"),
        F.median(bmi).alias("median_bmi"),
        F.max(bmi).alias("max_bmi"),
    ).select("study_name", *[F.col(c).cast("bigint") for c in
                             ("samples",)], "countries",
             *[F.col(c).cast("bigint") for c in ("males", "females", "adult", "senior",
                                                 "schoolage")],
             "min_bmi", "median_bmi", "max_bmi")


# SQL statements of the same results, for checking against another engine.
LATEST_SAMPLES_SQL = """
SELECT * REPLACE (CASE WHEN isnan(BMI) THEN NULL ELSE BMI END AS BMI,
                  CASE WHEN isnan(alt) THEN NULL ELSE alt END AS alt)
FROM sample_meta
QUALIFY row_number() OVER (PARTITION BY sample_id ORDER BY ingested_at DESC) = 1
"""

COHORT_SAMPLES_SQL = f"""
SELECT * FROM ({LATEST_SAMPLES_SQL}) WHERE body_site = 'stool' AND age >= 18
"""

SELECT_COHORT_SQL = f"""
SELECT sample_id, study_name, study_condition, age, subject_id FROM ({COHORT_SAMPLES_SQL})
"""

HEALTHY_SAMPLES_SQL = f"""
SELECT * FROM ({COHORT_SAMPLES_SQL}) WHERE study_condition = 'control' AND disease = 'healthy'
"""

CONDITION_COUNTS_SQL = f"""
SELECT study_condition, count(*) AS samples,
       CAST(row_number() OVER (ORDER BY count(*) DESC, study_condition) AS INTEGER) AS rank,
       CAST(NULL AS VARCHAR) AS abbreviation, CAST(NULL AS VARCHAR) AS description,
       CAST(NULL AS VARCHAR) AS diagnosis
FROM ({COHORT_SAMPLES_SQL}) WHERE study_condition IS NOT NULL GROUP BY study_condition
"""

DISTINCT_VALUES_SQL = f"""
SELECT DISTINCT 'study_condition' AS column_name, study_condition AS value FROM ({COHORT_SAMPLES_SQL})
UNION
SELECT DISTINCT 'age_category', age_category FROM ({COHORT_SAMPLES_SQL})
"""

COHORT_SIZE_SQL = f"""
SELECT count(*) AS rows_before,
       count(*) FILTER (WHERE study_condition <> 'carcinoma_surgery_history') AS rows_after,
       count(DISTINCT subject_id) FILTER (WHERE study_condition <> 'carcinoma_surgery_history')
       + max(CASE WHEN study_condition <> 'carcinoma_surgery_history' AND subject_id IS NULL
                  THEN 1 ELSE 0 END) AS subjects
FROM ({COHORT_SAMPLES_SQL}) WHERE study_condition IS NOT NULL
"""

STUDY_AGE_SUMMARY_SQL = f"""
SELECT study_name, count(*) AS samples,
       string_agg(DISTINCT country, ', ' ORDER BY country) AS countries,
       count(*) FILTER (WHERE gender = 'male') AS males,
       count(*) FILTER (WHERE gender = 'female') AS females,
       CAST(trunc(median(age)) AS INTEGER) AS median_age, min(age) AS min_age, max(age) AS max_age
FROM ({HEALTHY_SAMPLES_SQL}) GROUP BY study_name
"""

STUDY_BMI_SUMMARY_SQL = f"""
SELECT study_name, count(*) AS samples,
       string_agg(DISTINCT country, ', ' ORDER BY country) AS countries,
       count(*) FILTER (WHERE gender = 'male') AS males,
       count(*) FILTER (WHERE gender = 'female') AS females,
       count(*) FILTER (WHERE age_category = 'adult') AS adult,
       count(*) FILTER (WHERE age_category = 'senior') AS senior,
       count(*) FILTER (WHERE age_category = 'schoolage') AS schoolage,
       min(BMI) AS min_bmi, median(BMI) AS median_bmi, max(BMI) AS max_bmi
FROM ({HEALTHY_SAMPLES_SQL}) GROUP BY study_name
"""


def labeled_cohort_sql(current_profiles_sql: str) -> str:
    """``labeled_cohort`` in SQL, given the SQL of the current profiles."""
    return f"""
SELECT sample_id, study_name, study_condition, BMI, age, gender, country, diet, smoker,
       ever_smoker, alcohol,
       CASE WHEN study_condition = 'control' AND BMI >= 18.5 AND BMI < 25 THEN 1 ELSE 0 END
         AS healthy
FROM ({COHORT_SAMPLES_SQL})
WHERE study_condition IS NOT NULL AND study_condition <> 'carcinoma_surgery_history'
  AND sample_id IN (SELECT sample_id FROM ({current_profiles_sql}))
"""


LABELED_COHORT_SQL = labeled_cohort_sql(CURRENT_PROFILES_SQL)

DROP_EMPTY_COLUMNS_SQL = f"""
SELECT column_name, non_null FROM (
  UNPIVOT (SELECT count(COLUMNS(*)) FROM ({COHORT_SAMPLES_SQL}))
  ON COLUMNS(*) INTO NAME column_name VALUE non_null
) WHERE non_null > 0
"""
