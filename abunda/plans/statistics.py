"""Named jobs that compare groups of samples, studies and models.

Each takes (spark, root), the folder of the study tables, like the jobs of
``abunda.plans.queries``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from abunda.operators import cohort as co
from abunda.operators import features as fe
from abunda.operators import metrics as me
from abunda.operators import model_choice
from abunda.operators import profiles as pr
from abunda.operators.coabundance import taxon_network as link_taxa
from abunda.operators.differential import differential_taxa as test_taxa
from abunda.operators.diversity import diversity_by_rank as measure_diversity
from abunda.operators.left_out import cross_study_scores
from abunda.operators.meta_analysis import taxon_meta_analysis as combine_studies
from abunda.operators.model_difference import model_differences
from abunda.operators.similar_profiles import republished_profiles as find_republished
from abunda.operators.variation import variation_by_factor as measure_variation
from abunda.plans.datasets import StudyData
from abunda.session import scratch_path, store
from abunda.sources import summaries
from abunda.sources.tables import Study


def _cohort_data(spark: SparkSession, root: str) -> StudyData:
    study = Study(spark, root)
    return StudyData.build(study.sample_meta, study.profile_counts, study.panel_lines)


def differential_taxa(spark: SparkSession, root: str) -> DataFrame:
    """Taxa whose abundance differs between healthy and other cohort samples."""
    data = _cohort_data(spark, root)
    return test_taxa(data.cohort_rows(), data.cohort)


def variation_by_factor(spark: SparkSession, root: str) -> DataFrame:
    """Share of the variation between profiles that goes with each factor."""
    data = _cohort_data(spark, root)
    return measure_variation(data.cohort_rows(), data.cohort)


def model_difference_test(spark: SparkSession, root: str) -> DataFrame:
    """Whether the test ROC AUCs of two models differ, for every pair of models."""
    return model_differences(Study(spark, root).model_predictions.where(F.col("split") == "test"))


def panel_log_ratios(data: StudyData) -> tuple[DataFrame, DataFrame]:
    """Centred log-ratios over the panel's taxa for every cohort sample, and those taxa (idx, taxon)."""
    vectors, taxa = fe.panel_feature_vectors(data.current, data.cohort, data.panel)
    return vectors.withColumn("features", fe.clr_dense("features")), taxa


def cross_study_validation(spark: SparkSession, root: str) -> DataFrame:
    """Every study's samples scored by a classifier fitted on the other studies;
    ROC AUC and balanced accuracy per study are written beside."""
    data = _cohort_data(spark, root)
    vectors, _ = panel_log_ratios(data)
    scores = store(cross_study_scores(vectors.join(data.cohort.select("sample_id", "study_name"), "sample_id")), "cross-study-scores")
    preds = scores.select("study_name", F.col("healthy").alias("label"), (F.col("score") > 0.5).cast("int").alias("prediction"), "score")
    quality = me.roc_auc(preds, ["study_name"]).join(me.balanced_accuracy(preds, ["study_name"]), "study_name")
    quality.write.parquet(scratch_path(spark, "cross-study-quality"))
    return scores


def export_summary_tables(spark: SparkSession, root: str) -> DataFrame:
    """The cohort's condition, distinct-value and study tables written as CSV,
    then read back cell by cell."""
    meta = Study(spark, root).sample_meta
    cohort, healthy = co.cohort_samples(meta), co.healthy_samples(meta)
    tables = {
        "condition_counts": (co.condition_counts(cohort), ["rank"]),
        "distinct_values": (co.distinct_values(cohort), ["column_name", "value"]),
        "study_age_summary": (co.study_age_summary(healthy), ["study_name"]),
        "study_bmi_summary": (co.study_bmi_summary(healthy), ["study_name"]),
    }
    out, cells = scratch_path(spark, "summary-tables"), None
    for name, (table, order) in tables.items():
        summaries.write_summary(table, f"{out}/{name}", order)
        found = summaries.summary_cells(summaries.read_summary(spark, f"{out}/{name}", table.schema), name, order)
        cells = found if cells is None else cells.unionAll(found)
    return cells


def diversity_by_rank(spark: SparkSession, root: str) -> DataFrame:
    """Richness, diversity and dominant clade of every sample at every rank."""
    profiles = Study(spark, root).profile_counts
    return measure_diversity(pr.current_profiles(profiles), profiles)


def republished_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of samples with nearly the same profile, such as one sample published twice."""
    study = Study(spark, root)
    return find_republished(pr.current_profiles(study.profile_counts), study.sample_meta)


def taxon_meta_analysis(spark: SparkSession, root: str) -> DataFrame:
    """Taxa that differ between healthy and other samples consistently across studies."""
    data = _cohort_data(spark, root)
    return combine_studies(data.cohort_rows(), data.cohort)


def taxon_network(spark: SparkSession, root: str) -> DataFrame:
    """Co-abundance of every pair of abundant taxa across the cohort."""
    return link_taxa(_cohort_data(spark, root).cohort_rows())


def validation_choice(spark: SparkSession, root: str) -> DataFrame:
    """Cutoff and rank of each model chosen on validation rows, and its test result."""
    return model_choice.validation_choice(Study(spark, root).model_predictions)


def performance_by_group(spark: SparkSession, root: str) -> DataFrame:
    """Test quality of every model by study, country, sex, age and known subjects."""
    study = Study(spark, root)
    return model_choice.performance_by_group(study.model_predictions, study.sample_meta)
