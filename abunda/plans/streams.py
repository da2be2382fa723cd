"""Named streaming jobs.  Each replays a stored table in arrival order through
the stream that keeps it current, as when a streaming table is filled from an archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from abunda.operators import cohort as co
from abunda.operators.left_out import fit_left_out
from abunda.plans.datasets import StudyData
from abunda.plans.statistics import panel_log_ratios
from abunda.session import scratch_path, store
from abunda.sources.tables import Study
from abunda.streaming import scores, upsert
from abunda.streaming.replay import replay_deliveries


def stream_profile_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Current profiles, kept by a stream of profile deliveries."""
    profiles, work = Study(spark, root).profile_counts, scratch_path(spark, "profile-stream")
    replay_deliveries(profiles, "loaded_at", f"{work}/deliveries")
    upsert.ingest_profiles(spark, f"{work}/deliveries/*", profiles.schema, f"{work}/table", f"{work}/checkpoint",
                           max_files=None).awaitTermination()
    return upsert.read_current_profiles(spark, f"{work}/table")


def sample_meta_upsert(spark: SparkSession, root: str) -> DataFrame:
    """One metadata row per sample, kept by a stream of metadata exports."""
    meta, work = Study(spark, root).sample_meta, scratch_path(spark, "sample-stream")
    replay_deliveries(meta, "ingested_at", f"{work}/deliveries")
    upsert.ingest_samples(spark, f"{work}/deliveries/*", meta.schema, f"{work}/table", f"{work}/checkpoint").awaitTermination()
    first = ["sample_id", "subject_id", "study_name", "body_site", "study_condition", "disease",
             "age", "age_category", "gender", "BMI", "country", "ingested_at"]
    out = upsert.read_samples(spark, f"{work}/table")
    return out.select(*first, *[c for c in out.columns if c not in first])


def save_health_classifier(spark: SparkSession, data: StudyData, path: str) -> bool:
    """Fit the panel classifier on the whole labeled cohort and save it; False if
    the cohort holds only one label."""
    if data.cohort.select("healthy").distinct().count() < 2:
        return False
    vectors, taxa = panel_log_ratios(data)
    names = [r["taxon"] for r in taxa.orderBy("idx").collect()]
    weights = fit_left_out(store(vectors.withColumn("left_out", F.lit(-1)), "panel-vectors"), 1)[0].tolist()
    scores.PanelClassifier(dict(zip(names, weights)), weights[-1]).save(spark, path)
    return True


def stream_health_scores(spark: SparkSession, root: str) -> DataFrame:
    """Health scores of cohort samples without a label, kept as their profiles
    arrive, by a classifier saved beforehand."""
    study, work = Study(spark, root), scratch_path(spark, "score-stream")
    data = StudyData.build(study.sample_meta, study.profile_counts, study.panel_lines)
    if not save_health_classifier(spark, data, f"{work}/classifier"):
        return spark.createDataFrame([], scores.SCORES)
    samples = co.cohort_samples(study.sample_meta).select("sample_id").join(data.cohort, "sample_id", "left_anti")
    replay_deliveries(study.profile_counts, "loaded_at", f"{work}/deliveries")
    scores.score_deliveries(spark, f"{work}/deliveries/*", study.profile_counts.schema, store(samples, "unlabelled-samples"),
                            f"{work}/classifier", f"{work}/table", f"{work}/checkpoint", max_files=16).awaitTermination()
    return scores.read_scores(spark, f"{work}/table")
