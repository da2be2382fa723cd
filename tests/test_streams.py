"""Streaming tables against batch results, across stops, merges and late releases."""

import os
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from abunda.operators import cohort, profiles
from abunda.plans import queries, statistics, streams
from abunda.plans.datasets import StudyData
from abunda.session import scratch_path
from abunda.sources.tables import Study
from abunda.streaming import scores, upsert
from abunda.streaming.replay import replay_deliveries

from helpers import data_dir


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_profile_stream_equals_batch(spark, folder):
    got, want = streams.stream_profile_ingest(spark, data_dir(folder)), queries.current_profiles(spark, data_dir(folder))
    assert got.count() == want.count() and got.exceptAll(want).count() == 0


def test_metadata_stream_equals_batch(spark):
    got = streams.sample_meta_upsert(spark, data_dir("odd"))
    want = cohort.latest_samples(spark.read.parquet(f"{data_dir('odd')}/sample_meta.parquet"))
    assert got.count() == want.count() and got.select(*want.columns).exceptAll(want).count() == 0


def _table(spark, merge_every):
    return upsert.CurrentTable(spark, scratch_path(spark, "current-table"), upsert.latest_profiles, merge_every)


def _batch(spark, number, release=None):
    day = datetime(2024, 1, 1) + timedelta(days=number if release is None else release)
    return spark.createDataFrame([("s1", "t", "x", float(number + 1), day), (f"n{number}", "t", "x", 1.0, day)],
                                 "sample_id string, taxon string, study_name string, rel_abundance double, released_at timestamp")


def test_table_keeps_current_rows_only(spark):
    table = _table(spark, 2)
    for number in range(8):
        table.add(_batch(spark, number), number)
    assert table.finished() == [("state", 7)]
    rows = {(r.sample_id, r.rel_abundance) for r in table.read().collect()}
    assert rows == {("s1", 8.0)} | {(f"n{i}", 1.0) for i in range(8)} and table.read().count() == 9
    assert {p for p in os.listdir(table.path.removeprefix("file://")) if not p.startswith(".")} <= {"state-5", "state-7", "batch-6", "batch-7"}
    table.add(_batch(spark, 8, release=1), 8)
    assert profiles.current_profiles(table.read()).where("sample_id = 's1'").first()["rel_abundance"] == 8.0


def test_unfinished_folders_do_not_count(spark):
    """A stop may come during a batch or during a merge; the next run replays the batch."""
    table = _table(spark, 2)
    for number in range(3):
        table.add(_batch(spark, number), number)
    root = table.path.removeprefix("file://")
    table.merge_every = 9
    table.add(_batch(spark, 3), 3)
    _batch(spark, 77).write.parquet(f"{table.path}/state-3")
    os.remove(f"{root}/state-3/_SUCCESS")
    os.remove(f"{root}/batch-3/_SUCCESS")
    again = upsert.CurrentTable(spark, table.path, upsert.latest_profiles, 2)
    assert again.finished() == [("batch", 2), ("state", 1)]
    again.add(_batch(spark, 3), 3)
    again.add(_batch(spark, 3), 3)
    assert again.finished() == [("state", 3)]
    assert {r.sample_id for r in again.read().collect()} == {"s1", "n0", "n1", "n2", "n3"} and again.read().count() == 5


def _expected_scores(spark, root, classifier):
    """Scores from whole vectors, with the saved weights."""
    study = Study(spark, root)
    current = profiles.current_profiles(study.profile_counts)
    unlabelled = cohort.cohort_samples(study.sample_meta).where(
        F.col("study_condition").isNull() | (F.col("study_condition") == cohort.SURGERY_HISTORY))
    taxa = sorted(classifier.weights)
    weights = np.array([classifier.weights[t] for t in taxa])
    want = {}
    for row in current.join(unlabelled, "sample_id", "left_semi").groupBy("sample_id").agg(
            F.map_from_entries(F.collect_list(F.struct("taxon", "rel_abundance"))).alias("p"), F.max("released_at").alias("at")).collect():
        logs = np.log(np.array([row.p.get(t, 0) for t in taxa]) + 1e-6)
        want[row.sample_id] = (row["at"], 1 / (1 + np.exp(-(logs - logs.mean()) @ weights - classifier.intercept)))
    return want


def test_scores_do_not_depend_on_batches_or_stops(spark):
    root = data_dir("odd")
    study = Study(spark, root)
    data = StudyData.build(study.sample_meta, study.profile_counts, study.panel_lines)
    work = scratch_path(spark, "score-test")
    assert streams.save_health_classifier(spark, data, f"{work}/classifier")
    want = _expected_scores(spark, root, scores.PanelClassifier.load(spark, f"{work}/classifier"))
    samples = cohort.cohort_samples(study.sample_meta).select("sample_id").join(data.cohort, "sample_id", "left_anti")
    replay_deliveries(study.profile_counts, "released_at", f"{work}/deliveries", 5)
    for files in (2, None):
        places = [f"{work}/deliveries/*", study.profile_counts.schema, samples, f"{work}/classifier", f"{work}/t{files}", f"{work}/c{files}"]
        if files:
            first = scores.score_deliveries(spark, *places, max_files=files, available_now=False, merge_every=2)
            while not first.recentProgress and first.isActive:
                first.awaitTermination(0.1)
            first.stop()
        scores.score_deliveries(spark, *places, max_files=files, merge_every=2).awaitTermination()
        found = {r.sample_id: (r.released_at, r.score) for r in scores.read_scores(spark, places[4]).collect()}
        assert set(found) == set(want) and len(want) > 20
        assert all(found[s][0] == want[s][0] and found[s][1] == pytest.approx(want[s][1], abs=1e-9) for s in want)


def test_classifier_is_optimal_for_the_cohort(spark):
    """The saved weights meet the condition of the optimum over all labeled samples."""
    study = Study(spark, data_dir("sf0.001"))
    data = StudyData.build(study.sample_meta, study.profile_counts, study.panel_lines)
    path = scratch_path(spark, "classifier")
    assert streams.save_health_classifier(spark, data, path)
    model = scores.PanelClassifier.load(spark, path)
    vectors, taxa = statistics.panel_log_ratios(data)
    w = np.array([model.weights[r.taxon] for r in taxa.orderBy("idx").collect()])
    rows = vectors.collect()
    x, y = np.array([r.features for r in rows]), np.array([r.healthy for r in rows])
    error = 1 / (1 + np.exp(-x @ w - model.intercept)) - y
    assert np.abs(error @ x + w).max() < 1e-5 and abs(error.sum()) < 1e-6
