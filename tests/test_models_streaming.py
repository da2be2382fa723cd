"""Model fits on a planted signal, exact objectives, and the streaming upserts."""

import datetime as dt
import os
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from abunda.operators import metrics as me
from abunda.operators import profiles as pr
from abunda.streaming import upsert


def _planted(spark, n=400, d=5, seed=7):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, d))
    w = np.array([2.0, -1.5, 0.0, 0.5, 0.0][:d])
    y = (x @ w + 0.3 * rng.normal(size=n) > 0).astype(int)
    split = np.where(np.arange(n) % 5 == 0, "test", "train")
    rows = [(str(split[i]), f"s{i:04d}", int(y[i]), [float(v) for v in x[i]]) for i in range(n)]
    df = spark.createDataFrame(rows, "split string, sample_id string, healthy int, "
                                     "features array<double>")
    return df, x, y, split


def _test_auc(scored):
    preds = scored.where(F.col("split") == "test").select(
        F.lit("r").alias("run_id"), F.lit("d").alias("dataset"), F.lit("m").alias("model"),
        "split", "sample_id", F.col("healthy").alias("label"), "prediction", "score")
    return me.roc_auc(preds).first()["roc_auc"]


def _profile_rows():
    t = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)
    later = t + dt.timedelta(days=90)
    # made-up deliveries: a re-release, a late old release, a repeat,
    # a conflicting repeat and invalid values
    return [
        ("s1", "A", "k|s__a", 60.0, t, t), ("s1", "A", "k|s__b", 40.0, t, t),
        ("s1", "A", "k|s__a", 70.0, later, later), ("s1", "A", "k|s__c", 30.0, later, later),
        ("s2", "A", "k|s__a", 50.0, later, later), ("s2", "A", "k|s__a", 50.0, later, later),
        ("s2", "A", "k|s__b", 10.0, later, later), ("s2", "A", "k|s__b", 11.0, later, later),
        ("s2", "A", "k|s__c", None, later, later), ("s2", "A", "k|s__d", -1.0, later, later),
        ("s2", "A", "k|s__e", 0.0, later, later),
        ("s1", "A", "k|s__d", 5.0, t, later + dt.timedelta(days=1)),
    ]


SCHEMA = ("sample_id string, study_name string, taxon string, rel_abundance double, "
          "released_at timestamp, loaded_at timestamp")


def test_stream_ingest_with_restart_equals_batch(spark, tmp_root):
    rows = _profile_rows()
    df = spark.createDataFrame(rows, SCHEMA)
    work = os.path.join(tmp_root, "stream")
    deliveries = os.path.join(work, "deliveries")
    for i, chunk in enumerate([rows[0:3], rows[3:7], rows[7:10], rows[10:]]):
        spark.createDataFrame(chunk, SCHEMA).coalesce(1).write.parquet(
            os.path.join(deliveries, f"d={i:02d}"))
        time.sleep(0.01)
    table, ck = os.path.join(work, "table"), os.path.join(work, "ck")
    first = upsert.ingest_profiles(spark, deliveries + "/*", df.schema, table, ck, max_files=1,
                                   available_now=False)
    deadline = time.time() + 120
    while time.time() < deadline and len(first.recentProgress) < 2:
        time.sleep(0.2)
    first.stop()
    second = upsert.ingest_profiles(spark, deliveries + "/*", df.schema, table, ck, max_files=1)
    second.awaitTermination()
    got = sorted(tuple(r) for r in upsert.read_current_profiles(spark, table)
                 .select("sample_id", "taxon", "rel_abundance").collect())
    want = sorted(tuple(r) for r in pr.current_profiles(df)
                  .select("sample_id", "taxon", "rel_abundance").collect())
    assert got == want
    assert want == [("s1", "k|s__a", 70.0), ("s1", "k|s__c", 30.0), ("s2", "k|s__a", 50.0)]


def test_rejections_give_one_reason_each(spark):
    df = spark.createDataFrame(_profile_rows(), SCHEMA)
    meta = spark.createDataFrame([("s1",)], "sample_id string")
    got = sorted((r.sample_id, r.taxon or "", r.reason) for r in
                 pr.profile_rejections(df, meta).collect())
    assert got == [("s2", "", "no_metadata"), ("s2", "k|s__b", "conflicting_repeat"),
                   ("s2", "k|s__b", "conflicting_repeat"), ("s2", "k|s__c", "null_value"),
                   ("s2", "k|s__d", "negative_value")]
