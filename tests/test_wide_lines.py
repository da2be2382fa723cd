"""Lines of wide files and the dense vectors they are made from."""

import glob
import os

from pyspark.sql import functions as F

from abunda.operators.features import dense_vectors


def test_dense_vectors_place_entries_without_a_search_per_position(spark):
    rows = spark.createDataFrame([("a", "t4", 4.0), ("a", "t1", 1.0), ("b", "t0", 0.5), ("b", "t2", None)],
                                 "sample_id string, taxon string, rel_abundance double")
    names = spark.createDataFrame([(f"t{i}", i) for i in range(5)], "taxon string, idx int")
    samples = spark.createDataFrame([("a", -1.0), ("b", None), ("c", 7.0)], "sample_id string, low double")
    out = dense_vectors(rows, names, samples, 5, fill=F.col("low"))
    assert "element_at" not in out._jdf.queryExecution().executedPlan().toString()
    assert {r.sample_id: r.features for r in out.collect()} == {
        "a": [-1.0, 1.0, -1.0, -1.0, 4.0], "b": [0.5, 0.0, 0.0, 0.0, 0.0], "c": [7.0] * 5}
    assert dense_vectors(rows.limit(0), names.limit(0), samples, 0).first()["features"] == []
