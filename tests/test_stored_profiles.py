"""Jobs that need the current profiles more than once compute them once."""

import datetime as dt
import os

import pytest

from abunda.plans import queries

DAY = dt.datetime(2020, 1, 1)
META = ("sample_id string, subject_id string, study_name string, body_site string, study_condition string, "
        "disease string, age int, gender string, BMI double, country string, diet string, smoker string, "
        "ever_smoker string, alcohol string, ingested_at timestamp")
COUNTS = "sample_id string, study_name string, taxon string, rel_abundance double, released_at timestamp, loaded_at timestamp"


@pytest.fixture(scope="module")
def study(spark, tmp_root):
    root = os.path.join(tmp_root, "stored-profiles")
    meta = [(f"s{i}", f"p{i}", "S", "stool", "control", "healthy", 30 + i, "male" if i % 2 else "female",
             20.0 + i, "ITA", None, None, None, None, DAY) for i in range(8)]
    counts = [(f"s{i}", "S", f"k__A|s__T{t}", 1.0 + t, DAY, DAY) for i in range(8) for t in range(3)]
    spark.createDataFrame(meta, META).write.parquet(f"{root}/sample_meta.parquet")
    spark.createDataFrame(counts, COUNTS).write.parquet(f"{root}/profile_counts.parquet")
    spark.createDataFrame([(1, "s__T1")], "line_no long, line string").write.parquet(f"{root}/panel_lines.parquet")
    return root


@pytest.mark.parametrize("job, rows", [
    ("panel_profiles", 8), ("clr_transform", 24), ("standardize_age", 8), ("one_hot_demographics", 8),
])
def test_result_is_read_from_stored_profiles(spark, study, job, rows):
    out = getattr(queries, job)(spark, study)
    assert out.count() == rows
    assert not [f for f in out.inputFiles() if "profile_counts" in f]
