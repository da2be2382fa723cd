"""Cut-off reports, the parameter log, imported rankings and the streaming store."""

import datetime as dt
import os

from abunda.operators import compare as cmp
from abunda.streaming import upsert

# Made-up reports in the layout of the study's text reports, cut off at different places.
HEAD = "M - test - Accuracy: 0.75\n"
LINE = "macro avg: {'precision': 0.5, 'recall': 0.25"


def _files(spark, bodies):
    rows = [(f"results/r/model_reports/{name}/M_results.txt", body) for name, body in bodies.items()]
    return spark.createDataFrame(rows, "file_path string, body string")


def test_imported_reports_are_ranked_with_their_auc(spark):
    reports = spark.createDataFrame(
        [("r", d, m, "test", x, 0.5, 0.5) for d, m, x in
         (("d1", "A", 0.7), ("d1", "B", 0.9), ("d2", "A", None), ("d2", "B_Basic", 1.0))],
        "run string, dataset string, model string, split string, macro_recall double, macro_f1 double, weighted_f1 double")
    auc = spark.createDataFrame([("r", "d1", "A", 0.8)], "run string, dataset string, model string, roc_auc double")
    got = {(r.dataset, r.model): (r.roc_auc, r.rank_overall, r.rank_in_dataset)
           for r in cmp.rank_imported(reports, auc).collect()}
    assert got == {("d1", "B"): (None, 1, 1), ("d1", "A"): (0.8, 2, 2), ("d2", "A"): (None, 3, 1)}


def test_replayed_batch_replaces_itself_and_compaction_keeps_the_latest(spark, tmp_root):
    table, new = os.path.join(tmp_root, "samples"), os.path.join(tmp_root, "compacted")
    day = lambda n: dt.datetime(2021, 1, n)
    schema = "sample_id string, country string, ingested_at timestamp"
    batch = lambda *rows: spark.createDataFrame(list(rows), schema)
    upsert.write_batch(batch(("s1", "ITA", day(2)), ("s2", None, day(1))), table, 0)
    upsert.write_batch(batch(("s1", "FRA", day(3))), table, 1)
    upsert.write_batch(batch(("s1", "FRA", day(3)), ("s2", "ESP", day(1))), table, 1)
    want = {("s1", "FRA"), ("s2", "ESP")}
    assert {(r.sample_id, r.country) for r in upsert.read_samples(spark, table).collect()} == want
    upsert.compact(spark, table, new, upsert.latest_samples)
    assert {(r.sample_id, r.country) for r in spark.read.parquet(new).collect()} == want
