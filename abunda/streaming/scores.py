"""Health scores of samples without a label, kept up to date as profiles arrive.

A saved classifier is a small table: a weight per panel taxon and an intercept.
The stream keeps, per sample, the values of its latest release as state, so
every batch costs as much as the rows it brings, however long the stream has run.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from abunda.operators.features import PSEUDOCOUNT
from abunda.streaming.upsert import MERGE_EVERY, CurrentTable, delivery_stream, start

SCORES = "sample_id string, released_at timestamp, score double"
#: Stands for a taxon that one release holds with different values; it does not count.
CONFLICT = "conflict"


@dataclass
class PanelClassifier:
    """Logistic regression on centred log-ratios over a panel of taxa."""

    weights: dict[str, float]
    intercept: float

    def save(self, spark: SparkSession, path: str) -> None:
        rows = [(None, self.intercept), *self.weights.items()]
        spark.createDataFrame(rows, "taxon string, weight double").coalesce(1).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PanelClassifier:
        weights = {r["taxon"]: r["weight"] for r in spark.read.parquet(path).collect()}
        intercept = weights.pop(None)
        return cls(weights, intercept)

    def score(self, profile: dict[str, float]) -> float:
        """Probability of health.  Absent taxa have the logarithm 0 relative to the
        pseudocount, so only present ones enter the sums."""
        logs = {t: math.log1p(x / PSEUDOCOUNT) for t, x in profile.items() if t in self.weights}
        centre = sum(logs.values()) / max(1, len(self.weights))
        margin = self.intercept + sum(self.weights[t] * u for t, u in logs.items()) - centre * sum(self.weights.values())
        return 0.5 * (1 + math.tanh(margin / 2))


def _update(classifier: PanelClassifier):
    """Fold delivered rows of a sample into its state, and score it anew."""
    def update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        released, values = state.get if state.exists else (-1 << 63, "{}")
        values = json.loads(values)
        for batch in batches:
            newest = int(batch["released"].max())
            if newest > released:
                released, values = newest, {}
            rows = batch[batch["released"] == released]
            for taxon, value, known in zip(rows["taxon"], rows["rel_abundance"], rows["known"]):
                value = None if not known else "nan" if np.isnan(value) else value
                if values.setdefault(taxon, value) != value:
                    values[taxon] = CONFLICT
        state.update((released, json.dumps(values)))
        profile = {t: v for t, v in values.items() if isinstance(v, float) and v > 0}
        yield pd.DataFrame({"sample_id": [key[0]], "released": [released], "profiled": [bool(profile)],
                            "score": [classifier.score(profile)]})
    return update


def latest_scores(rows: DataFrame) -> DataFrame:
    """Each sample's score of the latest batch."""
    return rows.groupBy("sample_id").agg(F.max_by(F.struct("released_at", "score", "batch"), "batch").alias("last")).select(
        "sample_id", "last.*")


def score_deliveries(spark: SparkSession, deliveries: str, schema: T.StructType, samples: DataFrame, classifier: str,
                     table: str, checkpoint: str, max_files: int | None = 1, available_now: bool = True,
                     interval: str | None = None, merge_every: int = MERGE_EVERY):
    """Start scoring the profiles of ``samples`` (sample_id) as they are delivered.

    ``classifier`` is the folder of a saved ``PanelClassifier``; nothing is
    fitted here.  A newer release replaces a sample's score, and rows of an older
    one that arrive late change nothing.  The state of the stream and the number of
    each batch survive a stop, so no sample is lost or scored from half its rows.
    ``read_scores`` reads the table; triggers are as in ``upsert.start``.
    """
    rows = (delivery_stream(spark, deliveries, schema, max_files).join(samples.select("sample_id"), "sample_id", "left_semi")
            .select("sample_id", "taxon", F.coalesce("rel_abundance", F.lit(0.0)).alias("rel_abundance"),
                    F.col("rel_abundance").isNotNull().alias("known"), F.unix_micros("released_at").alias("released")))
    scored = rows.groupBy("sample_id").applyInPandasWithState(
        _update(PanelClassifier.load(spark, classifier)), "sample_id string, released long, profiled boolean, score double",
        "released long, profile string", "update", GroupStateTimeout.NoTimeout)
    kept = CurrentTable(spark, table, latest_scores, merge_every)

    def add(batch: DataFrame, number: int) -> None:
        kept.add(batch.select("sample_id", F.timestamp_micros("released").alias("released_at"),
                              F.when(F.col("profiled"), F.col("score")).alias("score"), F.lit(number).cast("long").alias("batch")), number)

    return start(scored.writeStream.outputMode("update").foreachBatch(add), checkpoint, available_now, interval)


def read_scores(spark: SparkSession, table: str) -> DataFrame:
    """One row per sample with a current profile: sample_id, released_at and score."""
    rows = CurrentTable(spark, table, latest_scores).read()
    if rows is None:
        return spark.createDataFrame([], SCORES)
    return latest_scores(rows).where(F.col("score").isNotNull()).select("sample_id", "released_at", "score")
