"""Logistic regressions that each leave one group of samples out.

All fits advance together.  One pass over the rows gives every fit its loss,
gradient and curvature, so sixty studies cost as many passes as one.  What
travels to the driver are these sums, whose size depends on groups and
features but never on the number of rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from abunda.session import store


def _with_constant(vectors: pd.Series) -> np.ndarray:
    rows = np.stack(vectors.to_numpy()).astype(float)
    return np.hstack([rows, np.ones((len(rows), 1))])


def _sums(rows: DataFrame, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Log-loss, gradient and Hessian of every fit over the rows it may see."""
    k, d = weights.shape

    def part(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        loss, gradient, hessian = np.zeros(k), np.zeros((k, d)), np.zeros((k, d, d))
        for batch in batches:
            if not len(batch):
                continue
            x, y = _with_constant(batch["features"]), batch["healthy"].to_numpy()[:, None]
            seen = batch["left_out"].to_numpy()[:, None] != np.arange(k)
            margins = x @ weights.T
            p = 0.5 * (1 + np.tanh(margins / 2))
            loss += (np.logaddexp(0, np.where(y == 1, -margins, margins)) * seen).sum(0)
            gradient += ((p - y) * seen).T @ x
            curvature = p * (1 - p) * seen
            for i in range(k):
                hessian[i] += (x * curvature[:, i:i + 1]).T @ x
        yield pd.DataFrame({"v": [np.concatenate([loss, gradient.ravel(), hessian.ravel()])]})

    parts = rows.select("features", "healthy", "left_out").mapInPandas(part, "v array<double>")
    total = parts.select(Summarizer.sum(array_to_vector("v")).alias("s")).first()["s"].toArray()
    return total[:k], total[k:k + k * d].reshape(k, d), total[k + k * d:].reshape(k, d, d)


def fit_left_out(rows: DataFrame, n_fits: int, C: float = 1.0, max_passes: int = 60) -> np.ndarray:
    """Weights of ``n_fits`` logistic regressions, each with its intercept last.

    ``rows`` has features, healthy and left_out, the number of the fit that must
    not see the row (-1: all may).  Each fit minimises 0.5 |w|^2 + C * (sum of
    log-losses), the intercept being free, by Newton steps that are halved
    until the loss falls.  Every fit needs rows of both labels.
    """
    d = len(rows.select("features").first()["features"]) + 1
    penalty = np.append(np.ones(d - 1), 0.0)
    weights = np.zeros((n_fits, d))
    best, steps, losses = weights, np.zeros_like(weights), np.full(n_fits, np.inf)
    done = np.zeros(n_fits, bool)
    for _ in range(max_passes):
        loss, gradient, hessian = _sums(rows, weights)
        loss = C * loss + 0.5 * (penalty * weights ** 2).sum(1)
        better = loss <= losses + 1e-12 * np.abs(loss)
        gradient = C * gradient + penalty * weights
        newton = np.linalg.solve(C * hessian + np.diag(penalty) + 1e-12 * np.eye(d), gradient[:, :, None])[:, :, 0]
        done = better & ((gradient * newton).sum(1) <= 1e-14 * (1 + loss))
        best = np.where(better[:, None], weights, best)
        steps = np.where(better[:, None], newton, steps / 2)
        losses = np.where(better, loss, losses)
        if done.all():
            break
        weights = best - steps
    return best


def score_left_out(rows: DataFrame, weights: np.ndarray) -> DataFrame:
    """Add ``score``: each row's probability of label 1 under the fit that left it out."""
    def part(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                margins = (_with_constant(batch["features"]) * weights[batch["left_out"].to_numpy()]).sum(1)
                yield batch.drop(columns="features").assign(score=0.5 * (1 + np.tanh(margins / 2)))

    kinds = ", ".join(f"`{c}` {t}" for c, t in rows.dtypes if c != "features")
    return rows.mapInPandas(part, f"{kinds}, score double")


def cross_study_scores(rows: DataFrame, C: float = 1.0) -> DataFrame:
    """Score every study's samples by a classifier fitted on the other studies.

    ``rows`` has study_name, sample_id, healthy and features.  A study gets no
    rows if the samples outside it hold only one label.  A study's own labels
    never touch its scores.
    """
    spark = rows.sparkSession
    counts = rows.groupBy("study_name").agg(F.count("*").alias("n"), F.sum("healthy").alias("n1")).orderBy("study_name").collect()
    n, n1 = sum(r["n"] for r in counts), sum(r["n1"] for r in counts)
    studies = [r["study_name"] for r in counts if 0 < n1 - r["n1"] < n - r["n"]]
    if not studies:
        return spark.createDataFrame([], "study_name string, sample_id string, healthy int, score double")
    numbers = spark.createDataFrame(list(enumerate(studies)), "left_out int, study_name string")
    numbered = store(rows.join(numbers, "study_name", "left").fillna(-1, "left_out"), "study-vectors")
    weights = fit_left_out(numbered, len(studies), C)
    return score_left_out(numbered.where("left_out >= 0"), weights).select("study_name", "sample_id", "healthy", "score")
