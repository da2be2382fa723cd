"""Linear support vector classifiers for many penalties and folds at once.

Every fit minimises P + C * (sum of squared hinge losses), where P is the L1 or
the L2 penalty and the intercept is penalised like the weights.  One pass over
the rows gives all fits their loss, gradient and curvature; the driver then
solves small problems of the size of the features only.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PENALTIES = ("l1", "l2")
STRENGTHS = (0.001, 0.01, 0.1, 1.0, 10.0)


@dataclass(frozen=True)
class Fit:
    """One fit of the search; it never sees the rows of fold ``left_out`` (-1: it sees all)."""

    penalty: str
    c: float
    left_out: int


def _design(batch: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    x = np.stack(batch["features"].to_numpy()).astype(float)
    return np.hstack([x, np.ones((len(x), 1))]), 2.0 * batch["healthy"].to_numpy()[:, None] - 1


def _loss_sums(rows: DataFrame, weights: np.ndarray, left_out: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Squared hinge loss, its gradient and generalised Hessian, per fit."""
    k, d = weights.shape

    def part(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        loss, gradient, hessian = np.zeros(k), np.zeros((k, d)), np.zeros((k, d, d))
        for batch in batches:
            if not len(batch):
                continue
            x, y = _design(batch)
            slack = np.maximum(0, 1 - y * (x @ weights.T)) * (batch["fold"].to_numpy()[:, None] != left_out)
            loss += (slack ** 2).sum(0)
            gradient -= 2 * (slack * y).T @ x
            for i in range(k):
                active = x[slack[:, i] > 0]
                hessian[i] += 2 * active.T @ active
        yield pd.DataFrame({"v": [np.concatenate([loss, gradient.ravel(), hessian.ravel()])]})

    parts = rows.select("features", "healthy", "fold").mapInPandas(part, "v array<double>")
    total = parts.select(Summarizer.sum(array_to_vector("v")).alias("s")).first()["s"].toArray()
    return total[:k], total[k:k + k * d].reshape(k, d), total[k + k * d:].reshape(k, d, d)


def _l1_minimum(weights: np.ndarray, gradient: np.ndarray, hessian: np.ndarray, sweeps: int = 300) -> np.ndarray:
    """Minimum of the quadratic model plus |v|_1, for all fits, coordinate by coordinate."""
    v, slope = weights.copy(), gradient.copy()
    curves = np.maximum(np.einsum("kii->ki", hessian), 1e-12)
    for _ in range(sweeps):
        moved = 0.0
        for j in range(v.shape[1]):
            target = v[:, j] - slope[:, j] / curves[:, j]
            step = np.sign(target) * np.maximum(np.abs(target) - 1 / curves[:, j], 0) - v[:, j]
            slope += step[:, None] * hessian[:, :, j]
            v[:, j] += step
            moved = max(moved, float((step ** 2 * curves[:, j]).max()))
        if moved < 1e-14:
            break
    return v


def fit_all(rows: DataFrame, fits: list[Fit], max_passes: int = 60, tolerance: float = 1e-7) -> tuple[np.ndarray, np.ndarray]:
    """Weights (intercept last) and objectives of ``fits``.

    ``rows`` has features, healthy and fold.  Each pass proposes the minimum of a
    fit's penalised quadratic model; a proposal that does not lower the
    objective is halved.  A fit is done once its model promises less than
    ``tolerance`` of the objective.
    """
    d = len(rows.select("features").first()["features"]) + 1
    c, left_out = np.array([f.c for f in fits]), np.array([f.left_out for f in fits])
    l1 = np.array([f.penalty == "l1" for f in fits])

    def penalty(w: np.ndarray) -> np.ndarray:
        return np.where(l1, np.abs(w).sum(1), 0.5 * (w ** 2).sum(1))

    weights = best = np.zeros((len(fits), d))
    steps, objectives = np.zeros_like(best), np.full(len(fits), np.inf)
    done = np.zeros(len(fits), bool)
    for _ in range(max_passes):
        loss, gradient, hessian = _loss_sums(rows, weights, left_out)
        objective = c * loss + penalty(weights)
        better = objective <= objectives
        best, objectives = np.where(better[:, None], weights, best), np.where(better, objective, objectives)
        gradient, hessian = c[:, None] * gradient, c[:, None, None] * hessian
        target = weights.copy()
        if l1.any():
            target[l1] = _l1_minimum(weights[l1], gradient[l1], hessian[l1])
        ridge = gradient[~l1] + weights[~l1]
        target[~l1] -= np.linalg.solve(hessian[~l1] + np.eye(d), ridge[:, :, None])[:, :, 0]
        step = target - weights
        promised = objective - penalty(target) - c * loss - (gradient * step).sum(1) - 0.5 * np.einsum("ki,kij,kj->k", step, hessian, step)
        done |= better & (promised <= tolerance * (objective + 1e-12))
        steps = np.where(done[:, None], 0, np.where(better[:, None], step, steps / 2))
        if done.all():
            break
        weights = best + steps
    return best, objectives


def search_linear_svc(train: DataFrame, penalties=PENALTIES, strengths=STRENGTHS) -> tuple[DataFrame, dict]:
    """Every candidate's mean share of correct predictions over the folds and its
    objective on all rows; and the best candidate with its weights.

    ``train`` has features, healthy and fold.  Candidates rank by accuracy, then
    by the lower c, then L1 first.
    """
    folds = [r["fold"] for r in train.select("fold").distinct().orderBy("fold").collect()]
    candidates = [(p, c) for c in sorted(strengths) for p in penalties]
    fits = [Fit(p, c, f) for p, c in candidates for f in [*folds, -1]]
    weights, objectives = fit_all(train, fits)
    left_out = np.array([f.left_out for f in fits])

    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                x, y = _design(batch)
                own = batch["fold"].to_numpy()[:, None] == left_out
                right = own & ((x @ weights.T > 0) == (y > 0))
                yield pd.DataFrame({"fit": np.arange(len(fits)), "rows": own.sum(0), "right": right.sum(0)})

    counts = train.select("features", "healthy", "fold").mapInPandas(check, "fit int, rows long, right long")
    shares = {r["fit"]: r["share"] for r in counts.groupBy("fit").agg(F.try_divide(F.sum("right"), F.sum("rows")).alias("share")).collect()}
    rows = []
    for i, (p, c) in enumerate(candidates):
        first = i * (len(folds) + 1)
        rows.append((p, float(c), float(np.mean([shares[first + j] for j in range(len(folds))])), float(objectives[first + len(folds)]), first + len(folds)))
    rows.sort(key=lambda r: (-round(r[2], 12), r[1], r[0]))
    table = train.sparkSession.createDataFrame([(*r[:4], rank) for rank, r in enumerate(rows, 1)],
                                               "penalty string, c double, mean_accuracy double, objective double, rank int")
    return table, {"penalty": rows[0][0], "c": rows[0][1], "weights": weights[rows[0][4]].tolist()}
