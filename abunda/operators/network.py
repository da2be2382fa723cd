"""A feed-forward network trained in mini-batches inside partitions.

ReLU hidden layers, one sigmoid output, cross-entropy loss.  In every pass each
partition takes Adam steps on its own batches, starting from the common state;
the states (weights and both moments) are then averaged by rows.  Only such
averages, whose size depends on the layers alone, reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from abunda.functions import hash_draw
from abunda.session import store

ROWS_PER_PARTITION = 1 << 14


def layers(flat: np.ndarray, widths: list[int]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Weights and biases of each layer, as views of ``flat``."""
    views, at = [], 0
    for n_in, n_out in zip(widths, widths[1:]):
        split = at + n_in * n_out
        views.append((flat[at:split].reshape(n_in, n_out), flat[split:split + n_out]))
        at = split + n_out
    return views


def activations(flat: np.ndarray, widths: list[int], rows: np.ndarray) -> list[np.ndarray]:
    """The input and the output of every layer; the last is the probability of class 1."""
    values = [rows]
    for weights, bias in layers(flat, widths):
        values.append(np.maximum(values[-1] @ weights + bias, 0))
    weights, bias = layers(flat, widths)[-1]
    values[-1] = 0.5 + 0.5 * np.tanh(0.5 * (values[-2] @ weights + bias))
    return values


def loss_gradient(flat: np.ndarray, widths: list[int], rows: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Gradient of the mean cross-entropy by backpropagation."""
    values = activations(flat, widths, rows)
    gradient = np.zeros_like(flat)
    error = (values[-1] - labels[:, None]) / len(labels)
    for (weights, _), (by_weights, by_bias), inputs in reversed(
            list(zip(layers(flat, widths), layers(gradient, widths), values))):
        by_weights[:] = inputs.T @ error
        by_bias[:] = error.sum(0)
        error = (error @ weights.T) * (inputs > 0)
    return gradient


def _initial(widths: list[int], seed: int) -> np.ndarray:
    rng = np.random.default_rng(seed)
    flat = np.zeros(sum((a + 1) * b for a, b in zip(widths, widths[1:])))
    for weights, _ in layers(flat, widths):
        limit = np.sqrt(6 / sum(weights.shape))
        weights[:] = rng.uniform(-limit, limit, weights.shape)
    return flat


def _one_pass(state: np.ndarray, steps: int, widths: list[int], batch: int, rate: float):
    """Adam steps on a partition's batches; gives the new state, its steps and its rows."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        (flat, mean, square), step, seen = state.copy(), steps, 0
        for frame in frames:
            rows, labels = np.stack(frame["features"].to_numpy()), frame["healthy"].to_numpy(float)
            for at in range(0, len(rows), batch):
                gradient = loss_gradient(flat, widths, rows[at:at + batch], labels[at:at + batch])
                step += 1
                mean += 0.1 * (gradient - mean)
                square += 0.001 * (gradient ** 2 - square)
                flat -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-7)
            seen += len(rows)
        if seen:
            yield pd.DataFrame({"state": [np.r_[flat, mean, square, step]], "seen": [float(seen)]})
    return run


def fit_network(train: DataFrame, hidden: tuple[int, ...] = (64, 32), passes: int = 10, batch: int = 64,
                rate: float = 0.001, seed: int = 42) -> tuple[np.ndarray, list[int]]:
    """Fit on rows (sample_id, healthy, features); returns the weights and layer widths.

    A partition has about ``ROWS_PER_PARTITION`` rows in an order drawn by hash,
    so the result does not depend on how the input was partitioned.
    """
    first = train.select("features").first()
    if first is None:
        raise ValueError("a network needs training rows")
    widths = [len(first["features"]), *hidden, 1]
    parts = -(-train.count() // ROWS_PER_PARTITION)
    rows = store(train.repartition(parts, "sample_id")
                 .sortWithinPartitions(hash_draw(seed, "network", "sample_id"), "sample_id")
                 .select("features", "healthy"), "network-rows")
    flat = _initial(widths, seed)
    state, steps = np.stack([flat, np.zeros_like(flat), np.zeros_like(flat)]), 0
    for _ in range(passes):
        fitted = rows.mapInPandas(_one_pass(state, steps, widths, batch, rate), "state array<double>, seen double")
        average = fitted.select(Summarizer.mean(array_to_vector("state"), F.col("seen")).alias("s")).first()["s"].toArray()
        state, steps = average[:-1].reshape(3, -1), round(average[-1])
    return state[0], widths


def network_scores(rows: DataFrame, flat: np.ndarray, widths: list[int]) -> DataFrame:
    """Rows (split, sample_id, healthy) with the network's ``score``."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                found = activations(flat, widths, np.stack(frame["features"].to_numpy()))[-1][:, 0]
                yield frame.drop(columns="features").assign(score=found)

    return rows.select("split", "sample_id", F.col("healthy").cast("int").alias("healthy"), "features").mapInPandas(
        run, "split string, sample_id string, healthy int, score double")
