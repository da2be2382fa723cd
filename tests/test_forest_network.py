"""Shared fits of the forest search, and the mini-batch network."""

import numpy as np
import pytest
from abunda.operators import network


@pytest.fixture(scope="module")
def planted(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(300, 4))
    y = (x[:, 0] * x[:, 1] + 0.5 * x[:, 2] + 0.4 * rng.normal(size=300) > 0).astype(int)
    rows = [("test" if i % 4 == 0 else "train", f"s{i:04d}", int(y[i]), x[i].tolist()) for i in range(300)]
    return spark.createDataFrame(rows, "split string, sample_id string, healthy int, features array<double>").coalesce(1)


def test_network_gradient_matches_differences():
    rng = np.random.default_rng(1)
    widths = [3, 5, 4, 1]
    flat = network._initial(widths, 1) + 0.05
    x, y = rng.normal(size=(20, 3)), rng.integers(0, 2, 20)

    def loss(w):
        p = network.activations(w, widths, x)[-1][:, 0]
        return -np.mean(np.log(np.where(y == 1, p, 1 - p)))

    steps = np.eye(len(flat)) * 1e-6
    numeric = [(loss(flat + s) - loss(flat - s)) / 2e-6 for s in steps]
    np.testing.assert_allclose(network.loss_gradient(flat, widths, x, y), numeric, atol=1e-6)
