"""Hard negatives against all products."""

import numpy as np
import pytest

from abunda.llm import hard_negatives

SCHEMA = "vec_id long, label int, vector array<long>"


def expected(rows, anchors, n_positives, k):
    def score(a, b):
        return sum(x * y for x, y in zip(a, b))

    want = []
    for anchor, label, q in anchors:
        others = sorted((-score(v, q), i, lab) for i, lab, v in rows if i != anchor)
        for s, p, _ in [r for r in others if r[2] == label][:n_positives]:
            fits = [r for r in others if r[2] != label and 30 * -s <= 100 * -r[0] <= 90 * -s][:k]
            want += [(anchor, p, rank, i, -s, -r) for rank, (r, i, _) in enumerate(fits, 1)]
    return sorted(want)


@pytest.mark.parametrize("tree_rows,most_trees", [(64, 4096), (40, 3), (4096, 4096)])
def test_equals_all_products(spark, monkeypatch, tree_rows, most_trees):
    for name, value in {"TREE_ROWS": tree_rows, "MOST_TREES": most_trees, "LEAF_ROWS": 8, "FAN_OUT": 3, "ANCHOR_ROWS": 9}.items():
        monkeypatch.setattr(hard_negatives, name, value)
    rng = np.random.default_rng(4)
    centres = rng.integers(-20, 21, (5, 6))
    vectors = [(i, int(rng.integers(5)), (centres[i % 5] + rng.integers(-6, 7, 6)).tolist()) for i in range(700)]
    vectors = [(i, label, vectors[3][2] if i % 3 == 0 else v) for i, label, v in vectors]
    vectors += [(701, 1, [0] * 6), (702, 2, [5, 5]), (5, 3, vectors[5][2]), (703, 9, [40, -40, 40, 0, 1, 2])]
    table = spark.createDataFrame(vectors + [(800, None, [1]), (801, 1, None), (802, 1, [None, 2]), (None, 1, [1])], SCHEMA)
    anchors = table.filter("vec_id % 20 = 0 or vec_id > 700")
    found = hard_negatives.mine_hard_negatives(table, anchors, 5, 10)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert sorted(map(tuple, found.collect())) == expected(vectors, [v for v in vectors if v[0] % 20 == 0 or v[0] > 700], 5, 10)


def test_box_bounds_hold_every_product():
    rng = np.random.default_rng(0)
    vectors, queries = rng.integers(-9, 10, (300, 5)).astype(float), rng.integers(-9, 10, (40, 5)).astype(float)
    tree = hard_negatives.PackedTree(vectors, 16, 4)
    assert sorted(tree.order) == list(range(300))
    products = queries @ vectors.T
    for lows, highs in tree.levels:
        least, most = hard_negatives.product_bounds(queries, lows, highs)
        assert (least.min(1) <= products.min(1)).all() and (most.max(1) >= products.max(1)).all()


def test_empty_and_single(spark):
    one = spark.createDataFrame([(0, 1, [3, 4])], SCHEMA)
    assert hard_negatives.mine_hard_negatives(one, one).count() == 0
    assert hard_negatives.mine_hard_negatives(one.limit(0), one).count() == 0
    assert hard_negatives.mine_hard_negatives(one, one.limit(0)).count() == 0
