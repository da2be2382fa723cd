"""Exact search by inner product against all products."""

import numpy as np
import pytest

from abunda.llm import vector_search


@pytest.mark.parametrize("bucket_rows", [50, 8192])
def test_equals_all_products(spark, monkeypatch, bucket_rows):
    monkeypatch.setattr(vector_search, "BUCKET_ROWS", bucket_rows)
    monkeypatch.setattr(vector_search, "QUERY_ROWS", 40)
    rng = np.random.default_rng(1)
    vectors = rng.integers(-9, 10, (600, 8)) * rng.choice([1, 1, 1, 7], 600)[:, None]
    vectors[::3] = vectors[0]
    vectors[7] = 0
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    table = spark.createDataFrame(rows + [(900, None), (901, [1, None])], "vec_id long, vector array<long>")
    found = vector_search.nearest_by_product(table, table.filter("vec_id % 20 = 0"), 5)
    want = set()
    for q in range(0, 600, 20):
        order = sorted((-int(vectors[i] @ vectors[q]), i) for i in range(600) if i != q)[:5]
        want |= {(q, rank, i, -score) for rank, (score, i) in enumerate(order, 1)}
    assert {tuple(r) for r in found.collect()} == want


def test_empty_and_single(spark):
    table = spark.createDataFrame([(0, [3, 4])], "vec_id long, vector array<long>")
    assert vector_search.nearest_by_product(table, table).count() == 0
    assert vector_search.nearest_by_product(table.limit(0), table.limit(0)).count() == 0


def test_vectors_near_an_axis_are_found(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BUCKET_ROWS", 100)
    rng = np.random.default_rng(3)
    vectors = rng.integers(-12, 13, (1500, 6))
    vectors[np.arange(1500), rng.integers(0, 6, 1500)] = rng.choice([-100, 100], 1500)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, vector array<long>")
    found = vector_search.nearest_by_product(table, table.filter("vec_id % 15 = 0"), 5)
    want = set()
    for q in range(0, 1500, 15):
        order = sorted((-int(vectors[i] @ vectors[q]), i) for i in range(1500) if i != q)[:5]
        want |= {(q, rank, i, -score) for rank, (score, i) in enumerate(order, 1)}
    assert {tuple(r) for r in found.collect()} == want
