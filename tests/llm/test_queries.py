"""Jobs over whole tables against plain Python: their columns, scaling and labels."""

import hashlib
import os

import duckdb
import numpy as np
import pytest

from abunda.llm import queries


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def test_hard_negatives_of_all_embeddings(spark, folder):
    rows = duckdb.sql(f"SELECT vec_id, label, embedding FROM '{folder}/embeddings.parquet'").fetchall()
    rows = [(i, (lab + 1) % 10 if i % 7 == 0 else lab, np.floor(np.array(v, float) * 256)) for i, lab, v in rows
            if lab is not None and v is not None and None not in v and np.isfinite(v).all()]
    ids, labels, vectors = np.array([r[0] for r in rows]), np.array([r[1] for r in rows]), np.stack([r[2] for r in rows])
    want = []
    for anchor, label, q in rows:
        if anchor % 100:
            continue
        scores = (vectors @ q).astype(int)
        order = [j for j in np.lexsort((ids, -scores)) if ids[j] != anchor]
        for p in [j for j in order if labels[j] == label][:5]:
            fits = [j for j in order if labels[j] != label and 30 * scores[p] <= 100 * scores[j] <= 90 * scores[p]][:10]
            want += [(anchor, ids[p], rank, ids[j], scores[p], scores[j]) for rank, j in enumerate(fits, 1)]
    found = queries.hard_negative_embeddings(spark, folder).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score").collect()
    assert len(want) > 50 and sorted(map(tuple, found)) == sorted(tuple(map(int, w)) for w in want)


def test_archives_of_all_pages(spark, folder):
    pages = [(i, (html or "").encode()) for i, html in duckdb.sql(f"SELECT page_id, html FROM '{folder}/pages.parquet'").fetchall()]
    first = {}
    for i, data in sorted(pages):
        first.setdefault(data, i)
    want = [(i, len(data), hashlib.sha256(data).hexdigest(), *(("revisit", first[data]) if len(data) >= 100 and first[data] != i else ("response", None)))
            for i, data in pages]
    found = queries.archived_pages(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to").collect()
    assert sorted(map(tuple, found)) == sorted(want)


def test_resampling_draws_a_tenth_of_long_documents(spark, folder):
    found = queries.target_resampled(spark, folder).collect()
    drawn = sorted((r for r in found if r["rank"]), key=lambda r: r["rank"])
    assert len(found) == duckdb.sql(f"SELECT count(*) FROM '{folder}/documents.parquet'").fetchall()[0][0]
    assert [r["rank"] for r in drawn] == list(range(1, sum(r.n_features >= 20 for r in found) // 10 + 1))
    assert [(r.score, -r.doc_id) for r in drawn] == sorted(((r.score, -r.doc_id) for r in drawn), reverse=True)
    assert min(r.score for r in drawn) >= max(r.score for r in found if r.n_features >= 20 and not r["rank"])
