"""Importance resampling and its sort against plain Python over small tables with odd rows."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

from pyspark.sql import functions as F

from abunda.llm import radix_sort, resampling

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def expected(docs, target, percent, min_words, longest_run):
    def features(text):
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [" ".join(words[i:i + n]) for n in range(1, longest_run + 1) for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(r.encode()) % 10000 for r in runs]

    ours = Counter(b for _, t in docs for b in features(t)[1])
    theirs = Counter(b for t in target for b in features(t)[1])
    rows = []
    for doc_id, text in docs:
        n_words, buckets = features(text)
        weight = sum(math.floor(1000 * math.log((theirs[b] + 1) * (ours.total() + 10000)
                                                / ((ours[b] + 1) * (theirs.total() + 10000)))) for b in buckets)
        h = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32)))
        rows.append((doc_id, len(buckets), weight, score, doc_id is not None and n_words >= min_words))
    drawn = sorted((r for r in rows if r[4]), key=lambda r: (-r[3], r[0]))
    drawn = drawn[:len(drawn) * percent // 100]
    ranks = {}
    for rank, row in enumerate(drawn, 1):
        ranks.setdefault(row[:4], []).append(rank)
    return sorted(((*r[:4], (ranks.get(r[:4]) or [None]).pop(0) if ranks.get(r[:4]) else None) for r in rows), key=repr)


def test_draw_equals_plain_python(spark):
    rng = random.Random(5)
    words = [f"{rng.choice('abcÄß')}{i}" for i in range(300)] + ["Ünï", "X-Y", "a_b", "٣"]
    docs = [(i, " ".join(rng.choices(words, k=rng.randrange(60)))) for i in range(400)]
    docs += [(400, None), (401, ""), (402, "\x7f!"), (None, docs[3][1]), (7, docs[7][1]), (-5, "same words " * 4000)]
    target = [" ".join(rng.choices(words[:40], k=50)) for _ in range(9)] + [None, ""]
    table = spark.createDataFrame([(i, t, "x", 1) for i, t in docs], "doc_id long, text string, weight string, rank int")
    bench = spark.createDataFrame([(t, 1) for t in target], "text string, item int")
    for percent, run in ((10, 1), (50, 2)):
        found = resampling.resample_toward(table, bench, percent=percent, longest_run=run)
        assert sorted(map(tuple, found.collect()), key=repr) == expected(docs, target, percent, 20, run)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert resampling.resample_toward(empty, empty).count() == 0
    one = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    assert resampling.resample_toward(one, empty, percent=100, min_words=1).first()["rank"] == 1


def test_sort_places_every_row(spark):
    rng = random.Random(2)
    rows = [(rng.choice([-1 << 63, (1 << 63) - 1, 0, 5, rng.randrange(1 << 40)]), rng.randrange(-5, 5000), "x")
            for _ in range(3000)]
    rows += rows[:700] + [rows[0]] * 900
    table = spark.createDataFrame(rows, "a long, b long, carried string").repartition(5)
    for keys in (["a", "b"], ["b"]):
        found = radix_sort.radix_sort(table, keys).orderBy("place").collect()
        assert [r.place for r in found] == list(range(len(rows)))
        assert [tuple(r[k] for k in keys) for r in found] == sorted(tuple({"a": a, "b": b}[k] for k in keys) for a, b, _ in rows)
        assert all(r.carried == "x" for r in found)
    assert radix_sort.radix_sort(table.filter(F.lit(False)), ["a"]).count() == 0
