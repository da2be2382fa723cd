"""Corpus operators against plain Python over small tables with odd rows.

All texts, names, numbers and keys are made up for the tests.
"""

import hashlib
import itertools
import random
import re
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from abunda.llm import (decontamination, language, line_runs, mixing, near_copies, personal_data,
                        repeated_passages, secret_scan, sharding)

SCHEMA = "doc_id long, text string, lang string, source string, size string, shard string"


def table(spark, texts, sources=None):
    rows = [(i, t, None, (sources or {}).get(i, "s"), "own", None) for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA)


def words(rng, n):
    return [rng.choice("abcdefgh") + rng.choice("aeiou") + rng.choice("lmnrst") + str(rng.randrange(40)) for _ in range(n)]


def test_empty_tables_give_empty_results(spark):
    empty = table(spark, [])
    bench = spark.createDataFrame([(1, None), (None, "x")], "item_id long, text string")
    for found in (sharding.shard_documents(empty), mixing.mix_sources(empty), line_runs.drop_repeated_lines(empty),
                  near_copies.near_copy_groups(empty), repeated_passages.drop_repeated_passages(empty),
                  personal_data.find_personal_data(empty), secret_scan.find_secrets(empty),
                  decontamination.find_benchmark_leaks(empty, bench),
                  language.identify_languages(empty, language.train_language_network(empty))):
        assert found.count() == 0


def test_shards_are_even_and_slots_gapless(spark):
    rng = random.Random(1)
    texts = [(i, "copied text " * 30 if i % 3 == 0 else "é" * rng.randrange(600)) for i in range(900)]
    texts += [(None, None), (5, texts[5][1]), (901, "")]
    rows = sharding.shard_documents(table(spark, texts), 6).collect()
    assert Counter(r.doc_id for r in rows) == Counter(i for i, _ in texts)
    by_shard = defaultdict(list)
    for r in rows:
        data = (r.text or "").encode()
        assert (r["size"], r.text_crc32) == (len(data) + 8, zlib.crc32(data))
        by_shard[r.shard].append(r)
    sizes = [sum(r["size"] for r in part) for part in by_shard.values()]
    assert len(sizes) == 6 and max(sizes) - min(sizes) < 0.05 * sum(sizes) / 6
    assert all(sorted(r.slot for r in part) == list(range(len(part))) for part in by_shard.values())


def test_poisson_counts_invert_the_distribution(spark):
    rows = spark.range(20000).select(mixing.poisson_count(F.lit(2.5), mixing.uniform_draw("id"), 16.0).alias("n"))
    counts = Counter(r.n for r in rows.collect())
    p = np.exp(-2.5)
    for n in range(7):
        assert abs(counts[n] / 20000 - p) < 0.012
        p *= 2.5 / (n + 1)


def test_mixing_follows_weights(spark):
    sources = {i: "big" if i < 3000 else "small" if i < 4000 else None for i in range(4200)}
    mixed = mixing.mix_sources(table(spark, [(i, "t") for i in sources], sources), {"big": 1, "small": 3})
    got = Counter(r.source for r in mixed.collect())
    assert abs(got["big"] / 840 - 1) < 0.15 and abs(got["small"] / 2520 - 1) < 0.15 and abs(got[None] / 840 - 1) < 0.2
    assert mixed.columns == [*SCHEMA.replace(" long", "").replace(" string", "").split(", "), "copy"]


def test_lines_stay_in_the_last_document_only(spark):
    often, rare, short = " A line that\tmany documents share, É. \r", "b" * 45, "short line"
    texts = [(i, "\n".join([often if i % 2 else often.strip().upper().replace("É", "É"), rare if i < 4 else str(i), short]))
             for i in range(9)]
    texts += [(20, None), (21, ""), (22, often + "\n" + often), (None, often)]
    got = {r.doc_id: (r.n_lines, r.n_dropped, r.kept_text) for r in line_runs.drop_repeated_lines(table(spark, texts)).collect()}
    for i, text in texts[:9]:
        assert got[i] == (3, 0 if len(often.strip()) < 40 else 1, "\n".join(text.split("\n")[len(often.strip()) >= 40:]))
    assert got[20] == got[21] == (1, 0, "") and got[22] == (2, 0, often + "\n" + often) and got[None] == (1, 0, often)


def test_line_runs_are_merged_in_levels(spark):
    runs = line_runs.LineRuns(spark, fanout=2)
    for doc in (5, 4, 3):
        runs.add(spark.createDataFrame([(doc, b"same"), (doc, b"own%d" % doc)], "doc_id long, line binary"))
    assert [len(level) for level in runs.levels] == [1, 1]
    got = {(bytes(r.line), r.n_docs, r.keeper) for r in line_runs.merged(runs.rows()).collect()}
    assert got == {(b"same", 3, 5), (b"own5", 1, 5), (b"own4", 1, 4), (b"own3", 1, 3)}


def test_long_texts_take_time_in_proportion(spark):
    """A text of many distinct lines, and one random token of a megabyte."""
    lines = [f"line {i} of a long text that others repeat in part" for i in range(100_000)]
    texts = [(1, "\n".join(lines)), *((i, "\n".join(lines[::2])) for i in range(2, 6))]
    start = time.monotonic()
    found = {r.doc_id: (r.n_lines, r.n_dropped, r.kept) for r in line_runs.drop_repeated_lines(table(spark, texts)).select(
        "doc_id", "n_lines", "n_dropped", F.md5("kept_text").alias("kept")).collect()}
    kept = hashlib.md5("\n".join(lines[1::2]).encode()).hexdigest()
    assert found[1] == (100_000, 50_000, kept) and found[2][:2] == found[4][:2] == (50_000, 50_000)
    assert found[5][:2] == (50_000, 0)
    rng = random.Random(5)
    token = "".join(rng.choices(secret_scan.ALPHABET, k=1_000_000))
    row = secret_scan.find_secrets(table(spark, [(1, f"see {token} password={token[:50]}")])).first()
    assert [s["end"] - s["start"] for s in row.known] == [59]
    assert time.monotonic() - start < 120


def test_lines_equal_plain_python(spark):
    rng = random.Random(8)
    pool = [f"  Shared LINE number {i} with a tail of ordinary words \t" for i in range(30)] + ["short", "", "É" * 45, "é" * 45]
    texts = {i: "\n".join(rng.choices([*pool, *map(str.upper, pool)], k=rng.randrange(12))) for i in range(60)}
    fold = lambda line: line.strip(" \t\n\v\f\r").translate({c: c + 32 for c in range(65, 91)})
    holders = defaultdict(set)
    for i, text in texts.items():
        for line in text.split("\n"):
            holders[fold(line)].add(i)
    cut = {k: max(v) for k, v in holders.items() if len(k) >= 40 and len(v) >= 5}
    want = {i: "\n".join(x for x in t.split("\n") if cut.get(fold(x), i) == i) for i, t in texts.items()}
    for batches in (None, 1, 7):
        got = {r.doc_id: r.kept_text for r in line_runs.drop_repeated_lines(table(spark, texts.items()), batches=batches).collect()}
        assert got == want and got != texts


def test_alignment_keeps_to_its_band(monkeypatch):
    """Few and frequent shingles, against the table method for common subsequences."""
    rng = random.Random(4)
    monkeypatch.setattr(near_copies, "FREQUENT", 3)
    for _ in range(400):
        a = [rng.randrange(rng.choice([2, 9, 60])) for _ in range(rng.randint(1, 40))]
        b = [x for x in a if rng.random() < 0.95] + [rng.randrange(9) for _ in range(rng.randrange(3))]
        best = [0] * (len(b) + 1)
        for x in a:
            best = [0, *itertools.accumulate((max(up, corner + (x == y)) for y, up, corner in zip(b, best[1:], best)), max)]
        full = best[-1] / (len(a) + len(b) - best[-1])
        got = near_copies.aligned_similarity(np.array(a, np.uint64), np.array(b, np.uint64), 0.8)
        assert got == pytest.approx(full if full >= 0.8 - 1e-12 else 0)


def test_near_copies_equal_brute_force(spark):
    rng = random.Random(3)
    texts = {}
    for group in range(12):
        base = words(rng, rng.choice([3, 40, 200, 900]))
        for _ in range(6):
            text = list(base)
            for _ in range(rng.choice([0, 1, 1, 2, 5]) * len(base) // 200):
                text[rng.randrange(len(text))] = "edited"
            texts[len(texts)] = " ".join(text)
    texts |= {100: "", 101: None, 102: "  ", 103: "x " * 20000}
    sets = {i: {tuple(w[j:j + 5]) for j in range(max(1, len(w) - 4))} for i, t in texts.items() if (w := (t or "").split())}
    group = {i: i for i in texts}
    group[101] = 100
    for _ in range(6):
        for a in sets:
            for b in sets:
                if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = near_copies.near_copy_groups(table(spark, [*texts.items(), (3, texts[3]), (None, "x")]))
    assert {r.doc_id: r.group_id for r in found.collect()} == group
    kept = near_copies.drop_near_copies(table(spark, [*texts.items(), (0, texts[0]), (None, "x")]))
    assert sorted(r.doc_id if r.doc_id is not None else -1 for r in kept.collect()) == sorted({*group.values(), -1})


@pytest.mark.parametrize("threshold", [0.6, 0.8])
def test_banded_alignment_equals_the_full_table(threshold):
    rng = np.random.default_rng(2)
    for _ in range(300):
        a = rng.integers(0, 30, rng.integers(1, 40)).astype(np.uint64)
        b = np.delete(a, rng.integers(0, len(a), rng.integers(0, 4)))
        b = np.insert(b, rng.integers(0, len(b) + 1, rng.integers(0, 4)), 99).astype(np.uint64)
        best = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1, j + 1] = best[i, j] + 1 if x == y else max(best[i, j + 1], best[i + 1, j])
        full = best[-1, -1] / (len(a) + len(b) - best[-1, -1])
        assert near_copies.aligned_similarity(a, b, threshold) == pytest.approx(full if full >= threshold else 0)


def test_repeated_passages_equal_brute_force(spark):
    rng = random.Random(4)
    shared = [words(rng, 70) for _ in range(3)]
    texts = {i: words(rng, rng.randrange(120)) + rng.choice(shared)[rng.randrange(20):] + words(rng, rng.randrange(60)) for i in range(30)}
    texts |= {30: ["same"] * 130, 31: ["same"] * 60, 32: texts[4], 33: []}
    first = {}
    for i in sorted(texts):
        for p in range(len(texts[i]) - 49):
            first.setdefault(tuple(texts[i][p:p + 50]), i)
    want = {40: (0, 0, "")}
    for i, w in texts.items():
        gone = {q for p in range(len(w) - 49) if first[tuple(w[p:p + 50])] < i for q in range(p, p + 50)}
        want[i] = (len(w), len(gone), " ".join(x for q, x in enumerate(w) if q not in gone))
    docs = table(spark, [*((i, "\t ".join(w) + "\n") for i, w in texts.items()), (40, None)])
    found = repeated_passages.drop_repeated_passages(docs).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in found} == want


def test_benchmark_items_are_found_whole_or_nearly(spark):
    rng = random.Random(5)
    items = [words(rng, n) for n in (8, 12, 25, 60, 300)]
    edited = items[3][:20] + ["edited"] + items[3][21:]
    half = items[3][:30] + words(rng, 30)
    texts = {i: words(rng, 37 * i) + item + words(rng, 50) for i, item in enumerate(items)}
    texts |= {10: words(rng, 5) + edited, 11: half + words(rng, 400), 12: words(rng, 3000)}
    bench = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)] + [(9, None), (8, "too short")], "item_id long, text string")
    docs = table(spark, [*((i, ", ".join(w).upper()) for i, w in texts.items()), (20, None), (21, "")])
    want = {(i, i) for i in range(5)} | {(10, 3)}
    for block_chars in (4 << 20, 500):
        found = decontamination.find_benchmark_leaks(docs, bench, block_chars=block_chars)
        assert {(r.doc_id, r.item_id) for r in found.collect()} == want
    assert {r.doc_id for r in decontamination.drop_leaking_documents(docs, bench).collect()} == {11, 12, 20, 21}


EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"


def test_personal_data_formats_equal_their_patterns():
    rng = random.Random(6)
    for _ in range(3000):
        text = "".join(rng.choice(["a", "b1", ".", "@", "-", " ", "12", "255", "+", "(", "é"]) for _ in range(30))
        assert list(personal_data.emails(text)) == [m.span() for m in re.finditer(EMAIL, text)]
        parts = [m for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)]
        assert list(personal_data.addresses(text)) == [m.span() for m in parts if all(int(x) < 256 for x in m[0].split("."))]
    assert list(personal_data.cards("no 4111 1111-1111 1111 4111111111111112")) == []
    assert list(personal_data.cards("no 4111 1111-1111 1111, 4111111111111112")) == [(3, 22)]


def test_contexts_reveal_identifiers_of_no_fixed_format(spark):
    texts = [(i, f"é. Please write to user{i}@mail.example at once") for i in range(12)]
    texts += [(20, "Please write to jane#42 at once"), (21, "It cost 1234567 in all"), (22, None), (23, "9" * 20000)]
    got = {r.doc_id: r for r in personal_data.find_personal_data(table(spark, texts)).collect()}
    assert [tuple(s) for s in got[3].known] == [("email", 19, 37)] and got[3].revealed == []
    assert [tuple(s) for s in got[20].revealed] == [("context", 16, 23)]
    assert not any(got[i].known or got[i].revealed for i in (21, 22, 23))


def test_secrets_by_format_and_by_randomness(spark):
    rng = random.Random(7)
    key = lambda n: "".join(rng.choice("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789") for _ in range(n))
    plain = "the configuration_reader2 opens internationalisation_table3 and closes it "
    texts = [(i, f"é {plain} Password = '{key(40)}' {plain}") for i in range(80)]
    texts += [(100, f"{plain} x {key(38)}7a end"), (101, plain * 50), (102, None), (103, "token: short secret=" + "f" * 12),
              (104, "AKIA" + "Q" * 14 + " " + "0123456789abcdef" * 3)]
    got = {r.doc_id: r for r in secret_scan.find_secrets(table(spark, texts)).collect()}
    spans = lambda i, part: [(s.kind, s.start, s.end) for s in got[i][part]]
    start = texts[0][1].index("Password")
    assert spans(0, "known") == [("assign", start, start + 52)] and spans(0, "random") == []
    assert spans(100, "random") == [("random", len(plain) + 3, len(plain) + 43)]
    assert not any(spans(i, part) for i in (101, 102) for part in ("known", "random"))
    assert spans(103, "known") == [("assign", 13, 32)]
    assert spans(104, "known") == [("access", 0, 18), ("hex", 19, 67)]


def test_languages_are_told_apart_on_held_out_texts(spark):
    rng = random.Random(8)
    syllables = {"aa": ["ka", "lu", "mi", "to"], "bb": ["sch", "ei", "ung", "ß"], "cc": ["что", "не", "на", "ла"]}
    text = lambda lang: " ".join("".join(rng.choices(syllables[lang], k=rng.randrange(1, 5))) for _ in range(30))
    rows = [(i, text(lang), lang) for i, lang in enumerate(list(syllables) * 60)]
    docs = spark.createDataFrame(rows + [(900, None, "aa"), (901, "12 ... %", "bb"), (902, text("aa") * 500, None), (903, "½ ² 12", "aa"),
                                         (904, " ".join(text(x) for x in ["aa", "aa", "bb", "bb", "cc"] * 9), None)], "doc_id long, text string, lang string")
    network = language.train_language_network(docs.filter("doc_id % 4 <> 2"))
    got = {r.doc_id: (r.lang_pred, r.score) for r in language.identify_languages(docs, network).collect()}
    held_out = [i for i in range(180) if i % 4 == 2]
    assert np.mean([got[i][0] == rows[i][2] for i in held_out]) > 0.95
    assert got[900] == got[901] == got[903] == ("und", 0.0) and got[902][0] == "aa" and all(0 <= s <= 1 for _, s in got.values())
    assert {r.doc_id for r in language.keep_identified(docs, network).collect()} == {*range(180), 902}


def test_large_buckets_lose_no_link(spark):
    rng = random.Random(9)

    def edited(text, places):
        return [words(rng, 1)[0] if i in places else word for i, word in enumerate(text)]

    base = words(rng, 100)
    texts = [edited(base, [rng.randrange(100)]) for _ in range(60)]
    for _ in range(12):
        near = edited(base, [20, 40])
        texts += [near, edited(near, [60, 80])]
    docs = table(spark, enumerate(map(" ".join, texts)))
    some, every = ({r.doc_id: r.group_id for r in near_copies.near_copy_groups(docs, sketches=4, chosen=1, hubs=hubs).collect()}
                   for hubs in (8, len(texts)))
    assert some == every


def test_benchmark_items_with_changed_words_are_found(spark):
    rng = random.Random(10)
    items, texts = [words(rng, n) for n in [5, 6, *range(30, 200, 2)]], {}
    shingles = lambda w: {tuple(w[j:j + 5]) for j in range(len(w) - 4)}
    for i, item in enumerate(items):
        for copy in range(6):
            edited = list(item)
            for place in rng.sample(range(len(item)), min(copy, len(item) // 25)):
                edited[place] = "edited"
            if copy == 5 and len(item) > 30:
                edited.insert(len(item) // 2, "inserted")
            texts[100 * i + copy] = words(rng, 20) + edited + words(rng, 20)
    want = {(d, i) for d, w in texts.items() for i in [d // 100]
            if any(len(shingles(items[i]) & shingles(w[p:p + len(items[i])])) >= 0.8 * len(shingles(items[i])) for p in range(len(w)))}
    bench = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)], "item_id long, text string")
    found = decontamination.find_benchmark_leaks(table(spark, [(d, " ".join(w)) for d, w in texts.items()]), bench).collect()
    assert {(r.doc_id, r.item_id) for r in found} == want and len(want) > 400
    assert all(abs(r.start_word - 20) <= 1 for r in found)


def test_small_sources_get_their_whole_share(spark):
    sources = {i: "tiny" if i < 4 else "small" if i < 40 else "big" for i in range(9000)}
    docs = table(spark, [(i, "t") for i in sources], sources)
    got = Counter(r.source for r in mixing.mix_sources(docs).collect())
    assert all(abs(got[source] / 3000 - 1) < 0.1 for source in ("tiny", "small", "big"))
    capped = Counter(r.source for r in mixing.mix_sources(docs, max_mean=16.0).collect())
    assert capped["tiny"] < 120 and capped["small"] < 800
