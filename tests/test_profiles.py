"""Current profiles when one sample holds most of the delivered rows."""

import datetime as dt
import itertools
import random

from abunda.operators import profiles as pr
from abunda.operators.diversity import diversity_by_rank

SCHEMA = ("sample_id string, study_name string, taxon string, rel_abundance double, "
          "released_at timestamp, loaded_at timestamp")


def _brute_force(rows):
    """The rules of current profiles, written out row by row in Python."""
    distinct = {r[:5] for r in rows}
    latest = {}
    for s, _, _, _, rel in distinct:
        latest[s] = max(latest.get(s, rel), rel)
    by_pair = {}
    for s, study, taxon, v, rel in distinct:
        if rel == latest[s]:
            by_pair.setdefault((s, taxon), []).append((study, v, rel))
    out = set()
    for (s, taxon), found in by_pair.items():
        values = {v for _, v, _ in found}
        if len(values) != 1:
            continue
        v = values.pop()
        if v is None or v != v or v <= 0:
            continue
        out.add((s, taxon, max(st for st, _, _ in found), v, found[0][2]))
    return out


def test_hot_sample_with_copies_stale_releases_and_conflicts(spark):
    # made-up deliveries: sample "hot" carries most rows as copies of its
    # two releases, plus a conflicting pair and invalid values
    old, new = dt.datetime(2020, 1, 1), dt.datetime(2021, 1, 1)
    loaded = dt.datetime(2022, 1, 1)
    rows = []
    for copy, t in itertools.product(range(60), range(20)):
        rows.append(("hot", "S1", f"t{t}", float(t), new, loaded + dt.timedelta(days=copy)))
        rows.append(("hot", "S1", f"t{t}", 99.0, old, loaded))
    rows += [("hot", "S1", "t_conflict", 1.0, new, loaded),
             ("hot", "S1", "t_conflict", 2.0, new, loaded),
             ("hot", "S1", "t_null", None, new, loaded),
             ("hot", "S1", "t_nan", float("nan"), new, loaded),
             ("hot", "S1", "t_neg", -1.0, new, loaded)]
    rows += [("cold", "S2", "t1", 5.0, old, loaded), ("cold", "S2", "t1", 5.0, old, loaded),
             ("cold", "S2", "t2", 0.0, old, loaded), ("late", "S3", "t1", 3.0, new, loaded),
             ("late", "S3", "t1", 4.0, old, loaded + dt.timedelta(days=400))]
    random.Random(7).shuffle(rows)
    df = spark.createDataFrame(rows, SCHEMA).repartition(6)
    got = {tuple(r) for r in pr.current_profiles(df).collect()}
    want = _brute_force(rows)
    assert {(s, t) for s, t, *_ in got} == {(s, t) for s, t, *_ in want}
    assert len(got) == 20 - 1 + 1 + 1
    for g in got:
        match = [w for w in want if w[:2] == g[:2]][0]
        assert g[2:4] == match[2:4] and g[4].replace(tzinfo=None) == match[4].replace(tzinfo=None)


def test_copies_collapse_before_the_shuffle(spark):
    df = spark.createDataFrame([("a", "S", "t", 1.0, dt.datetime(2020, 1, 1),
                                 dt.datetime(2020, 1, 1))], SCHEMA)
    plan = pr.current_profiles(df)._jdf.queryExecution().executedPlan().toString()
    first_exchange = plan[plan.index("Exchange"):]
    assert "Aggregate" in first_exchange.split("\n", 1)[1].split("Scan")[0]


def test_rows_are_never_dealt_out_by_study(spark):
    df = spark.createDataFrame([("a", "S", "t", 1.0, dt.datetime(2020, 1, 1),
                                 dt.datetime(2020, 1, 1))], SCHEMA)
    plan = pr.current_profiles(df)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(_study" not in plan and "hashpartitioning(sample_id" in plan


def test_ranks_multiply_rows_only_after_the_last_exchange(spark):
    day = dt.datetime(2020, 1, 1)
    df = spark.createDataFrame([("a", "S", "k__A|p__B", 1.0, day, day), ("a", "S", "k__A|p__C", 3.0, day, day)], SCHEMA)
    out = diversity_by_rank(pr.current_profiles(df), df)
    assert "hashpartitioning(sample_id, rank" not in out._jdf.queryExecution().executedPlan().toString()
    got = {r["rank"]: (r.clades, r.top_clade, r.top_share) for r in out.collect()}
    assert got["k"] == (1, "k__A", 1.0) and got["p"] == (2, "k__A|p__C", 0.75) and len(got) == 7
