"""Exact, reproducible splitting, balancing and fold assignment.

Class counts are exact: quotas are computed from the per-class counts (one
row per class, the only state that reaches the driver), and rows are chosen
by their rank inside the class under a hash draw of (seed, purpose,
sample_id).  The rank is computed by ``rank_within``, so no class is ever
funnelled through one task, and the outcome does not depend on partitioning
or row order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from abunda.functions import hash_key
from abunda.operators.ordering import hash_slices, rank_within
from abunda.operators.cohort import LABELED_COHORT_SQL
from abunda.operators.profiles import CURRENT_PROFILES_SQL


# Hash slices per class for exact ranks: enough to spread a class of any
# size over many tasks, few enough that the offset table stays tiny.
SLICES = 64


def _ceil_fraction(n: int, num: int, den: int) -> int:
    return -((-n * num) // den)


def largest_remainder(total: int, counts: dict[int, int]) -> dict[int, int]:
    """Split ``total`` over classes in proportion to ``counts``.

    Each class gets floor(total * n_c / n); the rows still missing go one
    each to the classes with the largest fractional parts, a tie to the
    lower label.
    """
    n = sum(counts.values())
    if n == 0:
        return {c: 0 for c in counts}
    base = {c: (total * k) // n for c, k in counts.items()}
    rem = {c: (total * k) % n for c, k in counts.items()}
    missing = total - sum(base.values())
    for c in sorted(counts, key=lambda c: (-rem[c], c))[:missing]:
        base[c] += 1
    return base


def split_quotas(counts: dict[int, int], test_num: int = 15, test_den: int = 100):
    """Per-class (test, val) row quotas: each takes ceil(n * test) rows."""
    n = sum(counts.values())
    t = _ceil_fraction(n, test_num, test_den)
    test = largest_remainder(t, counts)
    rest = {c: counts[c] - test[c] for c in counts}
    val = largest_remainder(min(t, sum(rest.values())), rest)
    return test, val


def class_counts(df: DataFrame, label: str = "healthy") -> dict[int, int]:
    return {r[0]: r[1] for r in df.groupBy(label).count().collect()}


def _quota_column(label: str, quotas: dict[int, int]):
    expr = F.lit(0)
    for c, q in quotas.items():
        expr = F.when(F.col(label) == F.lit(c), F.lit(q)).otherwise(expr)
    return expr


def stratified_split(df: DataFrame, label: str = "healthy", key: str = "sample_id",
                     test_fraction=(15, 100), seed: int = 42) -> DataFrame:
    """Add ``split`` ('train', 'val', 'test') with exact class-stratified counts.

    Test takes ceil(n x fraction) rows by largest remainder over classes,
    validation as many from the rest, train the remainder.
    """
    test, val = split_quotas(class_counts(df, label), *test_fraction)
    ranked = rank_within(df.withColumn("_h", hash_key(seed, "split", key)), [label],
                         [F.col("_h"), F.col(key)], rank_col="_r",
                         slice_by=hash_slices("_h", SLICES))
    t_q = _quota_column(label, test)
    v_q = _quota_column(label, val)
    split = (F.when(F.col("_r") < t_q, "test")
             .when(F.col("_r") < t_q + v_q, "val").otherwise("train"))
    return ranked.withColumn("split", split).drop("_h", "_r")


def minority_class(train: DataFrame, label: str = "healthy",
                   by: tuple[str, ...] = ("dataset",)) -> DataFrame:
    """Per group: the rarer present label (0 on a tie), its count, the rest."""
    counts = train.groupBy(*by, label).agg(F.count(F.lit(1)).alias("n"))
    return (counts.groupBy(*by)
            .agg(F.min(F.struct("n", label)).alias("_m"), F.sum("n").alias("_all"))
            .select(*by, F.col(f"_m.{label}").alias("minority_label"),
                    F.col("_m.n").cast("bigint").alias("minority_rows"),
                    (F.col("_all") - F.col("_m.n")).cast("bigint").alias("majority_rows")))


def undersample(df: DataFrame, label: str = "healthy", key: str = "sample_id",
                seed: int = 42, split_col: str = "split") -> DataFrame:
    """Keep every minority train row and as many random majority train rows.

    Validation and test rows pass unchanged.  Ranks are taken over labels and
    keys alone.  The last row kept of a label then bounds the draws to keep, so
    rows are filtered where they are and no vector is shuffled.
    """
    is_train = F.col(split_col) == "train"
    train = df.where(is_train)
    counts = class_counts(train, label)
    if len(counts) < 2:
        return df
    minority = min(counts, key=lambda c: (counts[c], c))
    m = counts[minority]
    draw = hash_key(seed, "undersample", key)

    def ranks(rows: DataFrame) -> DataFrame:
        return rank_within(rows.withColumn("_h", draw), [label], [F.col("_h"), F.col(key)],
                           rank_col="_r", slice_by=hash_slices("_h", SLICES))

    # per label, the last row to keep and the first to drop
    edge = {(r[label], r["_r"]): (r["_h"], r[key]) for r in
            ranks(train.select(label, key)).where(F.col("_r").isin(m - 1, m)).collect()}
    keep = F.col(label) == minority
    for c in counts:
        last = edge.get((c, m - 1))
        if c == minority:
            continue
        if last and last == edge.get((c, m)):
            # rows of one key on both sides of the edge: only their ranks tell them apart
            kept = ranks(train).where((F.col(label) == minority) | (F.col("_r") < m)).drop("_h", "_r")
            return kept.unionByName(df.where(~is_train))
        before = (draw < last[0]) | ((draw == last[0]) & (F.col(key) <= F.lit(last[1]))) if last else F.lit(True)
        keep = keep | (F.col(label).eqNullSafe(F.lit(c)) & before)
    return df.where(~is_train | (is_train & draw.isNotNull() & keep))


def stratified_folds(train: DataFrame, k: int = 5, seed: int = 0, label: str = "healthy",
                     key: str = "sample_id", by: tuple[str, ...] = ("dataset",)) -> DataFrame:
    """Add ``fold`` in 0..k-1 with equal class shares.

    Rows of a group are laid out label after label, each label in hash
    order, and dealt round-robin; so per label and in total the fold sizes
    differ by at most one.
    """
    by = list(by)
    ranked = rank_within(train.withColumn("_h", hash_key(seed, "fold", key)), by + [label],
                         [F.col("_h"), F.col(key)], rank_col="_r",
                         slice_by=hash_slices("_h", SLICES))
    counts = train.groupBy(*by, label).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*by).orderBy(label).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*by, label,
                            F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_off"))
    return (ranked.join(offsets, by + [label])
            .withColumn("fold", ((F.col("_r") + F.col("_off")) % k).cast("int"))
            .drop("_h", "_r", "_off"))


def class_distribution(rows: DataFrame, label: str = "healthy",
                       by: tuple[str, ...] = ("dataset", "split")) -> DataFrame:
    """Per group: share of class 1, share of class 0, row count."""
    return rows.groupBy(*by).agg(
        F.avg((F.col(label) == 1).cast("double")).alias("share_1"),
        F.avg((F.col(label) == 0).cast("double")).alias("share_0"),
        F.count(F.lit(1)).alias("rows"))


def _sql_hash(seed: int, purpose: str, key: str) -> str:
    return f"('0x' || substr(md5('{seed}:{purpose}:' || {key}), 1, 13))::BIGINT"


def stratified_split_sql(cohort_sql: str, seed: int = 42) -> str:
    """The split of ``stratified_split`` stated in SQL over ``cohort_sql``."""
    h = _sql_hash(seed, "split", "sample_id")
    return f"""
WITH c AS ({cohort_sql}),
k AS (SELECT healthy, count(*) AS n_c FROM c GROUP BY healthy),
t AS (SELECT sum(n_c) AS n, (15 * sum(n_c) + 99) // 100 AS t FROM k),
q1 AS (SELECT k.healthy, k.n_c, (t.t * k.n_c) // t.n AS base,
              row_number() OVER (ORDER BY (t.t * k.n_c) % t.n DESC, k.healthy) AS pos,
              t.t - sum((t.t * k.n_c) // t.n) OVER () AS missing
       FROM k, t),
tq AS (SELECT healthy, n_c, base + CASE WHEN pos <= missing THEN 1 ELSE 0 END AS test_q FROM q1),
r AS (SELECT healthy, n_c - test_q AS m_c, test_q FROM tq),
rt AS (SELECT sum(m_c) AS n, least((SELECT t FROM t), sum(m_c)) AS t FROM r),
q2 AS (SELECT r.healthy, r.test_q, (rt.t * r.m_c) // rt.n AS base,
              row_number() OVER (ORDER BY (rt.t * r.m_c) % rt.n DESC, r.healthy) AS pos,
              rt.t - sum((rt.t * r.m_c) // rt.n) OVER () AS missing
       FROM r, rt),
qq AS (SELECT healthy, test_q, base + CASE WHEN pos <= missing THEN 1 ELSE 0 END AS val_q FROM q2),
ranked AS (SELECT c.sample_id, c.healthy,
                  row_number() OVER (PARTITION BY c.healthy ORDER BY {h}, c.sample_id) - 1 AS rk
           FROM c)
SELECT ranked.sample_id, ranked.healthy,
       CASE WHEN rk < test_q THEN 'test' WHEN rk < test_q + val_q THEN 'val' ELSE 'train' END AS split
FROM ranked JOIN qq USING (healthy)
"""


STRATIFIED_SPLIT_SQL = stratified_split_sql(LABELED_COHORT_SQL)

UNDERSAMPLE_SQL = f"""
WITH s AS ({STRATIFIED_SPLIT_SQL}),
k AS (SELECT healthy, count(*) AS n FROM s WHERE split = 'train' GROUP BY healthy),
m AS (SELECT healthy AS minority, n AS m FROM k ORDER BY n, healthy LIMIT 1),
r AS (
  SELECT s.*, row_number() OVER (PARTITION BY healthy
         ORDER BY {_sql_hash(42, "undersample", "sample_id")}, sample_id) - 1 AS rk
  FROM s WHERE split = 'train'
)
SELECT sample_id, healthy, split FROM r, m WHERE healthy = minority OR rk < m
UNION ALL
SELECT sample_id, healthy, split FROM s WHERE split <> 'train'
"""

LOW_ABUNDANCE_FILTER_SQL = f"""
WITH t AS (SELECT sample_id FROM ({STRATIFIED_SPLIT_SQL}) WHERE split = 'train'),
s AS (
  SELECT taxon, 100 * sum(rel_abundance) / sum(sum(rel_abundance)) OVER () AS share
  FROM ({CURRENT_PROFILES_SQL}) WHERE sample_id IN (SELECT sample_id FROM t) GROUP BY taxon
)
SELECT taxon, share FROM s WHERE share >= 0.1
"""

SPLIT_DISTRIBUTION_SQL = f"""
SELECT 'cohort' AS dataset, split, avg(CASE WHEN healthy = 1 THEN 1.0 ELSE 0.0 END) AS share_1,
       avg(CASE WHEN healthy = 0 THEN 1.0 ELSE 0.0 END) AS share_0, count(*) AS rows
FROM ({STRATIFIED_SPLIT_SQL}) GROUP BY split
"""
