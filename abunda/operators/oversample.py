"""Synthetic minority oversampling (SMOTE) as Spark joins.

For each group (dataset) with M majority and m minority train rows, M - m
synthetic rows x + u (x' - x) are added, where x is a minority row, x' one
of its k nearest minority neighbours and u in [0, 1).  The choices are hash
draws of (seed, purpose, synthetic row number), so the output does not
depend on partitioning.  The synthetic row numbers come from
``spark.range``; bases and neighbours are attached by equi-joins on
(group, position) and (group, id, rank), never by collecting rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from abunda.functions import hash_draw, hash_key
from abunda.operators.neighbours import minority_neighbours, minority_rows
from abunda.operators.ordering import hash_slices, rank_within


def smote(df: DataFrame, k: int = 5, seed: int = 42, label: str = "healthy",
          by=("dataset",), integer_from: int | None = None,
          block_rows: int = 1024) -> DataFrame:
    """Rows of ``df`` (synthetic false) plus synthetic minority train rows.

    ``df`` has (by..., split, sample_id, label, features).  ``integer_from``
    truncates the synthetic entries from that position on toward zero, for
    0/1 indicator features.  Fewer than k + 1 minority rows is an error.
    """
    by = list(by)
    spark = df.sparkSession
    base = df.withColumn("synthetic", F.lit(False))
    train = df.where(F.col("split") == "train")
    counts = train.groupBy(*by, label).agg(F.count(F.lit(1)).alias("n")).collect()
    plan = {}
    for r in counts:
        g = tuple(r[c] for c in by)
        plan.setdefault(g, {})[r[label]] = r["n"]
    deficits = []
    for g, per in plan.items():
        minority = min(per, key=lambda c: (per[c], c))
        m = per[minority]
        big = max(per.values()) if len(per) > 1 else m
        if m < k + 1:
            raise ValueError(f"group {g}: {m} minority rows, at least {k + 1} needed")
        if big - m <= 0:
            continue
        deficits.append((g, minority, m, big - m))
    if not deficits:
        return base

    # synthetic row numbers: one distributed range, cut into groups by offsets
    total = sum(d[3] for d in deficits)
    j = F.col("id")
    group_cols, offset = {c: None for c in by}, 0
    lab, mcount, start = None, None, None
    for g, minority, m, need in deficits:
        inside = (j >= offset) & (j < offset + need)
        for c, v in zip(by, g):
            group_cols[c] = F.when(inside, F.lit(v)).otherwise(group_cols[c]) \
                if group_cols[c] is not None else F.when(inside, F.lit(v))
        lab = F.when(inside, F.lit(minority)).otherwise(lab) if lab is not None \
            else F.when(inside, F.lit(minority))
        mcount = F.when(inside, F.lit(m)).otherwise(mcount) if mcount is not None \
            else F.when(inside, F.lit(m))
        start = F.when(inside, F.lit(offset)).otherwise(start) if start is not None \
            else F.when(inside, F.lit(offset))
        offset += need
    draws = (spark.range(total)
             .select(*[group_cols[c].alias(c) for c in by], lab.alias(label),
                     (j - start).alias("_j"), mcount.alias("_m"))
             .withColumn("_key", F.concat_ws(":", *[F.col(c).cast("string") for c in by],
                                             F.col("_j").cast("string")))
             .withColumn("_pos", (hash_draw(seed, "smote_base", "_key") * F.col("_m")).cast("long"))
             .withColumn("_nn", (F.floor(hash_draw(seed, "smote_neighbour", "_key")
                                         * F.least(F.lit(k), F.col("_m") - 1)) + 1).cast("int"))
             .withColumn("_u", hash_draw(seed, "smote_gap", "_key")))

    minority = minority_rows(df, label, by)
    positioned = rank_within(minority.withColumn("_h", hash_key(seed, "smote_order", "sample_id")),
                             by, [F.col("_h"), F.col("sample_id")], rank_col="_pos",
                             slice_by=hash_slices("_h", 64))
    bases = positioned.select(*by, "_pos", F.col("sample_id").alias("_base"),
                              F.col("features").alias("_x"))
    nbrs = minority_neighbours(df, k, label, by, block_rows).select(
        *by, F.col("sample_id").alias("_base"), F.col("rank").alias("_nn"), "neighbour_id")
    feats = minority.select(*by, F.col("sample_id").alias("neighbour_id"),
                            F.col("features").alias("_xn"))
    made = (draws.join(bases, by + ["_pos"])
            .join(nbrs, by + ["_base", "_nn"])
            .join(feats, by + ["neighbour_id"]))
    new = F.zip_with("_x", "_xn", lambda a, b: a + F.col("_u") * (b - a))
    if integer_from is not None:
        new = F.transform(new, lambda v, i: F.when(i >= integer_from,
                                                   F.when(v >= 0, F.floor(v)).otherwise(F.ceil(v))
                                                   .cast("double")).otherwise(v))
    synth = made.select(*by, F.lit("train").alias("split"),
                        F.concat(F.lit("synthetic-"), F.col("_j").cast("string")).alias("sample_id"),
                        F.col(label).cast("int").alias(label), new.alias("features"),
                        F.lit(True).alias("synthetic"))
    return base.unionByName(synth, allowMissingColumns=True)
