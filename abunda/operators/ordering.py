"""Exact ranks and running sums without a single-task window.

A window ordered over a whole group runs in one task per group; with a
binary label or one hot model that is one or two tasks for the whole table.
Here rows are range-partitioned on (group, order) instead, so every task
holds a contiguous slice of the global order.  Counting the rows (and value
sums) of each (slice, group) gives a small table whose prefix sums are the
offsets of each slice; a window inside each slice then adds its local rank
to that offset.  The slice id of every row is stored by a checkpoint in the
shared folder before either branch reads it: range boundaries come from a
sample whose input order may differ between evaluations, so a recomputed
slice id could disagree with the counted one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from abunda.session import cut_lineage


def hash_slices(key, slices: int) -> Column:
    """Slice id of a uniform hash key in [0, 2**52): monotone in the key."""
    k = F.col(key) if isinstance(key, str) else key
    return F.floor(k.cast("double") * F.lit(float(slices)) / F.lit(float(2 ** 52))).cast("int")


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rank_within(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence,
                rank_col: str = "rank0", sum_cols: Sequence[str] = (),
                partitions: int | None = None, slice_by: Column | None = None) -> DataFrame:
    """Add ``rank_col``, the 0-based position of each row inside its group.

    ``order_cols`` must order the rows of a group uniquely (add a key as the
    last tie-breaker); they may be sort expressions such as ``F.col(x).desc()``.
    For each name in ``sum_cols`` a column ``cum_<name>`` holds the inclusive
    running sum in that order.

    ``slice_by`` may give the slice of each row directly: a deterministic
    integer expression that never decreases along the order (for a uniform
    hash key h in [0, 2**52), ``floor(h * n / 2**52)``).  Then no range
    exchange, sample or checkpoint is needed.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    groups = list(group_cols)
    order = [_as_col(c) for c in order_cols]
    if slice_by is not None:
        ranged = df.withColumn("_slice", slice_by)
    else:
        ranged = cut_lineage(df.repartitionByRange(n, *[F.col(g) for g in groups], *order)
                             .withColumn("_slice", F.spark_partition_id()))

    slice_aggs = [F.count(F.lit(1)).alias("_n")] + [
        F.sum(c).alias(f"_s_{c}") for c in sum_cols]
    before = Window.partitionBy(*groups).orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = (ranged.groupBy("_slice", *groups).agg(*slice_aggs)
               .select("_slice", *groups,
                       F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"),
                       *[F.coalesce(F.sum(f"_s_{c}").over(before), F.lit(0)).alias(f"_off_{c}")
                         for c in sum_cols]))
    cond = [ranged["_slice"] == offsets["_slice"]] + [
        ranged[g].eqNullSafe(offsets[g]) for g in groups]
    joined = ranged.join(offsets, cond).select(
        ranged["*"], offsets["_off"], *[offsets[f"_off_{c}"] for c in sum_cols])

    local = Window.partitionBy("_slice", *groups).orderBy(*order)
    out = joined.withColumn(rank_col, F.row_number().over(local) - 1 + F.col("_off"))
    running = local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    for c in sum_cols:
        out = out.withColumn(f"cum_{c}", F.sum(c).over(running) + F.col(f"_off_{c}"))
    return out.drop("_slice", "_off", *[f"_off_{c}" for c in sum_cols])
