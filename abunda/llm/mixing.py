"""Mixing of sources to target weights by Poisson replication."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from abunda.session import store

PART_MEAN = 16.0


def poisson_count(mean: Column, draw: Column, largest_mean: float) -> Column:
    """Invert the Poisson distribution of ``mean`` at ``draw``, uniform in [0, 1).

    The count is the number of steps of the cumulative distribution that
    ``draw`` has passed; ``largest_mean`` bounds the steps looked at.
    """
    steps = math.ceil(largest_mean + 12 * math.sqrt(largest_mean) + 24)
    start = F.struct(F.exp(-mean).alias("p"), F.exp(-mean).alias("total"), F.lit(0).alias("n"))

    def step(state: Column, k: Column) -> Column:
        p = state["p"] * mean / k
        passed = draw >= state["total"]
        return F.struct(p.alias("p"), (state["total"] + p).alias("total"),
                        (state["n"] + passed.cast("int")).alias("n"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(steps)), start, step, lambda state: state["n"])


def uniform_draw(*cols: str | Column) -> Column:
    """A number in [0, 1) that depends on ``cols`` alone."""
    return F.shiftrightunsigned(F.xxhash64(*cols), 11) / F.lit(float(1 << 53))


def repetitions(mean: Column, largest_mean: float, *key: str | Column) -> Column:
    """A Poisson count of any ``mean`` up to ``largest_mean``, fixed by ``key``.

    A large mean is the sum of equal parts of at most ``PART_MEAN``, each with
    a draw of its own, as the inversion of a large one would underflow.
    """
    parts = F.greatest(F.ceil(mean / PART_MEAN), F.lit(1))
    return F.aggregate(F.sequence(F.lit(1).cast("long"), parts), F.lit(0), lambda count, part: count + poisson_count(
        mean / parts, uniform_draw(*key, part), min(largest_mean, PART_MEAN)))


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, size: float = 1.0,
                max_mean: float | None = None, seed: int = 7, source_col: str = "source",
                id_col: str = "doc_id") -> DataFrame:
    """Replicate documents so that sources take shares in proportion to ``weights``.

    ``weights`` maps a source to its weight; others, and all if it is None,
    weigh 1.  The expected number of result rows is ``size`` times the input.
    A document's count comes from a Poisson distribution whose mean is the
    repetition rate of its source, at draws fixed by (seed, id).  However small
    a source is, it is repeated until it has its share, unless ``max_mean``
    limits the rate.

    The result has the columns of ``docs`` and ``copy`` (from 0) and is
    shuffled globally: each copy goes to the place that its own hash names.
    Documents without a source form one source; repeated rows share a count;
    an empty table gives an empty result.
    """
    spark = docs.sparkSession
    counts = docs.groupBy(F.col(source_col).alias("_source")).agg(F.count("*").alias("_rows"))
    weight = F.lit(1.0)
    if weights:
        given = spark.createDataFrame([(str(k), float(v)) for k, v in weights.items()], "_source string, _weight double")
        counts = counts.withColumn("_source", F.col("_source").cast("string")).join(given, "_source", "left")
        weight = F.coalesce("_weight", F.lit(1.0))
    sources = store(counts.select("_source", "_rows", weight.alias("_weight")), "source-rates")
    total = sources.agg(F.sum("_rows").alias("rows"), F.sum("_weight").alias("weight"),
                        F.max(F.col("_weight") / F.col("_rows")).alias("rate")).first()
    share = size * (total.rows or 0) / (total.weight or 1.0)
    limit = math.inf if max_mean is None else max_mean
    rates = sources.select("_source", F.least(F.lit(share) * F.col("_weight") / F.col("_rows"), F.lit(limit)).alias("_mean"))
    largest = min(share * (total.rate or 0.0), limit)
    return (docs.join(rates, docs[source_col].cast("string").eqNullSafe(rates["_source"].cast("string")))
            .withColumn("_copies", repetitions(F.col("_mean"), largest, F.lit(seed), id_col))
            .filter("_copies > 0")
            .withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("_copies") - 1)))
            .withColumn("_place", F.xxhash64(F.lit(seed), F.lit("place"), id_col, "copy"))
            .repartition("_place").sortWithinPartitions("_place")
            .select(*[c for c in docs.columns if c != "copy"], "copy"))
