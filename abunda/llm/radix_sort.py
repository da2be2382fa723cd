"""Distributed stable sort by whole-number keys, one digit at a time."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from abunda.session import store

DIGIT_BITS = 12
BLOCK_ROWS = 1 << 20


def _place(rows: pd.DataFrame, offsets: pd.DataFrame) -> pd.DataFrame:
    """One counting-sort step of a block: its rows with their new global places."""
    rows = rows.sort_values("_place", ignore_index=True)
    digits = rows["_digit"].to_numpy()
    order = np.argsort(digits.astype(np.uint16), kind="stable")
    counts = np.bincount(digits, minlength=1 << DIGIT_BITS)
    firsts = np.zeros(len(counts), np.int64)
    firsts[offsets["_digit"].to_numpy()] = offsets["_offset"].to_numpy()
    before = np.cumsum(counts) - counts
    places = np.empty(len(rows), np.int64)
    places[order] = np.arange(len(rows)) + np.repeat(firsts - before, counts)
    rows["_place"] = places
    return rows.drop(columns=["_digit", "_block"])


def radix_sort(df: DataFrame, keys: list[str], place: str = "place") -> DataFrame:
    """Add ``place``, the position from 0 of every row in the order of ``keys``.

    ``keys`` are columns of whole numbers, the weightiest first; all ascend and
    none may be null.  Rows with equal keys get different places in any order.

    The sort goes from the last key's lowest digit to the first key's highest.
    In each pass, rows lie in blocks of consecutive places.  The rows of each
    digit are counted per block; running totals over digits, then blocks, tell
    every block where its rows of a digit go.  Blocks have equal sizes whatever
    the keys, and each pass is stored, so a lost executor costs one block.
    """
    spark = df.sparkSession
    schema = ", ".join(f"`{name}` {kind}" for name, kind in df.dtypes) + ", _place long"
    rows = store(df.withColumn("_place", F.monotonically_increasing_id()), "sort-input")
    limits = rows.agg(F.count("*").alias("n"), *[f(k).alias(f"{f.__name__}_{k}") for k in keys for f in (F.min, F.max)]).first()
    n_blocks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(limits["n"] / BLOCK_ROWS))
    block_rows = max(1, math.ceil(limits["n"] / n_blocks))
    block = F.pmod(F.xxhash64("_place"), F.lit(n_blocks))
    digits = []
    for key in reversed(keys) if limits["n"] else []:
        low, span = limits[f"min_{key}"], limits[f"max_{key}"] - limits[f"min_{key}"]
        above = F.col(key) - F.lit(low) if span < 1 << 63 else F.col(key).bitwiseXOR(F.lit(-1 << 63))
        digits += [F.shiftrightunsigned(above, shift).bitwiseAND((1 << DIGIT_BITS) - 1)
                   for shift in range(0, 64 if span >= 1 << 63 else max(1, span.bit_length()), DIGIT_BITS)]
    for digit in digits:
        rows = rows.withColumn("_block", block.cast("long")).withColumn("_digit", digit.cast("int"))
        counts = store(rows.groupBy("_digit", "_block").agg(F.count("*").alias("n")), "digit-counts")
        before = Window.rowsBetween(Window.unboundedPreceding, -1)
        smaller = counts.groupBy("_digit").agg(F.sum("n").alias("n")).select(
            "_digit", F.coalesce(F.sum("n").over(before.orderBy("_digit")), F.lit(0)).alias("_smaller"))
        earlier = F.coalesce(F.sum("n").over(before.partitionBy("_digit").orderBy("_block")), F.lit(0))
        offsets = (counts.withColumn("_earlier", earlier).join(smaller, "_digit")
                   .select("_digit", "_block", (F.col("_smaller") + F.col("_earlier")).alias("_offset")))
        rows = store(rows.groupBy("_block").cogroup(offsets.groupBy("_block")).applyInPandas(_place, schema), "sort-pass")
        block = F.floor(F.col("_place") / block_rows)
    return rows.withColumnRenamed("_place", place)
