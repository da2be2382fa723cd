"""Replays a stored table as deliveries, to fill a streaming table from an archive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from abunda.operators.ordering import rank_within
from abunda.session import store

DELIVERIES = 12


def replay_deliveries(table: DataFrame, arrived: str, folder: str, parts: int = DELIVERIES) -> None:
    """Write ``table`` below ``folder`` as ``parts`` deliveries in order of the column ``arrived``.

    Deliveries are written one after another, so that a stream finds them in
    order; each has as many files as its size asks for.
    """
    n = max(1, table.count())
    ranked = rank_within(table, [], [F.col(arrived), F.xxhash64(*table.columns)], rank_col="_place")
    dealt = store(ranked.withColumn("_delivery", F.floor(F.col("_place") * parts / n)).drop("_place"), "replay", "_delivery")
    for number in range(parts):
        dealt.where(F.col("_delivery") == number).drop("_delivery").write.parquet(f"{folder}/delivery={number:04}")
