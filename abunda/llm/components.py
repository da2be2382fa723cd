"""Connected components of a large graph by joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from abunda.session import store


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node of each node's component, for ``edges`` (a, b).

    Every round gives each node the smallest label among its neighbours,
    passes that on to the node that its old label names, and follows labels
    one step further, so paths shorten by half or more.
    """
    both = store(edges.select("a", "b").unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))), "graph")
    labels = store(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b"))
                   .select("node", F.least("node", "b").alias("label")), "labels")
    while True:
        near = (both.join(labels, both["b"] == labels["node"]).groupBy(F.col("a").alias("node"))
                .agg(F.min("label").alias("near")))
        moved = labels.join(near, "node")
        offers = (moved.select("node", F.least("label", "near").alias("label"))
                  .unionAll(moved.select(F.col("label").alias("node"), F.least("label", "near").alias("label"))))
        hooked = store(offers.groupBy("node").agg(F.min("label").alias("label")), "labels")
        onward = hooked.select(F.col("node").alias("label"), F.col("label").alias("root"))
        new = store(hooked.join(onward, "label").select("node", F.col("root").alias("label")), "labels")
        if new.join(labels, ["node", "label"], "left_anti").isEmpty():
            return new
        labels = new
