"""Reading the input tables of a study folder.

Each table is one Parquet file or folder named after the table.  Reads are
lazy: Catalyst prunes the columns and pushes the filters of each job into the
scan.  Dictionary-encoded strings are plain strings once read.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLES = ("sample_meta", "profile_counts", "taxon_tree", "panel_lines",
          "published_counts", "model_predictions", "result_files")


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` of the study folder ``root``."""
    return spark.read.parquet(table_path(root, name))


class Study:
    """Lazy handles on the tables of one study folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
