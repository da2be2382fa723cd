"""Session helpers: a tuned local session and the shared scratch folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int | None = None,
                  app_name: str = "abunda") -> SparkSession:
    """A session with the settings the jobs assume: UTC, AQE on, no UI.

    Spark's own number of shuffle partitions holds unless one is passed.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return (
        builder
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    It is read from ``spark.checkpoint.dir``.  Only a local-mode session
    without that setting gets a fresh folder under the system temp
    directory, which is then recorded in the session so later calls agree;
    on a cluster the setting is required, since a machine-local folder would
    not survive the loss of an executor.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a shared folder (HDFS, S3, ...) "
                "before running jobs that write intermediate tables")
        root = tempfile.mkdtemp(prefix="abunda-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder name below the shared root for one job run."""
    root = shared_root(spark)
    return os.path.join(root, f"{purpose}-{uuid.uuid4().hex[:12]}")


def store(df: DataFrame, purpose: str, *partition_by: str) -> DataFrame:
    """Write ``df`` as Parquet below the shared root and read it back.

    Later steps read only the columns they need, and a lost executor costs a
    re-read.  The folder goes when the Spark application ends.
    """
    spark = df.sparkSession
    path = scratch_path(spark, purpose)
    df.write.partitionBy(*partition_by).parquet(path)
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return spark.read.schema(df.schema).parquet(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared folder and drop its lineage.

    Used where a fitted or reused intermediate would otherwise be recomputed
    by every later action, and where a lost executor should cost a re-read
    rather than a replay of the whole plan.  It is kept as Parquet, where
    repeated lineages and the zeros of dense vectors take next to no space.
    """
    return store(df, "table")
