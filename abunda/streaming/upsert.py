"""Restartable streaming upserts of profile and metadata deliveries.

Deliveries arrive as Parquet files in a folder.  A Structured Streaming query
reads them in arrival order and adds each micro-batch to a ``CurrentTable``,
which keeps only what counts: the latest release of a sample's profile, or its
latest metadata export.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from abunda.functions import nan_to_null
from abunda.operators.profiles import PROFILE_COLUMNS, current_profiles

MERGE_EVERY = 8


class CurrentTable:
    """A Parquet table that a stream keeps at the latest state of every key.

    ``batch-N`` holds what micro-batch N brought, and ``state-N`` all that counts
    after it.  Every ``merge_every`` batches, ``latest`` reduces the newest state
    and the batches since to a new state, so the work per batch stays small and
    the table never grows beyond its current rows and a few batches.

    Readers take the newest finished state and the batches after it.  A folder is
    finished once it has Spark's commit marker.  A batch that a crash cut off is
    replayed under its old number and replaces only its own unfinished folder; one
    that a finished state already holds is skipped.  So a stop at any point,
    during a merge too, loses no rows and adds none twice.

    Folders that a newer state replaces are deleted one merge later, so that
    readers can finish.  This goes for folders written by this object only.
    """

    def __init__(self, spark: SparkSession, path: str, latest: Callable[[DataFrame], DataFrame],
                 merge_every: int = MERGE_EVERY):
        self.spark, self.path, self.latest, self.merge_every = spark, path, latest, merge_every
        self._written: list[tuple[str, int]] = []

    def _files(self, name: str):
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}")
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), path

    def finished(self) -> list[tuple[str, int]]:
        """The newest finished state, if any, and the finished batches after it."""
        files, pattern = self._files("*-*/_SUCCESS")
        found = [re.search(r"/(batch|state)-(\d+)/_SUCCESS$", str(s.getPath())) for s in files.globStatus(pattern) or []]
        parts = sorted((m[1], int(m[2])) for m in found if m)
        state = max((n for kind, n in parts if kind == "state"), default=-1)
        return [p for p in parts if p == ("state", state) or (p[0] == "batch" and p[1] > state)]

    def read(self) -> DataFrame | None:
        """Rows of the table, with what later batches replace; None before the first batch."""
        parts = self.finished()
        return self.spark.read.parquet(*[f"{self.path}/{kind}-{n}" for kind, n in parts]) if parts else None

    def _write(self, rows: DataFrame, part: tuple[str, int]) -> None:
        rows.write.mode("overwrite").parquet(f"{self.path}/{part[0]}-{part[1]}")
        self._written.append(part)

    def add(self, batch: DataFrame, number: int) -> None:
        """Store one micro-batch, and merge if it is time."""
        if ("state", number) in self.finished():
            return
        self._write(batch, ("batch", number))
        if (number + 1) % self.merge_every == 0:
            self.merge()

    def merge(self) -> None:
        """Reduce the table to its current rows."""
        parts = self.finished()
        batches = [n for kind, n in parts if kind == "batch"]
        if not batches:
            return
        self._write(self.latest(self.read()), ("state", max(batches)))
        old = min((n for kind, n in parts if kind == "state"), default=-1)
        for part in [p for p in self._written if p[1] <= old and p != ("state", old)]:
            files, path = self._files(f"{part[0]}-{part[1]}")
            files.delete(path, True)
            self._written.remove(part)


def write_batch(batch: DataFrame, table: str, number: int) -> None:
    """Store one batch in the table without merging; a replay replaces the batch of its number."""
    CurrentTable(batch.sparkSession, table, latest_samples)._write(batch, ("batch", number))


def compact(spark: SparkSession, table: str, new: str, latest: Callable[[DataFrame], DataFrame]) -> None:
    """Write the current rows of the table to the folder ``new``."""
    latest(CurrentTable(spark, table, latest).read()).write.parquet(new)


def latest_profiles(rows: DataFrame) -> DataFrame:
    """The distinct raw rows of each sample's latest release."""
    latest = rows.groupBy("sample_id").agg(F.max("released_at").alias("released_at"))
    return rows.join(latest, ["sample_id", "released_at"], "left_semi").dropDuplicates(PROFILE_COLUMNS)


def latest_samples(rows: DataFrame) -> DataFrame:
    """Each sample's row of the latest export; ties go to the smallest values, nulls last."""
    others = [c for c in rows.columns if c not in ("sample_id", "ingested_at")]
    order = F.struct((-F.unix_micros("ingested_at")).alias("_age"), *[
        x for c in others for x in (F.col(c).isNull().alias(f"_no_{c}"), F.col(c))])
    first = rows.groupBy("sample_id").agg(F.min(order).alias("row"), F.max("ingested_at").alias("ingested_at"))
    return first.select(*[F.col(c) if c not in others else F.col(f"row.{c}").alias(c) for c in rows.columns])


def delivery_stream(spark: SparkSession, deliveries: str, schema: T.StructType,
                    max_files: int | None = 1) -> DataFrame:
    """Delivery files as a stream, oldest file first."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(deliveries)


def start(writer, checkpoint: str, available_now: bool, interval: str | None = None):
    """Start a stream writer.  With ``available_now`` the query reads what has
    arrived and stops; otherwise it keeps running, one micro-batch per
    ``interval`` (or back to back when unset)."""
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif interval:
        writer = writer.trigger(processingTime=interval)
    return writer.start()


def ingest_profiles(spark: SparkSession, deliveries: str, schema: T.StructType, table: str,
                    checkpoint: str, max_files: int | None = 1, available_now: bool = True,
                    interval: str | None = None, merge_every: int = MERGE_EVERY):
    """Start the profile ingest; returns the StreamingQuery.

    The table holds the distinct raw rows of each sample's latest release, since
    a value that a later delivery contradicts must still go;
    ``read_current_profiles`` turns it into current profiles.  Triggers are as
    in ``start``.
    """
    kept = CurrentTable(spark, table, latest_profiles, merge_every)
    stream = delivery_stream(spark, deliveries, schema, max_files)
    return start(stream.writeStream.foreachBatch(
        lambda batch, number: kept.add(latest_profiles(batch.select(*PROFILE_COLUMNS)), number)),
        checkpoint, available_now, interval)


def read_current_profiles(spark: SparkSession, table: str) -> DataFrame:
    """Current valid profiles of the ingested table (rules of current_profiles)."""
    return current_profiles(CurrentTable(spark, table, latest_profiles).read())


def ingest_samples(spark: SparkSession, deliveries: str, schema: T.StructType, table: str,
                   checkpoint: str, max_files: int | None = 1, available_now: bool = True,
                   interval: str | None = None, merge_every: int = MERGE_EVERY):
    """Start the metadata upsert; returns the StreamingQuery.  Triggers are
    as in ``start``.  NaN in BMI and alt is stored as null; text passes
    unchanged."""
    kept = CurrentTable(spark, table, latest_samples, merge_every)

    def add(batch: DataFrame, number: int) -> None:
        numbers = {c: nan_to_null(c) for c in ("BMI", "alt") if c in batch.columns}
        kept.add(latest_samples(batch.withColumns(numbers)), number)

    stream = delivery_stream(spark, deliveries, schema, max_files)
    return start(stream.writeStream.foreachBatch(add), checkpoint, available_now, interval)


def read_samples(spark: SparkSession, table: str) -> DataFrame:
    """One row per sample: that of its latest export."""
    return latest_samples(CurrentTable(spark, table, latest_samples).read())
