"""Removal of lines repeated across documents, with levelled sorted runs of line hashes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from abunda.session import store

BLANKS = " \t\n\v\f\r"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _folded(line: Column) -> Column:
    """``line`` with A-Z, and no other letter, in lower case."""
    return (F.when(F.octet_length(line) == F.length(line), F.lower(line))
            .otherwise(F.translate(line, CAPITALS, CAPITALS.lower())))


def line_hash(line: Column, min_chars: int) -> Column:
    """128 bits, in hexadecimal, of a line's key (stripped, A-Z lower-cased); null if the key is short."""
    key = F.btrim(line, F.lit(BLANKS))
    return F.when(F.length(key) >= min_chars, F.md5(_folded(key).cast("binary")))


class LineRuns:
    """A growing record of the lines seen, kept as sorted runs in levels.

    A run holds one row per line hash: the number of documents of its batches
    that hold the line, and the largest document id among batches in which the
    line was new.  ``fanout`` runs of a level are merged into one of the next,
    so each row is rewritten a logarithmic number of times.
    """

    SCHEMA = "line binary, n_docs long, keeper long"

    def __init__(self, spark: SparkSession, fanout: int = 2):
        self.spark, self.fanout = spark, fanout
        self.levels: list[list[DataFrame]] = []

    def rows(self) -> DataFrame:
        runs = [run for level in self.levels for run in level]
        return reduce(DataFrame.unionAll, runs) if runs else self.spark.createDataFrame([], self.SCHEMA)

    def _write(self, rows: DataFrame, level: int) -> None:
        if len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(store(rows.sortWithinPartitions("line"), f"line-run-{level}"))
        if len(self.levels[level]) == self.fanout:
            full, self.levels[level] = self.levels[level], []
            self._write(merged(reduce(DataFrame.unionAll, full)), level + 1)

    def add(self, lines: DataFrame) -> None:
        """Add a batch of (doc_id, line) rows, each line once per document.

        Lines that no run holds yet are new: an anti join finds them, and the
        largest document of the batch becomes their keeper.  Batches come in
        descending order of document ids, so a keeper never changes.
        """
        batch = lines.groupBy("line").agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("keeper"))
        if self.levels:
            batch = store(batch, "line-batch")
            new = batch.join(self.rows(), "line", "left_anti")
            known = batch.join(self.rows(), "line", "left_semi").withColumn("keeper", F.lit(None).cast("long"))
            batch = new.unionAll(known)
        self._write(batch, 0)


def merged(runs: DataFrame) -> DataFrame:
    return runs.groupBy("line").agg(F.sum("n_docs").alias("n_docs"), F.max("keeper").alias("keeper"))


def drop_repeated_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5, batches: int | None = None,
                        id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Drop lines that ``min_docs`` or more documents share, save in the last of them.

    Lines are compared by their key: blanks stripped at both ends, A-Z in lower
    case.  Lines whose key is shorter than ``min_chars`` always stay.  Documents
    enter the runs in ``batches``; by default three, and one more each time that
    their number doubles beyond a million.

    The result has one row per row of ``docs``: ``doc_id``, ``n_lines``,
    ``n_dropped`` and ``kept_text``.  A null text counts as empty, which is one
    empty line.  Repeated rows count as documents of their own, and rows without
    an id lose no lines and count for none.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    if batches is None:
        batches = 3 + (docs.count() >> 20).bit_length()
    hashes = F.transform(F.split("text", "\n"), lambda x: line_hash(x, min_chars))
    cuts = docs.approxQuantile(id_col, [i / batches for i in range(1, batches)], 0.01) if batches > 1 else []
    batch = sum(((F.col("doc_id") < cut).cast("int") for cut in cuts), F.lit(0))
    owned = texts.filter("doc_id is not null")
    own_hashes = F.array_distinct(F.filter(hashes, lambda h: h.isNotNull()))
    lines = store(owned.select("doc_id", F.explode(own_hashes).alias("line"))
                  .select("doc_id", F.unhex("line").alias("line"), batch.alias("batch")), "line-hashes", "batch")

    runs = LineRuns(spark)
    for i in range(batches):
        runs.add(lines.filter(F.col("batch") == i).drop("batch"))
    repeated = store(merged(runs.rows()).filter(F.col("n_docs") >= min_docs), "repeated-lines")

    # Rows of one id may hold different texts, so places belong to an id and a text.
    text_hash = F.xxhash64("text")
    places = (owned.select("doc_id", text_hash.alias("of_text"), hashes.alias("hashes"))
              .select("doc_id", "of_text", F.posexplode("hashes").alias("at", "line"))
              .filter("line is not null").withColumn("line", F.unhex("line")))
    drops = (places.join(repeated, "line").filter("doc_id <> keeper")
             .groupBy(F.col("doc_id").alias("of_doc"), "of_text").agg(F.array_sort(F.collect_set("at")).alias("drops")))
    split = (texts.join(drops, (F.col("doc_id") == F.col("of_doc")) & (text_hash == F.col("of_text")), "left")
             .select("doc_id", F.split("text", "\n").alias("lines"), F.coalesce("drops", F.expr("cast(array() as array<int>)")).alias("drops")))
    # What stays are the stretches between the dropped lines.
    stretches = F.arrays_zip(F.concat(F.array(F.lit(-1)), "drops").alias("after"),
                             F.concat("drops", F.array(F.size("lines"))).alias("before"))
    kept = F.flatten(F.transform(stretches, lambda s: F.slice("lines", s["after"] + 2, s["before"] - s["after"] - 1)))
    return split.select("doc_id", F.size("lines").cast("long").alias("n_lines"), F.size("drops").alias("n_dropped"),
                        F.array_join(kept, "\n").alias("kept_text"))
