"""Small summary tables as CSV files that keep every cell as it is.

Text is always quoted, with quotes doubled, and a null is an empty field without
quotes.  So null, empty text, ``NA``, line breaks and outer blanks stay apart,
and any reader of standard CSV can take the files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _quoted(text: Column) -> Column:
    return F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))


def write_summary(table: DataFrame, path: str, order: list[str]) -> None:
    """Write ``table`` as one CSV file with a header, sorted by ``order`` (nulls first).

    Meant for summaries of a few thousand rows: they are sorted in one task.
    """
    cells = [F.coalesce(_quoted(F.col(f.name)) if isinstance(f.dataType, T.StringType) else F.col(f.name).cast("string"), F.lit(""))
             for f in table.schema]
    rows = table.withColumn("line", F.row_number().over(Window.orderBy(*[F.col(c).asc_nulls_first() for c in order])))
    lines = rows.select("line", F.concat_ws(",", *cells).alias("value"))
    header = ",".join('"' + c.replace('"', '""') + '"' for c in table.columns)
    first = table.sparkSession.createDataFrame([(0, header)], "line int, value string")
    first.unionAll(lines).coalesce(1).sortWithinPartitions("line").select("value").write.text(path)


def read_summary(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a table of ``write_summary`` back under its schema.

    Spark would read quoted empty text as null too, so it passes under a random
    name that no cell can hold.
    """
    empty = uuid.uuid4().hex
    rows = (spark.read.schema(schema).option("header", True).option("multiLine", True).option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).option("emptyValue", empty)
            .option("enforceSchema", False).option("mode", "FAILFAST").option("maxCharsPerColumn", -1).csv(path))
    return rows.select(*[F.when(rows[i] != empty, rows[i]).when(rows[i] == empty, "").alias(f.name)
                         if isinstance(f.dataType, T.StringType) else rows[i] for i, f in enumerate(schema)])


def summary_cells(table: DataFrame, name: str, order: list[str]) -> DataFrame:
    """One row per cell: table_name, line (from 1 in ``order``), column_name, and
    its text or number."""
    def cell(f: T.StructField) -> Column:
        text = isinstance(f.dataType, T.StringType)
        return F.struct(F.lit(f.name).alias("column_name"), (F.col(f.name) if text else F.lit(None)).cast("string").alias("text"),
                        (F.lit(None) if text else F.col(f.name)).cast("double").alias("number"))

    line = F.row_number().over(Window.orderBy(*[F.col(c).asc_nulls_first() for c in order])).cast("long")
    return (table.withColumn("_line", line)
            .select(F.lit(name).alias("table_name"), F.col("_line").alias("line"), F.inline(F.array(*map(cell, table.schema)))))
