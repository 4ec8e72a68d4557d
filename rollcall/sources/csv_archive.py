"""A whole archive of daily per-scope CSV extracts as one table.

The folder is laid out as ``state=<code>/as_of_date=<day>/<file>.csv``.  Files
differ in which columns they have and in what order, so every file is read
with numbered columns, and its own first row says which number holds what.
That takes one plan for any number of files and headers.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


def _headers(spark: SparkSession, folder: str) -> DataFrame:
    """First line of every file, one row per file.

    Only each file's first split is read for it, and within a split lines
    keep their order, so the least position is the header line.
    """
    lines = (spark.read.text(folder)
             .filter(F.col("_metadata.file_block_start") == 0)
             .select(F.col("value"), F.col("_metadata.file_path").alias("path"),
                     F.monotonically_increasing_id().alias("_pos")))
    return lines.groupBy("path").agg(F.min_by("value", "_pos").alias("header"))


def _records(spark: SparkSession, folder: str) -> DataFrame:
    """(state, as_of_date, path, at, cells) of every CSV record, headers included, in order of ``at`` within a file."""
    first_lines = _headers(spark, folder)
    # quoted names may hold commas, which makes the count too large at worst
    width = first_lines.agg(F.max(F.size(F.split("header", ",")))).first()[0] or 1
    cells = [f"c{i}" for i in range(width)]
    schema = StructType([StructField(c, StringType()) for c in cells]).add("state", "string").add("as_of_date", "date")
    # a file with line breaks inside quotes is read by one task, in order
    rows = spark.read.schema(schema).option("multiLine", True).option("escape", '"').csv(folder)
    return rows.select("state", "as_of_date", F.col("_metadata.file_path").alias("path"), F.monotonically_increasing_id().alias("at"),
                       F.array(*cells).alias("cells"))


def _is_empty(cells: Column) -> Column:
    """Whether a first record says that the pull found nothing."""
    text = F.lower(F.trim(F.coalesce(F.get(cells, 0), F.lit(""))))
    return text.isin("", "not found") & (F.size(F.array_compact(cells)) <= 1)


def read_archive(spark: SparkSession, folder: str, columns: dict[str, str]) -> DataFrame:
    """All records of the archive with ``columns`` (name: type), state and day.

    Columns are matched by name; unknown ones are dropped and missing ones are
    NULL, as are empty texts and values that do not fit their type.  A file
    that is empty or reads "Not Found" is a pull without rows.
    """
    records = _records(spark, folder)
    first = records.groupBy("path").agg(F.min(F.struct("at", "cells")).alias("_h")).select(
        "path", F.col("_h.at").alias("_first"), F.col("_h.cells").alias("_names")).filter(~_is_empty(F.col("_names")))

    def value(name: str) -> Column:
        return F.nullif(F.get("cells", (F.array_position("_names", name) - 1).cast("int")), F.lit(""))
    return records.join(F.broadcast(first), "path").filter(F.col("at") > F.col("_first")).select(
        "as_of_date", "state", *[value(c).try_cast(t).alias(c) for c, t in columns.items()])


def pull_counts(spark: SparkSession, folder: str, rows: DataFrame) -> DataFrame:
    """Rows per state and day of an archive, 0 for a pull that found nothing."""
    # readers pass over files of no length, so the pulls are taken from the listing, one name each
    labels = {m.groups() for f in spark.read.text(folder).inputFiles() if (m := re.search(r"/state=([^/]+)/as_of_date=([^/]+)/", f))}
    files = spark.createDataFrame(sorted(labels), "state string, day string").select("state", F.to_date("day").alias("as_of_date"))
    counts = rows.groupBy("state", "as_of_date").agg(F.count(F.lit(1)).alias("rows"))
    return files.join(counts, ["state", "as_of_date"], "left").select("state", "as_of_date", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"))
