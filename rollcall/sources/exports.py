"""Writing per-audience extracts: one ordered CSV folder per target."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_target_exports(rows: DataFrame, target_keys: DataFrame, headers: dict[str, str], path: str) -> None:
    """Write each target's rows under ``path/target_key=<key>`` with display headers.

    ``path`` must not exist yet: every run writes a new folder and nothing
    already stored is replaced or removed.

    Rows are range-partitioned by (target, position) and sorted within each
    part, so a large target spreads over several ordered part files instead
    of one task.  Targets with no rows get a header-only file, so a reader
    always finds a file with the expected columns.  NULL is written as
    empty text.
    """
    cols = [F.col(src).cast("string").alias(title) for src, title in headers.items()]
    out = (rows.repartitionByRange("target_key", "row_no").sortWithinPartitions("target_key", "row_no")
           .select("target_key", *cols))
    (out.write.mode("errorifexists").option("header", True).option("nullValue", "").option("emptyValue", "")
     .partitionBy("target_key").csv(path))
    filled = rows.select("target_key").distinct()
    empty = [r.target_key for r in target_keys.join(filled, "target_key", "left_anti").collect()]
    schema = out.drop("target_key").schema
    for key in empty:
        (rows.sparkSession.createDataFrame([], schema).coalesce(1).write.mode("errorifexists")
         .option("header", True).csv(f"{path.rstrip('/')}/target_key={key}"))
