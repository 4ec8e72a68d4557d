"""Idempotent snapshot writes.

A pull replaces exactly the slices that it holds: dynamic partition
overwrite rewrites the (day, scope) partitions present in the new rows, a
scope that was pulled but came back empty gets an empty partition written
over its old one, and scopes whose pull failed are not named and keep what
they had.  Writing the same pull twice gives the same stored table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def replace_slices(rows: DataFrame, path: str, scope: str = "state", by: str = "as_of_date") -> None:
    """Replace each slice, a day of a scope unless ``by`` names another column, that ``rows`` holds under ``path``.

    Rows are first gathered by slice, so that a slice is a few files instead
    of one per task; adaptive execution splits a slice that is too large for
    one task.
    """
    (rows.hint("rebalance", by, scope).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(by, scope).parquet(path))


def replace_snapshot_slice(rows: DataFrame, path: str, as_of: str, pulled: Sequence[str] = (),
                           scope: str = "state", day_col: str = "as_of_date") -> None:
    """Replace the day's rows of the pulled scopes under ``path``, partitioned by (day, scope).

    ``pulled`` names scopes whose pull succeeded; those without rows are emptied.
    """
    day = rows.filter(F.col(day_col) == F.lit(as_of).cast("date"))
    replace_slices(day, path, scope, day_col)
    if not pulled:
        return
    present = {r[0] for r in day.filter(F.col(scope).isin(list(pulled))).select(scope).distinct().collect()}
    empty = rows.sparkSession.createDataFrame([], day.drop(day_col, scope).schema)
    for s in sorted(set(pulled) - present):
        empty.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{day_col}={as_of}/{scope}={s}")


def read_slices(like: DataFrame, path: str) -> DataFrame:
    """What is stored under ``path``, with the columns and types of ``like``.

    The types are given, not inferred, as Spark would read text ids in folder names as numbers.
    """
    return like.sparkSession.read.schema(like.schema).parquet(path).select(*like.columns)
