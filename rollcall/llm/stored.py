"""Intermediate tables in the shared folder, and joins that broadcast only what was counted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.session import run_folder

# Largest side that a join may copy to every executor: about 30 MB of narrow rows.
BROADCAST_ROWS = 1_000_000
# Lets Spark remove a query's shuffle files when it ends.
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once below the shared checkpoint folder and read it back, which cuts its lineage.

    What was shuffled for it is of no more use then and leaves the disks at once.
    """
    path = run_folder(df.sparkSession, job)
    conf = df.sparkSession.conf
    before = conf.get(_CLEANUP, "false")
    conf.set(_CLEANUP, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        conf.set(_CLEANUP, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def counted(df: DataFrame, rows: int = BROADCAST_ROWS, weight: Column | None = None) -> DataFrame:
    """A stored side of a join, marked for broadcast if it has at most ``rows`` rows.

    Where rows hold arrays or texts, ``weight`` says how many narrow rows each one is worth.
    """
    if weight is not None:
        return F.broadcast(df) if (df.agg(F.sum(weight)).first()[0] or 0) <= rows else df
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df
