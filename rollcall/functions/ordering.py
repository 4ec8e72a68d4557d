"""Exact row positions without funnelling rows through a single task.

A global ``row_number()`` window sorts every row in one partition.  Here the
rows are range-partitioned once and stored with their partition's number.
Counts and rows are both taken from the stored copy, so they agree on which
partition a row is in: each partition's offset plus the rank inside it is the
row's position.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollcall.session import run_folder


def positions(df: DataFrame, order: Sequence[Column], group: Sequence[str] = (), name: str = "row_no") -> DataFrame:
    """Add a dense 1-based position by ``order``, restarting per ``group``.

    ``order`` must be a total order within each group for the numbering to
    be stable between runs.
    """
    spark = df.sparkSession
    keys = [F.col(g) for g in group] + list(order)
    dealt = df.repartitionByRange(*keys).withColumn("_pid", F.spark_partition_id())
    path = run_folder(spark, "positions")
    dealt.write.parquet(path)
    dealt = spark.read.schema(dealt.schema).parquet(path)
    counts = dealt.groupBy("_pid", *group).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", *group, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    same = F.lit(True)
    for c in ("_pid", *group):
        offsets = offsets.withColumnRenamed(c, f"_of{c}")
        same = same & F.col(c).eqNullSafe(F.col(f"_of{c}"))
    rank = F.row_number().over(Window.partitionBy("_pid", *group).orderBy(*order))
    numbered = dealt.withColumn("_rank", rank).join(offsets, same)
    return numbered.withColumn(name, (F.col("_before") + F.col("_rank")).cast("long")).select(*df.columns, name)
