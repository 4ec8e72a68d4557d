"""Landing captured form records as typed tables plus a verbatim history.

Types come from the field catalog (metadata), never from the data: number,
currency, percent and duration are doubles; autoNumber, count and rating
longs; checkbox booleans; date, dateTime, createdTime and lastModifiedTime
UTC timestamps; everything else text, nested values as JSON text.  Names
are sanitized and collisions take the first free ``_2``, ``_3`` ... in
schema order.  An empty table still gets its full schema.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.functions import payload as P
from rollcall.functions.text import sanitize_name

# Field types of the form database and the column types they land as.
DOUBLE_TYPES = ("number", "currency", "percent", "duration")
LONG_TYPES = ("autoNumber", "count", "rating")
BOOLEAN_TYPES = ("checkbox",)
TIMESTAMP_TYPES = ("date", "dateTime", "createdTime", "lastModifiedTime")


def column_names(cleaned: list[str]) -> list[str]:
    """The cleaned names of a table's fields, each made unique in schema order."""
    taken: list[str] = []
    for name in cleaned:
        choices = itertools.chain([name], (f"{name}_{n}" for n in itertools.count(2)))
        taken.append(next(c for c in choices if c not in taken))
    return taken


def _typed(field: str, field_type: str):
    v = P.value_sql("_m", field)
    if field_type in DOUBLE_TYPES:
        return F.expr(f"coalesce(try_variant_get({v}, '$', 'double'), try_cast({P.text_sql(v)} AS DOUBLE))")
    if field_type in LONG_TYPES:
        return F.expr(P.long_sql(v))
    if field_type in BOOLEAN_TYPES:
        return F.when(F.expr(v).isNotNull(), F.expr(P.flag_sql(v)))
    if field_type in TIMESTAMP_TYPES:
        return F.expr(f"try_to_timestamp(try_variant_get({v}, '$', 'string'))")
    return F.expr(f"CAST({v} AS STRING)")


def typed_table(current: DataFrame, base_id: str, table_name: str, fields: list[tuple[str, str, str]]) -> DataFrame:
    """The current records of one source table with a column per catalog field: (name, type, column)."""
    cur = current.filter((F.col("base_id") == base_id) & (F.col("table_name") == table_name))
    cur = cur.withColumn("_m", P.parse_payload("fields"))
    cols = [_typed(f, t).alias(n) for f, t, n in fields]
    return cur.select(F.col("airtable_record_id").alias("_airtable_record_id"),
                      F.col("airtable_created_time").alias("_airtable_created_time"), *cols,
                      F.col("synced_at").alias("_synced_at"))


def archive_record_history(records: DataFrame, sources: DataFrame) -> DataFrame:
    """One row per record and capture run, payload verbatim, registry metadata attached."""
    reg = sources.filter(F.col("enabled")).select("base_id", F.col("name").alias("base_name_registry"),
                                                  F.col("state").alias("registry_state"))
    return records.join(F.broadcast(reg), on="base_id").select(
        "as_of_date", "base_id", "base_name", "bq_table_prefix", "table_name", "table_key",
        F.col("registry_state").alias("state"), "base_type", "airtable_record_id", "airtable_created_time",
        "fields", "synced_at")


def capture_plan(sources: DataFrame, catalog: DataFrame) -> list[tuple[str, str, str, list[tuple[str, str, str]]]]:
    """(table, base id, table name, fields) for every non-excluded table of an enabled base.

    Only catalog metadata (a few hundred field descriptions) reaches the
    Spark driver, to build each table's schema.
    """
    enabled = sources.filter(F.col("enabled")).select("base_id", "bq_table_prefix", "exclude_tables")
    meta = (catalog.join(F.broadcast(enabled), on="base_id")
            .filter(~F.coalesce(F.array_contains("exclude_tables", F.col("table_name")), F.lit(False)))
            .groupBy("bq_table_prefix", "base_id", "table_name")
            .agg(F.array_sort(F.collect_list(F.struct("position", "field_name", "field_type", sanitize_name("field_name").alias("cleaned")))).alias("f"))
            .withColumn("table", F.concat_ws("__", "bq_table_prefix", sanitize_name("table_name")))
            .collect())
    plan = []
    for r in sorted(meta, key=lambda r: (r.bq_table_prefix, r.table_name)):
        columns = column_names([x.cleaned for x in r.f])
        plan.append((r.table, r.base_id, r.table_name, [(x.field_name, x.field_type, c) for x, c in zip(r.f, columns)]))
    return plan
