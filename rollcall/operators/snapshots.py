"""Snapshot history: latest slices, rerun de-duplication, newest rows per key.

A snapshot table holds a full copy of each scope (a state, a board, a base
table or a sheet tab) per ``as_of_date``.  "Current" means each scope's own
newest day, so a scope that stopped reporting keeps serving its last copy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def scope_latest_dates(df: DataFrame, scope: Sequence[str], date_col: str = "as_of_date") -> DataFrame:
    """One row per scope with its newest date (partially aggregated map side)."""
    return df.groupBy(*scope).agg(F.max(date_col).alias(date_col))


def latest_snapshot(df: DataFrame, scope: Sequence[str] = ("state",), date_col: str = "as_of_date",
                    drop: Sequence[str] = ("loaded_at",), distinct: bool = True) -> DataFrame:
    """Rows on each scope's own newest date, optionally without exact duplicates.

    The per-scope maxima hold one row per scope (states, boards, base tables,
    tabs: a domain bounded by the registries, never by the row count), so they
    are broadcast and the large side is filtered in place with a semi-join:
    no shuffle of the snapshot rows, and a scope holding a third of all rows
    costs nothing extra.  On date-partitioned storage the same join drives
    dynamic partition pruning.
    """
    latest = scope_latest_dates(df, scope, date_col)
    out = df.join(F.broadcast(latest), on=[*scope, date_col], how="left_semi")
    out = out.drop(*[c for c in drop if c in df.columns])
    return out.distinct() if distinct else out


def dedupe_reruns(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key, the greatest by the ``order`` columns; all columns copied unchanged.

    An aggregate, not a window: ``max(struct(order..., the rest...))``
    combines partially on the map side, so a key that holds a large share of
    all rows is reduced before the shuffle instead of landing whole in one
    task.  Each column is carried once.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    return df.groupBy(*keys).agg(F.max(F.struct(*order, *rest)).alias("_n")).select(*keys, "_n.*").select(*df.columns)


def dedupe_record_reruns(records: DataFrame) -> DataFrame:
    """Capture history with one row per record and capture day.

    When a base was captured twice on a day the later sync wins; equal sync
    times fall back to the greatest payload text, so the pick is total.
    """
    return dedupe_reruns(records, ["as_of_date", "base_id", "table_name", "airtable_record_id"],
                         ["synced_at", "fields"])


def latest_records(records: DataFrame) -> DataFrame:
    """Newest payload of every record ever captured.

    ``is_in_latest_run`` tells whether the record is still present on the
    newest capture day of its (base, table).
    """
    key = ["base_id", "table_name", "airtable_record_id"]
    table_latest = F.broadcast(scope_latest_dates(records, ["base_id", "table_name"])
                               .withColumnRenamed("as_of_date", "_table_latest"))
    marked = records.join(table_latest, on=["base_id", "table_name"], how="inner").withColumn(
        "_on_latest", F.col("as_of_date") == F.col("_table_latest"))
    payload = ["table_key", "bq_table_prefix", "state", "base_type", "airtable_created_time"]
    agg = marked.groupBy(*key).agg(F.max(F.struct("as_of_date", "synced_at", "fields", *payload)).alias("_n"),
                                   F.bool_or("_on_latest").alias("is_in_latest_run"))
    return agg.select(*key, *[f"_n.{c}" for c in (*payload, "fields", "as_of_date", "synced_at")], "is_in_latest_run")


def current_records(records: DataFrame) -> DataFrame:
    """Current records: each base table's newest capture, latest sync per record."""
    latest = latest_snapshot(records, scope=("base_id", "table_name"), drop=(), distinct=False)
    return dedupe_reruns(latest, ["base_id", "table_name", "airtable_record_id"],
                         ["synced_at", "fields"])


LATEST_SNAPSHOT_SQL = """
select distinct as_of_date, id, email, join_date, phone_number, first_name, last_name, county,
       zip_code, source_code, regional_admin, shifted, training, role, state
from user_pulls u
where as_of_date = (select max(as_of_date) from user_pulls x where x.state = u.state)
"""

DEDUPE_RERUNS_SQL = """
select as_of_date, base_id, base_name, bq_table_prefix, table_name, table_key, state, base_type,
       airtable_record_id, airtable_created_time, fields, synced_at
from (
  select *, row_number() over (partition by as_of_date, base_id, table_name, airtable_record_id
                               order by synced_at desc, fields desc) as rn
  from form_records)
where rn = 1
"""

LATEST_RECORDS_SQL = """
with ranked as (
  select *, row_number() over (partition by base_id, table_name, airtable_record_id
                               order by as_of_date desc, synced_at desc, fields desc) as rn
  from form_records),
tl as (select base_id, table_name, max(as_of_date) as d from form_records group by 1, 2),
present as (
  select distinct r.base_id, r.table_name, r.airtable_record_id
  from form_records r join tl on r.base_id = tl.base_id and r.table_name = tl.table_name
  where r.as_of_date = tl.d)
select k.base_id, k.table_name, k.airtable_record_id, k.table_key, k.bq_table_prefix, k.state,
       k.base_type, k.airtable_created_time, k.fields, k.as_of_date, k.synced_at,
       p.airtable_record_id is not null as is_in_latest_run
from ranked k
left join present p on p.base_id = k.base_id and p.table_name = k.table_name
                   and p.airtable_record_id = k.airtable_record_id
where k.rn = 1
"""
