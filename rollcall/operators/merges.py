"""Destination records that seem to belong to one person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.functions.text import email_key, strip_ws
from rollcall.operators.shifts import REPORT_TODAY, SHIFT_ROLLUP_SQL, shift_rollup

# What the records of one person may disagree about.
COMPARED = ("first_name", "last_name", "phone_number", "county", "state", "shift_lead", "notes")


def destination_merge_list(destination: DataFrame, targets: DataFrame, shifts: DataFrame, today: str = REPORT_TODAY) -> DataFrame:
    """One row for each email that several records of a destination share, up to case and edge spaces.

    Lists the records, oldest first, and the columns in which they hold
    different values; NULL contradicts nothing.  ``blocks_updates`` tells that
    two of them spell the email alike, so that the daily upsert skips it.
    ``upcoming_shift_count`` shows which groups are urgent.
    """
    differs = [F.when(F.min(c) < F.max(c), c) for c in sorted(COMPARED)]
    groups = (destination.withColumn("_email", email_key("email")).filter(F.col("_email").isNotNull())
              .groupBy("target_name", F.col("_email").alias("email")).agg(
                  F.sort_array(F.collect_list(F.struct("created_at", "record_id"))).alias("_records"),
                  (F.count(F.lit(1)) > F.count_distinct(strip_ws("email"))).alias("blocks_updates"), F.array_compact(F.array(*differs)).alias("conflicts"))
              .filter(F.size("_records") > 1))
    state = targets.select(F.col("name").alias("target_name"), "state")
    urgent = shift_rollup(shifts, today).select("state", "email", "upcoming_shift_count")
    return groups.join(F.broadcast(state), "target_name", "left").join(urgent, ["state", "email"], "left").select(
        "target_name", "email", F.transform("_records", lambda r: r["record_id"]).alias("record_ids"), "blocks_updates", "conflicts",
        F.coalesce("upcoming_shift_count", F.lit(0)).cast("long").alias("upcoming_shift_count"))


_TRIM = r"'^[\s\x{0B}\p{Z}\x{85}\x{1C}-\x{1F}]+|[\s\x{0B}\p{Z}\x{85}\x{1C}-\x{1F}]+$'"
_CONFLICTS = ", ".join(f"case when count(distinct {c}) > 1 then '{c}' end" for c in sorted(COMPARED))
DESTINATION_MERGE_LIST_SQL = f"""
with d as (select *, regexp_replace(email, {_TRIM}, '', 'g') as e from destination_rows),
g as (select target_name, lower(e) as email, list(record_id order by created_at, record_id) as record_ids, count(*) > count(distinct e) as blocks_updates,
        list_filter([{_CONFLICTS}], lambda x: x is not null) as conflicts
      from d where e <> '' group by target_name, lower(e) having count(*) > 1)
select g.*, coalesce(r.upcoming_shift_count, 0) as upcoming_shift_count
from g left join upsert_targets t on t.name = g.target_name left join ({SHIFT_ROLLUP_SQL}) r on r.state = t.state and r.email = g.email
"""
