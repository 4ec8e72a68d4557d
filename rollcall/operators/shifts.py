"""Shift signups: current signups, per-person rollups, grain and year counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.functions.text import (
    blank_to_null, email_key, phone_key, read_date, read_hms, read_timestamp_z, strip_ws,
)
from rollcall.operators.snapshots import latest_snapshot

# Day the programme's reports treat as today.
REPORT_TODAY = "2026-08-19"


def shift_signups(shifts: DataFrame, today: str = REPORT_TODAY) -> DataFrame:
    """Current signups per state, normalized, with claim time and an upcoming flag.

    Rows without an email are kept; they simply cannot join a person.
    """
    cur = latest_snapshot(shifts)
    shift_date = read_date("shift_date")
    return cur.select(
        "state", "as_of_date", "shift_id",
        email_key("email").alias("email"), F.col("email").alias("email_raw"),
        blank_to_null("first_name").alias("first_name"), blank_to_null("last_name").alias("last_name"),
        phone_key("phone_number").alias("phone"), blank_to_null("county").alias("county"),
        shift_date.alias("shift_date"), "start_time", "end_time", "timezone", "locations", "role", "source",
        read_timestamp_z("inserted_at").alias("claimed_at"),
        F.coalesce(shift_date >= F.lit(today).cast("date"), F.lit(False)).alias("is_upcoming"),
    )


def shift_rollup(shifts: DataFrame, today: str = REPORT_TODAY, case_sensitive: bool = False) -> DataFrame:
    """Per person: shift count, upcoming count, first and latest shift dates.

    The roster keys on the normalized email; the upsert job keys on the
    trimmed, case-kept email (``case_sensitive=True``) because destination
    keys are matched exactly.
    """
    cur = latest_snapshot(shifts)
    key = (F.nullif(strip_ws("email"), F.lit("")) if case_sensitive else email_key("email")).alias("email")
    rows = cur.select("state", key, read_date("shift_date").alias("d")).filter(F.col("email").isNotNull())
    return rows.groupBy("state", "email").agg(
        F.count(F.lit(1)).alias("shift_count"),
        F.count_if(F.col("d") >= F.lit(today).cast("date")).alias("upcoming_shift_count"),
        F.min("d").alias("first_shift_date"),
        F.max("d").alias("latest_shift_date"),
    )


def check_grain(shifts: DataFrame) -> DataFrame:
    """Signup keys (state, shift, email) that occur more than once after de-duplication."""
    cur = latest_snapshot(shifts).select("state", "shift_id", F.lower(strip_ws("email")).alias("email"))
    return (cur.groupBy("state", "shift_id", "email").agg(F.count(F.lit(1)).alias("n"))
            .filter(F.col("n") > 1))


def distinct_people_by_year(shifts: DataFrame, year: int = 2026) -> DataFrame:
    """Exact distinct people with shifts in ``year`` per state, plus an overall row.

    The overall row (state NULL) counts each email once, so it is not the
    sum of the states.
    """
    rows = shifts.select("state", email_key("email").alias("email"),
                         read_date("shift_date").alias("d")).filter(F.year("d") == year)
    return rows.rollup("state").agg(
        F.count_distinct("email").alias("people"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("email").isNull()).alias("missing_email"),
    )


SHIFT_SLICE_COLUMNS = ("as_of_date", "state", "shift_id", "inserted_at", "shift_date", "start_time",
                       "end_time", "timezone", "locations", "county", "first_name", "last_name",
                       "phone_number", "email", "role", "source")


def land_shift_slice(shifts: DataFrame, as_of: str) -> DataFrame:
    """One day's shift pull as a typed slice: invalid dates and clock times become NULL.

    Rerun copies collapse; no row is dropped for a bad value.
    """
    day = shifts.filter(F.col("as_of_date") == F.lit(as_of).cast("date")).drop("loaded_at").distinct()
    typed = {"shift_date": read_date("shift_date"), "start_time": read_hms("start_time"),
             "end_time": read_hms("end_time")}
    return day.select(*[typed.get(c, F.col(c)).alias(c) for c in SHIFT_SLICE_COLUMNS])


_TRIM = r"'^[\s\x{0B}\p{Z}\x{85}\x{1C}-\x{1F}]+|[\s\x{0B}\p{Z}\x{85}\x{1C}-\x{1F}]+$'"
_CUR_SHIFTS = """
  select distinct as_of_date, shift_id, inserted_at, shift_date, start_time, end_time, timezone,
         locations, county, first_name, last_name, phone_number, email, role, source, state
  from shift_pulls s
  where as_of_date = (select max(as_of_date) from shift_pulls x where x.state = s.state)"""
_DATE = "case when regexp_full_match(shift_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') then try_cast(shift_date as date) end"

SHIFT_SIGNUPS_SQL = f"""
with cur as ({_CUR_SHIFTS})
select state, as_of_date, shift_id,
  nullif(lower(regexp_replace(email, {_TRIM}, '', 'g')), '') as email, email as email_raw,
  nullif(regexp_replace(first_name, {_TRIM}, '', 'g'), '') as first_name,
  nullif(regexp_replace(last_name, {_TRIM}, '', 'g'), '') as last_name,
  nullif(right(regexp_replace(phone_number, '[^0-9]', '', 'g'), 10), '') as phone,
  nullif(regexp_replace(county, {_TRIM}, '', 'g'), '') as county,
  {_DATE} as shift_date, start_time, end_time, timezone, locations, role, source,
  case when regexp_full_match(inserted_at, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}Z')
       then try_cast(replace(replace(inserted_at, 'T', ' '), 'Z', '') as timestamp) end as claimed_at,
  coalesce({_DATE} >= date '2026-08-19', false) as is_upcoming
from cur
"""

SHIFT_ROLLUP_SQL = f"""
with cur as ({_CUR_SHIFTS}),
k as (select state, lower(regexp_replace(email, {_TRIM}, '', 'g')) as e, {_DATE} as d from cur)
select state, e as email, count(*) as shift_count, count(*) filter (where d >= date '2026-08-19') as upcoming_shift_count,
  min(d) as first_shift_date, max(d) as latest_shift_date
from k where e <> '' group by 1, 2
"""

CHECK_GRAIN_SQL = f"""
with cur as ({_CUR_SHIFTS})
select state, shift_id, lower(regexp_replace(email, {_TRIM}, '', 'g')) as email, count(*) as n
from cur group by all having count(*) > 1
"""

DISTINCT_PEOPLE_BY_YEAR_SQL = f"""
with r as (
  select state, nullif(lower(regexp_replace(email, {_TRIM}, '', 'g')), '') as e, {_DATE} as d from shift_pulls)
select state, count(distinct e) as people, count(*) as rows, count(*) filter (where e is null) as missing_email
from r where year(d) = 2026 group by rollup(state)
"""

LAND_SHIFT_SNAPSHOT_SQL = f"""
select distinct as_of_date, state, shift_id, inserted_at, {_DATE} as shift_date,
  case when regexp_full_match(start_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') then start_time end as start_time,
  case when regexp_full_match(end_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') then end_time end as end_time,
  timezone, locations, county, first_name, last_name, phone_number, email, role, source
from shift_pulls where as_of_date = date '2026-08-19'
"""
