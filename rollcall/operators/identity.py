"""Identity normalization and person-level rollups of platform account pulls.

A person is ``(state, normalized email)``; rows without an email stay in
row-grain outputs but never enter a person-grain table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.functions.text import (
    blank_to_null, email_key, phone_key, read_timestamp_utc, strip_ws,
)
from rollcall.operators.snapshots import latest_snapshot, scope_latest_dates

# Returning-volunteer code that marks a bulk import of earlier cycles.
RETURNING_CODE = "previous_years"
# Joins in one state and clock hour at or above which people are flagged.
BULK_HOUR_THRESHOLD = 100
# First day of the current programme cycle.
CYCLE_START = "2025-12-01 00:00:00"


def normalize_identities(users: DataFrame) -> DataFrame:
    """Make every pulled account row joinable; repeated rows stay.

    Email is edge-trimmed and lower-cased, the phone keeps its last ten
    digits, text columns are trimmed and blanks become NULL.  The raw email
    is kept.  Nothing is validated, and normalizing twice changes nothing.
    """
    return users.select(
        "as_of_date", "state", "id",
        email_key("email").alias("email"),
        F.col("email").alias("email_raw"),
        phone_key("phone_number").alias("phone"),
        *[blank_to_null(c).alias(c) for c in ("first_name", "last_name", "county", "zip_code")],
    )


def users_current(users: DataFrame) -> DataFrame:
    """One current account per (state, email), with the highest platform id.

    ``accounts`` counts the distinct ids sharing the email (a shared inbox
    shows up here).  The contact attributes come from the highest-id row.
    """
    cur = latest_snapshot(users).withColumn("email", email_key("email")).filter(F.col("email").isNotNull())
    pick = F.max(F.struct("id", "first_name", "last_name", "phone_number", "source_code", "join_date"))
    agg = cur.groupBy("state", "email").agg(
        F.max("id").alias("id"), F.count_distinct("id").alias("accounts"), pick.alias("_r"))
    return agg.select("state", "email", "id", "accounts",
                      *[F.col(f"_r.{c}").alias(c) for c in
                        ("first_name", "last_name", "phone_number", "source_code", "join_date")])


def entity_lifetime(users: DataFrame) -> DataFrame:
    """Every person ever pulled: newest attributes, first and last seen, codes ever.

    The newest row has the latest day, then the highest id (NULL last).
    ``is_in_latest`` tells whether the person is on their state's newest day,
    which holds exactly when their last seen day is that day; so the people
    are aggregated first and only the one-row-per-state maxima are joined.
    """
    rows = users.withColumn("email", email_key("email")).filter(F.col("email").isNotNull())
    code = F.lower(F.col("source_code"))
    agg = rows.groupBy("state", "email").agg(
        F.max(F.struct("as_of_date", "id", "source_code")).alias("_n"),
        F.min("as_of_date").alias("first_seen_date"),
        F.max("as_of_date").alias("last_seen_date"),
        F.array_sort(F.collect_set(F.when(code != "", code))).alias("source_codes_ever"),
    )
    latest = F.broadcast(scope_latest_dates(users, ["state"]).withColumnRenamed("as_of_date", "_latest"))
    return agg.join(latest, on="state").select(
        "state", "email", F.col("_n.id").alias("latest_id"), F.col("_n.source_code").alias("latest_source_code"),
        "first_seen_date", "last_seen_date", "source_codes_ever",
        (F.col("last_seen_date") == F.col("_latest")).alias("is_in_latest"))


def newest_person_rows(users: DataFrame, *columns: str) -> DataFrame:
    """Per person, the requested columns of the newest row (day, then id)."""
    rows = users.withColumn("email", email_key("email")).filter(F.col("email").isNotNull())
    agg = rows.groupBy("state", "email").agg(F.max(F.struct("as_of_date", "id", *columns)).alias("_n"))
    return agg.select("state", "email", *[F.col(f"_n.{c}").alias(c) for c in columns])


def with_hour_joins(people: DataFrame, joined: str, least: int = 1) -> DataFrame:
    """``people`` with ``hour_joins``: how many of their state joined in the same clock hour.

    NULL without a join time, and for hours with fewer than ``least`` joins.
    People without a join time get keys of their own that match no hour, so
    that they spread over all tasks; adaptive execution splits a burst hour.
    """
    hour = F.unix_seconds(F.date_trunc("hour", joined))
    apart = F.concat(F.lit("none "), F.xxhash64("email").cast("string"))
    hours = (people.filter(F.col(joined).isNotNull()).groupBy("state", hour.cast("string").alias("_hour"))
             .agg(F.count(F.lit(1)).alias("hour_joins")).filter(F.col("hour_joins") >= least))
    keyed = people.withColumn("_hour", F.coalesce(hour.cast("string"), apart))
    return keyed.join(hours, on=["state", "_hour"], how="left").drop("_hour")


def flag_bulk_uploads(users: DataFrame, threshold: int = BULK_HOUR_THRESHOLD,
                      cycle_start: str = CYCLE_START) -> DataFrame:
    """Flag, never drop, people created in bulk.

    A person is a bulk upload when their newest code is the returning
    code, or when ``threshold`` or more people of their state joined in the
    same UTC clock hour.  People are counted after de-duplication, not rows.
    """
    people = newest_person_rows(users, "join_date", "source_code").withColumn(
        "join_at", read_timestamp_utc("join_date"))
    joined = with_hour_joins(people, "join_at")
    returning = F.lower(strip_ws("source_code")) == RETURNING_CODE
    return joined.select(
        "state", "email", "join_at", "hour_joins",
        F.coalesce(returning | (F.col("hour_joins") >= threshold), F.lit(False)).alias("is_bulk_upload"),
        F.coalesce(F.col("join_at") >= F.to_timestamp(F.lit(cycle_start)), F.lit(False)).alias("joined_this_cycle"),
    )


def _mask_words(c: str):
    words = F.split(F.col(c), " ")
    masked = F.transform(words, lambda w: F.concat(F.substring(w, 1, 1),
                                                   F.repeat(F.lit("."), F.greatest(F.length(w) - 1, F.lit(0)))))
    return F.array_join(masked, " ")


def mask_contact_table(users: DataFrame) -> DataFrame:
    """Shareable copy of current accounts with names, emails and phones masked.

    Each name word keeps its initial padded with dots to its length, an
    email keeps two characters then ``***@***`` and a phone becomes ``***``
    and its last two digits.
    """
    cur = latest_snapshot(users)
    email = blank_to_null("email")
    digits = F.regexp_replace("phone_number", r"[^0-9]", "")
    return cur.select(
        "state", "id",
        _mask_words("first_name").alias("first_name"),
        _mask_words("last_name").alias("last_name"),
        F.when(email.isNotNull(), F.concat(F.substring(email, 1, 2), F.lit("***@***"))).alias("email"),
        F.when(F.length(digits) >= 2, F.concat(F.lit("***"), F.substring(digits, -2, 2))).alias("phone"),
    )


def daily_new_people(users: DataFrame) -> DataFrame:
    """New people per state and day, by first appearance, after the first day."""
    people = users.withColumn("email", email_key("email")).filter(F.col("email").isNotNull())
    first = people.groupBy("state", "email").agg(F.min("as_of_date").alias("as_of_date"))
    table_start = users.select(F.min("as_of_date")).scalar()
    return (first.filter(F.col("as_of_date") > table_start)
            .groupBy("state", "as_of_date").agg(F.count(F.lit(1)).alias("new_people")))


def approx_people_by_state(users: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct people per state with a HyperLogLog++ sketch.

    The sketch is merged map side, so the shuffle carries one small register
    array per state and partition whatever the state's size.
    """
    people = users.select("state", email_key("email").alias("email")).filter(F.col("email").isNotNull())
    return people.groupBy("state").agg(F.approx_count_distinct("email", rsd).alias("people_est"))


_TRIM = r"'^[\s\x{0B}\p{Z}\x{85}\x{1C}-\x{1F}]+|[\s\x{0B}\p{Z}\x{85}\x{1C}-\x{1F}]+$'"

USERS_CURRENT_SQL = f"""
with cur as (
  select distinct as_of_date, id, email, join_date, phone_number, first_name, last_name, county,
         zip_code, source_code, regional_admin, shifted, training, role, state
  from user_pulls u
  where as_of_date = (select max(as_of_date) from user_pulls x where x.state = u.state)),
k as (select *, lower(regexp_replace(email, {_TRIM}, '', 'g')) as e from cur)
select state, e as email, max(id) as id, count(distinct id) as accounts,
       arg_max(first_name, id) as first_name, arg_max(last_name, id) as last_name,
       arg_max(phone_number, id) as phone_number, arg_max(source_code, id) as source_code,
       arg_max(join_date, id) as join_date
from k where e <> '' group by state, e
"""

NORMALIZE_IDENTITIES_SQL = f"""
select as_of_date, state, id,
  nullif(lower(regexp_replace(email, {_TRIM}, '', 'g')), '') as email,
  email as email_raw,
  nullif(right(regexp_replace(phone_number, '[^0-9]', '', 'g'), 10), '') as phone,
  nullif(regexp_replace(first_name, {_TRIM}, '', 'g'), '') as first_name,
  nullif(regexp_replace(last_name, {_TRIM}, '', 'g'), '') as last_name,
  nullif(regexp_replace(county, {_TRIM}, '', 'g'), '') as county,
  nullif(regexp_replace(zip_code, {_TRIM}, '', 'g'), '') as zip_code
from user_pulls
"""

ENTITY_LIFETIME_SQL = f"""
with k as (
  select *, lower(regexp_replace(email, {_TRIM}, '', 'g')) as e,
         as_of_date = max(as_of_date) over (partition by state) as on_latest
  from user_pulls),
r as (
  select *, row_number() over (partition by state, e
             order by as_of_date desc, id desc nulls last, source_code desc nulls last) as rn
  from k where e <> '')
select state, e as email,
  max(case when rn = 1 then id end) as latest_id,
  max(case when rn = 1 then source_code end) as latest_source_code,
  min(as_of_date) as first_seen_date, max(as_of_date) as last_seen_date,
  coalesce(list_sort(list_distinct(list(lower(source_code)) filter (where source_code <> ''))), []) as source_codes_ever,
  bool_or(on_latest) as is_in_latest
from r group by state, e
"""

FLAG_BULK_UPLOADS_SQL = f"""
with k as (
  select *, lower(regexp_replace(email, {_TRIM}, '', 'g')) as e from user_pulls),
r as (
  select *, row_number() over (partition by state, e order by as_of_date desc, id desc nulls last,
                               join_date desc nulls last, source_code desc nulls last) as rn
  from k where e <> ''),
p as (
  select state, e as email, source_code,
    case when regexp_full_match(join_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]+)?')
           then try_cast(join_date as timestamp)
         when regexp_full_match(join_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}Z')
           then try_cast(replace(replace(join_date, 'T', ' '), 'Z', '') as timestamp)
    end as join_at
  from r where rn = 1),
h as (select state, date_trunc('hour', join_at) as hr, count(*) as n from p where join_at is not null group by 1, 2)
select p.state, p.email, p.join_at, h.n as hour_joins,
  coalesce(lower(regexp_replace(p.source_code, {_TRIM}, '', 'g')) = 'previous_years' or h.n >= 100, false) as is_bulk_upload,
  coalesce(p.join_at >= timestamp '2025-12-01 00:00:00', false) as joined_this_cycle
from p left join h on h.state = p.state and h.hr = date_trunc('hour', p.join_at)
"""

MASK_CONTACT_TABLE_SQL = f"""
with cur as (
  select distinct as_of_date, id, email, join_date, phone_number, first_name, last_name, county,
         zip_code, source_code, regional_admin, shifted, training, role, state
  from user_pulls u
  where as_of_date = (select max(as_of_date) from user_pulls x where x.state = u.state))
select state, id,
  array_to_string(list_transform(string_split(first_name, ' '), lambda w: left(w, 1) || repeat('.', greatest(length(w) - 1, 0))), ' ') as first_name,
  array_to_string(list_transform(string_split(last_name, ' '), lambda w: left(w, 1) || repeat('.', greatest(length(w) - 1, 0))), ' ') as last_name,
  case when regexp_replace(email, {_TRIM}, '', 'g') <> ''
       then left(regexp_replace(email, {_TRIM}, '', 'g'), 2) || '***@***' end as email,
  case when length(regexp_replace(phone_number, '[^0-9]', '', 'g')) >= 2
       then '***' || right(regexp_replace(phone_number, '[^0-9]', '', 'g'), 2) end as phone
from cur
"""

DAILY_NEW_PEOPLE_SQL = f"""
with p as (
  select state, lower(regexp_replace(email, {_TRIM}, '', 'g')) as e, min(as_of_date) as d
  from user_pulls group by 1, 2)
select state, d as as_of_date, count(*) as new_people
from p where e <> '' and d > (select min(as_of_date) from user_pulls)
group by 1, 2
"""


USER_SLICE_COLUMNS = ("as_of_date", "state", "id", "email", "join_at", "phone_number", "first_name", "last_name",
                      "county", "zip_code", "source_code", "regional_admin", "shifted", "training", "role")


def land_user_slice(users: DataFrame, as_of: str) -> DataFrame:
    """One day's account pull as a typed slice; rerun copies collapse.

    Text stays exactly as pulled; ``join_at`` is the join date read as UTC
    when it has one of the two accepted forms, else NULL.  No row is dropped.
    """
    day = users.filter(F.col("as_of_date") == F.lit(as_of).cast("date")).drop("loaded_at").distinct()
    return day.select(*[read_timestamp_utc("join_date").alias("join_at") if c == "join_at" else F.col(c)
                        for c in USER_SLICE_COLUMNS])


LAND_USER_SNAPSHOT_SQL = """
select as_of_date, state, id, email,
  case when regexp_full_match(join_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]+)?')
         then try_cast(join_date as timestamp)
       when regexp_full_match(join_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
         then try_cast(replace(replace(join_date, 'T', ' '), 'Z', '') as timestamp)
  end as join_at,
  phone_number, first_name, last_name, county, zip_code, source_code, regional_admin, shifted, training, role
from (select distinct * exclude (loaded_at) from user_pulls where as_of_date = date '2026-08-19')
"""

APPROX_PEOPLE_BY_STATE_SQL = f"""
select state, count(distinct lower(regexp_replace(email, {_TRIM}, '', 'g'))) as people_est
from user_pulls where lower(regexp_replace(email, {_TRIM}, '', 'g')) <> '' group by state
"""
