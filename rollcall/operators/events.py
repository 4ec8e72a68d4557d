"""Signups to sessions of public events, as organisers read them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.functions.ordering import positions
from rollcall.functions.text import blank_to_null, email_key

ZONE = "America/New_York"
CANCELLED = "CANCELLED"


def local_time(instant: str, zone: str = ZONE) -> Column:
    """Wall clock time of an instant in ``zone``, whatever the session's own zone is."""
    return F.convert_timezone(None, F.lit(zone), F.col(instant).cast("timestamp_ntz"))


def answer(name: str, answers: str = "custom_answers") -> Column:
    """The first answer to a signup question that is not blank."""
    asked = F.filter(answers, lambda a: (a["custom_field_name"] == name) & blank_to_null(a["text_value"]).isNotNull())
    return F.get(F.transform(asked, lambda a: blank_to_null(a["text_value"])), 0)


def event_roster(participations: DataFrame, zone: str = ZONE, question: str = "Organization") -> DataFrame:
    """One row per signup with local times, numbered per event by start, last name and first name.

    Contact values come from the person's profile, and where it has none from
    what they typed at signup.  Sessions without a start come last.  The
    numbers come from a distributed sort, so one event may hold most rows.
    """
    def known(profile: str, typed: str) -> Column:
        return F.coalesce(blank_to_null(profile), blank_to_null(typed))

    rows = participations.select(
        "event_id", "participation_id", "timeslot_id", "status", local_time("utc_start", zone).alias("starts_local"),
        known("given_name", "given_name_at_signup").alias("first_name"), known("family_name", "family_name_at_signup").alias("last_name"),
        F.coalesce(email_key("email_address"), email_key("email_at_signup")).alias("email"),
        known("phone_number", "phone_at_signup").alias("phone"), known("postal_code", "postal_code_at_signup").alias("zip_code"),
        answer(question).alias("answer"), F.col("referrer_url").alias("web_referrer"),
        local_time("utc_created", zone).alias("signed_up_local"), "utc_start")
    order = [F.col("utc_start").asc_nulls_last(), F.col("last_name").asc_nulls_last(), F.col("first_name").asc_nulls_last(),
             F.col("participation_id").asc()]
    return positions(rows, order, group=["event_id"], name="position").drop("utc_start")


def session_summary(roster: DataFrame) -> DataFrame:
    """Signups, cancelled and active ones and distinct people of each session, and of each event as a whole.

    A total row has no timeslot.  Signups are first added up per person, which
    spreads an event that holds a large share of all rows over many tasks.
    """
    per_person = roster.groupBy("event_id", "timeslot_id", "email").agg(
        F.count(F.lit(1)).alias("signups"), F.count_if(F.col("status") == CANCELLED).alias("cancelled"), F.min("starts_local").alias("starts_local"))
    whole = per_person.groupBy("event_id", "email").agg(
        F.sum("signups").alias("signups"), F.sum("cancelled").alias("cancelled"), F.min("starts_local").alias("starts_local"))
    both = per_person.unionByName(whole.withColumn("timeslot_id", F.lit(None).cast("long")))
    return both.groupBy("event_id", "timeslot_id").agg(
        F.min("starts_local").alias("starts_local"), F.sum("signups").alias("signups"), F.sum("cancelled").alias("cancelled"),
        (F.sum("signups") - F.sum("cancelled")).alias("active"), F.count("email").alias("people"))


def event_signup_export(participations: DataFrame, zone: str = ZONE, question: str = "Organization") -> DataFrame:
    """Each event's signups in order (``kind`` signup), its sessions (session) and its total (total)."""
    roster = event_roster(participations, zone, question)
    kind = F.when(F.col("timeslot_id").isNull(), "total").otherwise("session")
    return (roster.withColumn("kind", F.lit("signup"))
            .unionByName(session_summary(roster).withColumn("kind", kind), allowMissingColumns=True)
            .withColumn("starts_local_text", F.date_format("starts_local", "yyyy-MM-dd hh:mm a")))


_TRIM = r"'^[\s\x{0B}\p{Z}\x{85}\x{1C}-\x{1F}]+|[\s\x{0B}\p{Z}\x{85}\x{1C}-\x{1F}]+$'"
SESSION_SUMMARY_SQL = f"""
with p as (select *, lower(regexp_replace(email_address, {_TRIM}, '', 'g')) as e,
             lower(regexp_replace(email_at_signup, {_TRIM}, '', 'g')) as f from event_participations),
q as (select *, coalesce(nullif(e, ''), nullif(f, '')) as email, timezone('America/New_York', utc_start) as starts_local from p)
select event_id, timeslot_id, min(starts_local) as starts_local, count(*) as signups, count(*) filter (where status = 'CANCELLED') as cancelled,
  count(*) filter (where status <> 'CANCELLED') as active, count(distinct email) as people
from q group by grouping sets ((event_id, timeslot_id), (event_id))
"""
