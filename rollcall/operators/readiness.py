"""How far people got: shifts claimed, quizzes passed, trainings attended."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.functions.text import email_key, strip_ws
from rollcall.operators.harmonize import QUIZ_RESPONSES_SQL, flag_membership, quiz_responses
from rollcall.operators.pages import EXTRACT_ROSTER_ROWS_SQL, extract_roster_rows
from rollcall.operators.shifts import REPORT_TODAY, SHIFT_SIGNUPS_SQL, shift_signups


def quiz_passers(sources: DataFrame, records: DataFrame) -> DataFrame:
    """(state, email) of everyone with a passed quiz response; a later failed one undoes nothing."""
    return quiz_responses(sources, records).filter("passed").select("state", "email").distinct()


def training_attendees(pages: DataFrame) -> DataFrame:
    """(state, email) of everyone whom a stored roster page says attended; being registered is not enough."""
    attended = F.lower(strip_ws("attended")) == "yes"
    return extract_roster_rows(pages).filter(attended).select("state", email_key("email").alias("email")).distinct()


def shift_readiness(shifts: DataFrame, passers: DataFrame, attendees: DataFrame, today: str = REPORT_TODAY) -> DataFrame:
    """Everyone with an upcoming shift, when the next one is, and whether they are prepared.

    People are counted before the two flags are looked up, so no number of
    responses or registrations can double or lose anyone.
    """
    upcoming = shift_signups(shifts, today).filter(F.col("is_upcoming") & F.col("email").isNotNull())
    people = upcoming.groupBy("state", "email").agg(
        F.min("shift_date").alias("next_shift_date"), F.count(F.lit(1)).alias("upcoming_shift_count"))
    return flag_membership(flag_membership(people, passers, name="passed_quiz"), attendees, name="attended_training")


def source_yield(users: DataFrame, shifts: DataFrame, passers: DataFrame, attendees: DataFrame) -> DataFrame:
    """Per source code, how many of the people who ever had it claimed a shift, passed a quiz or attended a training.

    People without any code count under ''.  A person counts once for each of
    their codes, so the codes add up to more than all people.
    """
    code = F.nullif(F.lower(strip_ws("source_code")), F.lit(""))
    people = (users.select("state", email_key("email").alias("email"), code.alias("code")).filter(F.col("email").isNotNull())
              .groupBy("state", "email").agg(F.collect_set("code").alias("codes")))
    claimed = shifts.select("state", email_key("email").alias("email")).filter(F.col("email").isNotNull()).distinct()
    flags = {"claimed_shift": claimed, "passed_quiz": passers, "attended_training": attendees}
    for name, keys in flags.items():
        people = flag_membership(people, keys, name=name)
    by_code = people.select(F.explode(F.when(F.size("codes") > 0, F.col("codes")).otherwise(F.array(F.lit("")))).alias("code"), *flags)
    counts = by_code.groupBy("code").agg(F.count(F.lit(1)).alias("people"), *[F.count_if(f).alias(f) for f in flags])
    return counts.withColumn("shift_share", F.col("claimed_shift") / F.col("people"))


_PREPARED_SQL = f"""
quiz as (select distinct state, email from ({QUIZ_RESPONSES_SQL}) where passed),
attended as (select distinct p.state, lower(trim(r.email)) as email from ({EXTRACT_ROSTER_ROWS_SQL}) r
             join training_pages p using (page_id) where lower(trim(r.attended)) = 'yes')"""

SHIFT_READINESS_SQL = f"""
with {_PREPARED_SQL}
select state, email, min(shift_date) as next_shift_date, count(*) as upcoming_shift_count,
  (state, email) in (select (state, email) from quiz) as passed_quiz,
  (state, email) in (select (state, email) from attended where email is not null) as attended_training
from ({SHIFT_SIGNUPS_SQL}) where is_upcoming and email is not null group by state, email
"""

_TRIM = r"'^[\s\x{0B}\p{Z}\x{85}\x{1C}-\x{1F}]+|[\s\x{0B}\p{Z}\x{85}\x{1C}-\x{1F}]+$'"
SOURCE_YIELD_SQL = f"""
with {_PREPARED_SQL},
u as (select distinct state, lower(regexp_replace(email, {_TRIM}, '', 'g')) as email,
        coalesce(lower(regexp_replace(source_code, {_TRIM}, '', 'g')), '') as code from user_pulls),
p as (select u.* from u where email <> '' and (code <> '' or not exists (
        select 1 from u o where o.state = u.state and o.email = u.email and o.code <> ''))),
claims as (select distinct state, lower(regexp_replace(email, {_TRIM}, '', 'g')) as email from shift_pulls where email is not null)
select code, count(*) as people, count(c.email) as claimed_shift, count(q.email) as passed_quiz, count(a.email) as attended_training,
  count(c.email) / count(*) as shift_share
from p left join claims c using (state, email) left join quiz q using (state, email) left join attended a using (state, email)
group by code
"""
