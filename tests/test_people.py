"""The roster, its activity feed and the attendance model on hand-built rows."""

import datetime as dt
import re

from pyspark.sql import functions as F

from rollcall.operators import boards, identity, models, publish, roster

USERS = ("as_of_date date, id long, email string, join_date string, phone_number string, first_name string, last_name string, "
         "county string, zip_code string, source_code string, shifted string, training string, role string, state string")
D18, D19 = dt.date(2026, 8, 18), dt.date(2026, 8, 19)
TASK = ("struct<gid: string, name: string, notes: string, created_at: timestamp, modified_at: timestamp, "
        "tags: array<struct<name: string>>, custom_fields: array<struct<name: string, display_value: string>>, "
        "memberships: array<struct<project: struct<gid: string>, section: struct<gid: string, name: string>>>>")


def test_platform_text_is_trimmed_and_blanks_are_null(spark):
    # A made-up account.
    users = spark.createDataFrame([(D19, 1, " A@example.org", "2026-08-01 10:00:00", "(402) 555-0101", " Ann ", " ", " Lane", "",
                                    " Previous_Years ", "Yes", " ", " Greeter ", "NE")], USERS)
    r = roster.platform_branch(users).first()
    assert (r.email, r.email_raw, r.first_name, r.last_name, r.phone) == ("a@example.org", " A@example.org", "Ann", None, "4025550101")
    assert (r.county, r.zip_code, r.source_code, r.training, r.role) == ("Lane", None, "Previous_Years", None, "Greeter")
    assert r.is_bulk_upload and r.joined_this_cycle


def test_people_without_a_join_time_share_no_burst(spark):
    rows = [(D19, i, f"p{i}@example.org", "2026-08-01 10:30:00" if i < 100 else "soon", None, None, None, None, None, None, None,
             None, None, "PA") for i in range(250)]
    users = spark.createDataFrame(rows, USERS)
    got = identity.flag_bulk_uploads(users).groupBy("hour_joins", "is_bulk_upload").count().collect()
    assert {tuple(r) for r in got} == {(100, True, 100), (None, False, 150)}
    assert roster.platform_branch(users).filter("is_bulk_upload").count() == 100


def _board(spark):
    """Made-up cards: one person with notes only, whose board's newest pull holds an unreadable card."""
    at = dt.datetime(2026, 8, 1, 9)
    member = [(("b1",), ("s1", "New Lead"))]
    card = ("t1", "Ben Ray Low", "reach me: ben@example.org or 402-555-0102", at, at, [("Union",), ("Club",)], [], member)
    silent = ("t2", "No Contact", None, at, at, [], [], member)
    cards = spark.createDataFrame([("b1", D18, dt.datetime(2026, 8, 18), card), ("b1", D19, dt.datetime(2026, 8, 19), silent)],
                                  f"project_gid string, as_of_date date, synced_at timestamp, task {TASK}")
    registry = spark.createDataFrame([("b1", "NM", "Leads", True, "volunteer_pipeline", "Email", True, "Phone", True, ["New Lead"])],
                                     "project_gid string, state string, name string, enabled boolean, project_kind string, "
                                     "email_field_name string, email_from_notes boolean, phone_field_name string, "
                                     "phone_from_notes boolean, stage_order array<string>")
    return cards, registry


def test_board_people_bring_phone_and_code(spark):
    r = roster.board_branch(*_board(spark)).first()
    assert (r.state, r.email, r.first_name, r.last_name, r.phone) == ("NM", "ben@example.org", "Ben", "Ray Low", "4025550102")
    assert (r.source_code, r.source_codes_ever) == ("club, union", ["club, union"])
    # The board was pulled again without them.
    assert not r.is_active and (r.first_seen_date, r.last_seen_date) == (D18, D18)


def test_activity_has_one_event_per_card_and_keeps_quizzes_without_a_score(spark):
    cards, registry = _board(spark)
    day = cards.filter(F.col("as_of_date") == D18)
    again = day.unionByName(day.withColumn("synced_at", F.col("synced_at") + F.expr("interval 1 hour")))
    at = dt.datetime(2026, 8, 2, 12)
    people = spark.createDataFrame([], "state string, email string, joined_at timestamp, source_system string, ptv_id long, source_code string")
    signups = spark.createDataFrame([], "state string, email string, claimed_at timestamp, shift_date date, shift_id long, locations string")
    quizzes = spark.createDataFrame([("PA", "q@example.org", at, "r1", "pa_quiz", 9, 10), ("PA", "q@example.org", at, "r2", "pa_quiz", None, 10),
                                     ("PA", None, at, "r3", "pa_quiz", 1, 10)],
                                    "state string, email string, created_at timestamp, record_id string, base_key string, score long, score_max long")
    forms = "state string, volunteer_email string, created_at timestamp, record_id string, polling_place string, category string"
    none = spark.createDataFrame([], forms)
    feed = roster.volunteer_activity(people, signups, boards.board_current_cards(again, registry), quizzes, none, none)
    assert sorted((r.event_type, r.source_ref, r.detail) for r in feed.collect()) == [
        ("asana_stage_new_lead", "t1", "Leads: New Lead"), ("quiz_submitted", "r1", "pa_quiz: 9/10"), ("quiz_submitted", "r2", "pa_quiz")]


def test_signups_that_match_nobody_are_counted_apart_from_those_without_email(spark):
    signups = spark.createDataFrame([("PA", "a@example.org"), ("PA", "a@example.org"), ("PA", None), ("PA", None), ("PA", "x@example.org"),
                                     ("OH", None)], "state string, email string")
    people = spark.createDataFrame([("PA", "a@example.org"), ("OH", "x@example.org")], "state string, email string")
    got = {tuple(r) for r in roster.unmatched_signups(signups, people).collect()}
    assert got == {("PA", 5, 3, 1), ("OH", 1, 0, 0)}


def test_attendance_is_judged_on_later_sessions_and_counts_a_registration_once(spark):
    # Made-up registrations, each read on two days; greeters attend until 15 August and drivers after.
    rows = []
    for i in range(40):
        session = dt.date(2026, 8, 1 + i // 2)
        came = (i % 2 == 0) == (session <= dt.date(2026, 8, 15))
        for read in (D18, D19):
            rows.append((read, "PA", i, 1, i // 2, "greeter" if i % 2 == 0 else "driver", "YES" if came else "NO", "ACTIVE", session,
                         dt.datetime(2026, 7, 30), "18:00:00"))
    signups = spark.createDataFrame(rows, "as_of_date date, state string, registration_id long, training_id long, schedule_id long, "
                                          "role string, attended string, status string, session_date date, signup_date timestamp, start_time string")
    got = models.attendance_model(signups).collect()
    assert sorted(r.registration_id for r in got) == list(range(40)) and {r.as_of_date for r in got} == {D19}
    # A model that had seen the later sessions would not get all of them wrong.
    assert {r.holdout_accuracy for r in got} == {0.0}


def test_repeated_pulls_become_one_row_before_people_are_ranked(spark):
    # Made-up accounts: 20 days of the same two rows, and a last day on which one of them changed.
    days = [dt.date(2026, 8, 1) + dt.timedelta(d) for d in range(20)]
    rows = [(d, i, f"P{i}@example.org", None, None, "Ann", None, None, None, "Club", None, None, None, "NE") for d in days for i in (1, 2)]
    rows += [(dt.date(2026, 8, 21), 1, "p1@example.org ", None, None, "Anna", None, None, None, "union", None, None, None, "NE")]
    people = publish._newest_people(spark.createDataFrame(rows, USERS))
    got = {r.email: r for r in people.collect()}
    assert [(r.first_name, r.source_codes_ever, r.is_active, r.first_seen_date) for r in (got["p1@example.org"], got["p2@example.org"])] == [
        ("Anna", ["club", "union"], True, days[0]), ("Ann", ["club"], False, days[0])]
    targets = spark.createDataFrame([], "source_codes array<string>")
    popular = publish.unregistered_codes(spark.createDataFrame(rows, USERS), targets, 1)
    assert [tuple(r) for r in popular.collect()] == [("union", 1)]
    for job, last in ((people, "email_raw"), (popular, "source_code")):
        grouped = re.findall(r"Aggregate \[([^\]]*)\]", job._jdf.queryExecution().optimizedPlan().toString())
        assert any("id#" in keys and last in keys for keys in grouped)
