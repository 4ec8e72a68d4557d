"""Event signups in local time and board layouts, worked out by hand."""

import datetime as dt

from pyspark.sql import functions as F

from rollcall.operators import events, layouts
from rollcall.plans import boards

from tests.compare import data_dir

SIGNUPS = """participation_id long, event_id long, timeslot_id long, status string, start string, given_name string, family_name string,
    email_address string, phone_number string, postal_code string, given_name_at_signup string, family_name_at_signup string,
    email_at_signup string, phone_at_signup string, postal_code_at_signup string,
    custom_answers array<struct<custom_field_name:string,text_value:string>>, referrer_url string"""


def signups(spark):
    # Made-up signups to sessions on both sides of the clock change of 1 November 2026, 06:00 UTC.
    ask = [("Access", "ramp"), ("Organization", " "), ("Organization", "Choir"), ("Organization", "Band")]
    rows = [
        (1, 7, 70, "CONFIRMED", "2026-11-01 05:30:00", "Ann", None, "Ann@Example.org ", " ", "1", "An", "Lee", "old@example.org", "555-0100", "2", ask, None),
        (2, 7, 70, "CANCELLED", "2026-11-01 05:30:00", None, None, None, None, None, "Bo", "Abe", " bo@example.org", None, None, [], "x"),
        (3, 7, 71, "REGISTERED", "2026-11-01 06:30:00", "Ann", None, "ann@example.org", None, None, None, None, None, None, None, None, None),
        (4, 7, 72, "REGISTERED", None, "Cy", None, " ", None, None, None, None, None, None, None, None, None),
        (5, 8, 80, "REGISTERED", "2026-07-01 16:00:00", "Di", None, None, None, None, None, None, None, None, None, None, None)]
    out = spark.createDataFrame(rows, SIGNUPS)
    return out.withColumn("utc_start", F.to_timestamp("start")).withColumn("utc_created", F.to_timestamp(F.lit("2026-03-08 07:00:00"))).drop("start")


def test_roster_values_times_and_order(spark):
    out = {r.participation_id: r for r in events.event_roster(signups(spark)).collect()}
    assert [out[i].position for i in range(1, 6)] == [2, 1, 3, 4, 1]
    a = out[1]
    assert (a.first_name, a.last_name, a.email, a.phone, a.zip_code, a.answer) == ("Ann", "Lee", "ann@example.org", "555-0100", "1", "Choir")
    assert (out[2].first_name, out[2].email, out[2].answer, out[4].email) == ("Bo", "bo@example.org", None, None)
    # 01:30 comes twice that night: before the change it is four hours behind UTC, after it five
    assert a.starts_local == out[3].starts_local == dt.datetime(2026, 11, 1, 1, 30) and out[5].starts_local == dt.datetime(2026, 7, 1, 12)
    assert a.signed_up_local == dt.datetime(2026, 3, 8, 3) and out[4].starts_local is None


def test_sessions_and_totals(spark):
    out = {(r.event_id, r.timeslot_id): (r.signups, r.cancelled, r.active, r.people) for r in events.session_summary(events.event_roster(signups(spark))).collect()}
    assert out == {(7, 70): (2, 1, 1, 2), (7, 71): (1, 0, 1, 1), (7, 72): (1, 0, 1, 0), (7, None): (4, 1, 3, 2), (8, 80): (1, 0, 1, 0), (8, None): (1, 0, 1, 0)}


def layout(name, archived, sections, fields):
    return name, archived, [tuple(s.split("=")) for s in sections.split()], [(tuple(f.split("=")),) if f != "-" else (None,) for f in fields.split()]


def test_drift_by_hand(spark):
    # Made-up board: renamed sections, one moved to the front, one removed; a rerun on the 2nd.
    days = {1: layout("Board", False, "a=New b=Met c=Done d=Lost", "1=Email -"), 2: layout("Board", None, "a=New b=Met c=Done d=Lost", "1=Email"),
            4: layout("Team", True, "d=Lost a=New b=Seen e=Won", "1=Mail 2=Phone"), 5: layout("Team", False, "d=Lost a=New b=Seen e=Won", "2=Phone")}
    rows = [(dt.date(2026, 8, d), "g", (n, a, [(f and f[0],) for f in fs]), s, i) for d, (n, a, s, fs) in days.items() for i in range(2)]
    rows += [(dt.date(2026, 8, 3), "g", None, None, 0)]
    item = "struct<gid:string,name:string>"
    documents = spark.createDataFrame(rows, f"""as_of_date date, project_gid string, project struct<name:string,archived:boolean,
        custom_field_settings:array<struct<custom_field:{item}>>>, sections array<{item}>, synced_at int""")
    documents = documents.withColumn("project", F.when(F.col("project").isNotNull(), F.struct(
        "project.*", F.lit(None).cast("timestamp").alias("created_at"), F.lit(None).cast("timestamp").alias("modified_at"), F.lit(" ").alias("notes"),
        F.lit(None).cast("struct<name:string>").alias("owner"), F.struct(F.lit("Field").alias("name")).alias("team"))))
    registry = spark.createDataFrame([("g", "GA", "w", ["New", "Met", "Won"])], "project_gid string, state string, workspace_gid string, stage_order array<string>")
    snapshots = layouts.board_structure_snapshot(documents, registry)
    first = snapshots.orderBy("as_of_date").first()
    assert snapshots.count() == 4 and first.section_names == ["New", "Met", "Done", "Lost"] and first.n_custom_fields == 1
    assert (first.project_notes, first.owner_name, first.team_name, first.state) == (None, None, "Field", "GA")
    got = {(r.as_of_date.day, r.change, r.item_gid, r.old_value, r.new_value, r.unranked) for r in layouts.board_structure_drift(snapshots).collect()}
    assert got == {(4, "board_renamed", "g", "Board", "Team", False), (4, "board_archived", "g", "false", "true", False),
                   (4, "section_added", "e", None, "Won", False), (4, "section_removed", "c", "Done", None, False),
                   (4, "section_renamed", "b", "Met", "Seen", True), (4, "section_moved", "d", None, "Lost", False),
                   (4, "field_added", "2", None, "Phone", False), (4, "field_renamed", "1", "Email", "Mail", False),
                   (5, "board_reopened", "g", "true", "false", False), (5, "field_removed", "1", "Mail", None, False)}


def test_stored_boards_have_one_snapshot_a_day(spark):
    for scale in ("sf0.01", "odd"):
        snapshots = boards.board_structure_snapshot(spark, data_dir(scale))
        documents = spark.read.parquet(f"{data_dir(scale)}/board_documents.parquet")
        want = documents.filter("project IS NOT NULL OR sections IS NOT NULL").select("as_of_date", "project_gid").distinct().count()
        assert snapshots.count() == want > 0
        assert boards.board_structure_drift(spark, data_dir(scale)).filter("change LIKE '%renamed' AND old_value <=> new_value").isEmpty()
