"""Boundary cases on small hand-built rows: bulk-upload threshold, card contacts and stages."""

import datetime as dt

from pyspark.sql import Row
from pyspark.sql import functions as F

from rollcall.operators import boards, identity
from rollcall.sources.tables import read_table

from tests.compare import data_dir


def _users(spark, rows):
    schema = read_table(spark, data_dir("sf0.001"), "user_pulls").schema
    full = []
    for r in rows:
        base = {f.name: None for f in schema.fields}
        base.update(r)
        full.append(base)
    return spark.createDataFrame([Row(**{f.name: r[f.name] for f in schema.fields}) for r in full], schema)


def test_bulk_threshold_is_inclusive(spark):
    day = dt.date(2026, 8, 19)
    loaded = dt.datetime(2026, 8, 20, 6, 0)
    # Made-up accounts: 99 joins in one hour in NE, 100 in PA, one returning code in OH.
    rows = [dict(as_of_date=day, id=i, email=f"ne{i}@example.org", join_date="2026-08-01 10:15:00",
                 state="NE", source_code="web", loaded_at=loaded) for i in range(99)]
    rows += [dict(as_of_date=day, id=1000 + i, email=f"pa{i}@example.org", join_date="2026-08-01T10:59:59Z",
                  state="PA", source_code="web", loaded_at=loaded) for i in range(100)]
    rows += [dict(as_of_date=day, id=5000, email="oh@example.org", join_date="junk", state="OH",
                  source_code=" Previous_Years ", loaded_at=loaded)]
    out = {r.state: r for r in identity.flag_bulk_uploads(_users(spark, rows)).collect()}
    assert out["NE"].hour_joins == 99 and out["NE"].is_bulk_upload is False
    assert out["PA"].hour_joins == 100 and out["PA"].is_bulk_upload is True
    assert out["OH"].join_at is None and out["OH"].hour_joins is None and out["OH"].is_bulk_upload is True
    assert out["PA"].joined_this_cycle is True and out["OH"].joined_this_cycle is False


def _cards(spark, tasks):
    schema = read_table(spark, data_dir("sf0.001"), "board_cards").schema
    return spark.createDataFrame(tasks, schema)


def _task(gid, notes, memberships, fields=(), tags=None):
    return Row(gid=gid, name="Ann Example", notes=notes, completed=False, completed_at=None,
               created_at=dt.datetime(2026, 7, 1), modified_at=dt.datetime(2026, 8, 1), due_on=None, start_on=None,
               num_subtasks=0, permalink_url=None, assignee=None,
               memberships=[Row(project=Row(gid=p), section=Row(gid=s + "_id", name=s)) for p, s in memberships],
               tags=tags, custom_fields=[Row(name=n, display_value=v) for n, v in fields])


def test_contacts_priority_and_residual(spark):
    reg = spark.createDataFrame([("B1", "NM", "b1", "ws", "volunteer_pipeline", ["New Lead"], "Email", True, "Phone", True,
                                  True, None, dt.datetime(2026, 6, 1), dt.datetime(2026, 6, 1), None)],
                                read_table(spark, data_dir("sf0.001"), "board_sources").schema)
    day, synced = dt.date(2026, 8, 19), dt.datetime(2026, 8, 19, 9)
    # Made-up cards: contacts only in notes, and a custom field that outranks the notes.
    cards = _cards(spark, [
        Row(as_of_date=day, project_gid="b1", task=_task("t1", "a1234567890@example.org\n402-555-0100",
                                                         [("b1", "New Lead")]), synced_at=synced),
        Row(as_of_date=day, project_gid="b1", task=_task("t2", "old@example.org call later",
                                                         [("b1", "New Lead")], fields=[(" EMAIL ", "New@Example.org")]),
            synced_at=synced),
    ])
    out = {r.task_gid: r for r in boards.extract_contacts(cards, reg).collect()}
    assert out["t1"].parsed_email == "a1234567890@example.org" and out["t1"].email_source == "notes"
    assert out["t1"].parsed_phone == "4025550100" and out["t1"].notes_residual is None
    assert out["t2"].parsed_email == "new@example.org" and out["t2"].email_source == "custom_field"
    assert out["t2"].notes_residual == "call later"


def test_card_on_two_boards_takes_this_boards_stage(spark):
    reg = spark.createDataFrame([
        ("B1", "NM", "b1", "ws", "volunteer_pipeline", ["New Lead", "Trained"], None, True, None, True, True, None,
         dt.datetime(2026, 6, 1), dt.datetime(2026, 6, 1), None),
        ("B2", "NM", "b2", "ws", "volunteer_pipeline", ["New Lead"], None, True, None, True, True, None,
         dt.datetime(2026, 6, 1), dt.datetime(2026, 6, 1), None),
    ], read_table(spark, data_dir("sf0.001"), "board_sources").schema)
    day, synced = dt.date(2026, 8, 19), dt.datetime(2026, 8, 19, 9)
    task = _task("t9", None, [("b1", "Trained"), ("b2", "Unlisted")])
    cards = _cards(spark, [Row(as_of_date=day, project_gid="b1", task=task, synced_at=synced),
                           Row(as_of_date=day, project_gid="b2", task=task, synced_at=synced)])
    out = {r.project_gid: r for r in boards.flatten_board_tasks(cards, reg).collect()}
    assert out["b1"].stage == "Trained" and out["b1"].stage_order == 1
    assert out["b2"].stage == "Unlisted" and out["b2"].stage_order is None
    assert out["b1"].source_tags == "" and out["b2"].source_tags == ""
