"""Invariants of the roster, the activity feed, positions and the learned helpers."""

from pyspark.sql import functions as F

from rollcall.functions.ordering import positions
from rollcall.plans import models, publish, roster

from tests.compare import data_dir


def test_roster_grain_and_precedence(spark):
    folder = data_dir("sf0.01")
    people = roster.volunteers(spark, folder).cache()
    assert people.groupBy("state", "email").count().filter("count > 1").count() == 0
    assert people.filter(F.col("email").isNull()).count() == 0
    systems = {r.source_system for r in people.select("source_system").distinct().collect()}
    assert systems <= {"ptv", "airtable_self_add", "asana"} and "ptv" in systems
    assert people.filter((F.col("source_system") == "ptv") != F.col("in_ptv")).count() == 0
    assert people.filter(F.col("shift_count").isNull()).count() == 0
    coverage = roster.check_roster_coverage(spark, folder).collect()
    assert coverage and all(r.ok for r in coverage)
    people.unpersist()


def test_activity_kinds(spark):
    kinds = {r.event_type for r in roster.volunteer_activity(spark, data_dir("sf0.01"))
             .select("event_type").distinct().collect()}
    assert {"ptv_registered", "shift_claimed", "quiz_submitted"} <= kinds
    assert any(k.startswith("asana_stage_") for k in kinds)


def test_positions_are_dense_per_group(spark):
    df = spark.range(0, 5000).select((F.col("id") % 7).alias("g"), (F.col("id") * 13 % 5000).alias("v"))
    out = positions(df.repartition(9), [F.col("v")], group=["g"]).collect()
    by_group = {}
    for r in out:
        by_group.setdefault(r.g, []).append((r.v, r.row_no))
    for rows in by_group.values():
        rows.sort()
        assert [n for _, n in rows] == list(range(1, len(rows) + 1))


def test_export_roster_order_is_stable(spark):
    folder = data_dir("sf0.01")
    a = {(r.state, r.email): r.row_no for r in publish.export_roster(spark, folder).collect()}
    b = {(r.state, r.email): r.row_no for r in publish.export_roster(spark, folder).collect()}
    assert a == b and sorted(a.values()) == list(range(1, len(a) + 1))


def test_attendance_model_scores_every_row(spark):
    out = models.attendance_model(spark, data_dir("sf0.1")).collect()
    assert out and all(0.0 <= r.p_attend <= 1.0 for r in out)
    assert 0.0 <= out[0].holdout_accuracy <= 1.0
