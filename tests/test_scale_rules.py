"""Rules that only show on more rows, longer chains or other sessions than the sample tables have."""

import datetime as dt

from pyspark.sql import functions as F

from rollcall.functions import text
from rollcall.functions.ordering import positions
from rollcall.operators.graph import connected_components
from rollcall.operators.publish import seed_partner_targets


def test_positions_lose_no_row(spark):
    rows = spark.range(1_000_000).select(F.xxhash64("id").alias("k"), "id", F.sha2(F.col("id").cast("string"), 512).alias("wide"))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        got = positions(rows, [F.col("k"), F.col("id")]).agg(
            F.count(F.lit(1)), F.min("row_no"), F.max("row_no"), F.count_distinct("row_no")).first()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert tuple(got) == (1_000_000, 1, 1_000_000, 1_000_000)


def test_positions_restart_in_each_group_and_follow_the_order(spark):
    rows = spark.createDataFrame([(None, 3), (None, 1), ("a", 2), ("a", 1), ("b", 9)], "g string, v int")
    got = {(r.g, r.v): r.row_no for r in positions(rows, [F.col("v")], ["g"]).collect()}
    assert got == {(None, 1): 1, (None, 3): 2, ("a", 1): 1, ("a", 2): 2, ("b", 9): 1}


def test_a_chain_of_hundreds_is_one_component(spark):
    edges = spark.range(400).select("id", (F.col("id") + 1).alias("next")).unionByName(
        spark.createDataFrame([(900, 900), (None, 5)], "id long, next long"))
    got = connected_components(edges, "id", "next").groupBy("component").count().collect()
    assert sorted(map(tuple, got)) == [(0, 401), (900, 1)]


def test_times_need_their_exact_form_and_ignore_the_session_zone(spark):
    values = spark.createDataFrame([("18:00:00", "2026-08-01T10:00:00Z", "2026-08-01"),
                                    ("18:00:00\n", "2026-08-01T10:00:00Z\n", "2026-08-01\n")], "t string, z string, d string")
    spark.conf.set("spark.sql.session.timeZone", "America/Denver")
    try:
        got = values.select(text.read_hms("t"), F.unix_seconds(text.read_timestamp_z("z")), text.read_date("d")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    at = int(dt.datetime(2026, 8, 1, 10, tzinfo=dt.timezone.utc).timestamp())
    assert [tuple(r) for r in got] == [("18:00:00", at, dt.date(2026, 8, 1)), (None, None, None)]


def test_only_external_codes_without_a_target_are_proposed(spark):
    day = dt.date(2026, 8, 19)
    users = spark.createDataFrame([(day, i, "PA", c) for i, c in enumerate(["Union", "union", "Union", "Church", "Old", "Club"])],
                                  "as_of_date date, id long, state string, source_code string").withColumn("loaded_at", F.current_timestamp())
    archive = spark.createDataFrame([("UNION ", "Y", 2024), ("church", "y", 2024), ("old", "Y", 2020), ("old", None, 2024), ("club", " ", 2024)],
                                    "source_code string, external string, cycle long")
    targets = spark.createDataFrame([("partner", ["Church "])], "target_type string, source_codes array<string>")
    got = seed_partner_targets(users, archive, targets).collect()
    assert [(r.target_key, r.canonical, r.people) for r in got] == [("union", "Union", 3)]
