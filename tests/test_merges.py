"""Records that share an email, by hand and against SQL; labels of a pull; pages fetched twice."""

import datetime as dt

from pyspark.sql import functions as F

from rollcall.operators import merges
from rollcall.plans import platform, publish

from tests.compare import assert_matches, data_dir


def test_merge_list_by_hand(spark):
    # Made-up records: three spellings of Ann, two of them alike; Bo differs in case only; Cy is alone.
    rows = [("T", "r3", "ann@example.org", "Ann", None, 2), ("T", "r1", " ann@example.org", "ann", "x", 2), ("T", "r2", "ANN@example.org", "Ann", "x", 1),
            ("T", "r4", "bo@example.org", "Bo", None, 1), ("T", "r5", "Bo@example.org", "Bo", "y", 2), ("T", "r6", "cy@example.org", "Cy", None, 1),
            ("U", "r7", "ann@example.org", "Ann", None, 1), ("T", "r8", " ", "X", None, 1), ("T", "r9", None, "X", None, 1), ("T", "r0", " ", "Y", None, 1)]
    dest = spark.createDataFrame(rows, "target_name string, record_id string, email string, first_name string, notes string, created_at int")
    dest = dest.withColumns({c: F.lit(None).cast("string") for c in ("last_name", "phone_number", "county", "state")} | {"shift_lead": F.lit(True)})
    targets = spark.createDataFrame([("T", "GA")], "name string, state string")
    day = dt.date(2026, 8, 19)
    shifts = spark.createDataFrame([("GA", day, "ANN@example.org", "2026-09-01"), ("FL", day, "bo@example.org", "2026-09-01")],
                                   "state string, as_of_date date, email string, shift_date string")
    got = {tuple(map(str, r)) for r in merges.destination_merge_list(dest, targets, shifts).collect()}
    assert got == {("T", "ann@example.org", "['r2', 'r1', 'r3']", "True", "['first_name']", "1"), ("T", "bo@example.org", "['r4', 'r5']", "False", "[]", "0")}
    assert assert_matches(publish.destination_merge_list(spark, data_dir("sf0.1")), merges.DESTINATION_MERGE_LIST_SQL, data_dir("sf0.1"))


def test_a_second_landing_replaces_the_labels(spark, tmp_path):
    for _ in range(2):
        platform.land_shift_snapshot(spark, data_dir("sf0.001"), store=str(tmp_path))
    labels = spark.read.parquet(f"{tmp_path}/pull_status")
    assert labels.count() == labels.select("as_of_date", "state").distinct().count() > 0
