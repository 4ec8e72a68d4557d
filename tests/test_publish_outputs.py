"""Stale-upsert reporting window and per-target extract files."""

import glob
import os
import tempfile

from pyspark.sql import functions as F

from rollcall.operators import publish
from rollcall.sources.exports import write_target_exports


def test_stale_report_window_and_order(spark):
    log = spark.createDataFrame([
        ("2026-08-19", "upsert", "A", "PA", 0, 2, 0, '["x@example.org"]'),
        ("2026-08-18", "upsert", "B", "GA", 0, 0, 1, "[]"),
        ("2026-08-18", "upsert", "C", "NC", 3, 0, 0, "[]"),
        ("2026-08-12", "upsert", "D", "OH", 0, 1, 0, "[]"),
        ("2026-08-13", "upsert", "E", "MI", 0, 0, 2, "[]"),
        ("2026-08-19", "pull", "PA", "PA", None, 5, 5, None),
    ], "as_of_date string, stage string, scope string, state string, skipped_blank long, "
       "skipped_dupe_exact long, case_variants long, skipped_keys string").withColumn("as_of_date", F.to_date("as_of_date"))
    out = [(r.rank, r.target) for r in publish.stale_upsert_report(log, "2026-08-19", 7).orderBy("rank").collect()]
    assert out == [(1, "A"), (2, "B"), (3, "E")]


def test_exports_write_header_only_files_for_empty_targets(spark):
    rows = spark.createDataFrame([("t1", 1, "a@example.org"), ("t1", 2, "b@example.org"), ("t2", 1, "c@example.org")],
                                 "target_key string, row_no long, email string")
    keys = spark.createDataFrame([("t1",), ("t2",), ("t3",)], "target_key string")
    path = os.path.join(tempfile.mkdtemp(prefix="rollcall-export-"), "sheets")
    write_target_exports(rows, keys, {"row_no": "Row", "email": "Email"}, path)
    back = spark.read.option("header", True).csv(path)
    assert sorted((r.target_key, r.Row, r.Email) for r in back.collect()) == [
        ("t1", "1", "a@example.org"), ("t1", "2", "b@example.org"), ("t2", "1", "c@example.org")]
    empty = [f for f in glob.glob(os.path.join(path, "target_key=t3", "*.csv"))]
    assert empty and open(empty[0]).read().strip() == "Row,Email"
