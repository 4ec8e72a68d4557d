"""CSV archive round trip and roster reconciliation."""

import csv

from pyspark.sql import functions as F

from rollcall.plans import roster
from rollcall.sources.csv_archive import pull_counts, read_archive
from rollcall.sources.tables import read_table

from tests.compare import data_dir, spark_rows

COLUMNS = {"id": "bigint"} | dict.fromkeys(("email", "first_name", "last_name", "phone_number", "source_code"), "string")


def test_csv_archive_round_trip(spark, tmp_path):
    users = read_table(spark, data_dir("sf0.01"), "user_pulls").filter(F.col("as_of_date") == "2026-08-19")
    states = ["PA", "GA", "NC"]
    for i, st in enumerate([*states, "OH", "MI"]):
        folder = tmp_path / f"state={st}" / "as_of_date=2026-08-19"
        folder.mkdir(parents=True)
        rows = users.filter(F.col("state") == st).select(*[F.col(c).cast("string") for c in COLUMNS]).toPandas()
        if i == 1:
            rows = rows[list(reversed(COLUMNS))]
        if i == 2:
            rows = rows.drop(columns=["source_code"]).assign(unknown="x")
        (folder / "pull.csv").write_text({"OH": "", "MI": "Not Found\n"}.get(st) if st in ("OH", "MI") else rows.to_csv(index=False))
    got = read_archive(spark, str(tmp_path), COLUMNS)
    want = (users.filter(F.col("state").isin(states)).select(*[F.nullif(F.col(c).cast("string"), F.lit("")).cast(t).alias(c) for c, t in COLUMNS.items()], "state")
            .withColumn("source_code", F.when(F.col("state") != "NC", F.col("source_code"))))
    columns = [*COLUMNS, "state"]
    assert sorted(spark_rows(got, columns), key=str) == sorted(spark_rows(want, columns), key=str)
    counts = {r.state: r.rows for r in pull_counts(spark, str(tmp_path), got).collect()}
    assert counts == {st: want.filter(F.col("state") == st).count() for st in [*states, "OH", "MI"]} and counts["OH"] == 0 < counts["PA"]


def test_texts_survive_in_csv(spark, tmp_path):
    # Made-up texts with everything that CSV has to quote; the second file has other columns first.
    folder = tmp_path / "state=GA"
    texts = ['a "quoted", text', "two\nlines", " edge ", "caf\u00e9 \u6f22", "'", "back\\slash"]
    for d, header in ((1, ("note", "other")), (2, ("other", "extra, \"x\"", "note"))):
        (folder / f"as_of_date=2026-08-0{d}").mkdir(parents=True)
        with open(folder / f"as_of_date=2026-08-0{d}" / "a.csv", "w", newline="") as fh:
            csv.writer(fh).writerows([header, *[[t if c == "note" else "" for c in header] for t in texts]])
    got = read_archive(spark, str(tmp_path), {"note": "string", "other": "string", "missing": "int"})
    assert sorted((str(r.as_of_date), r.note, r.other, r.missing) for r in got.collect()) == sorted(
        (f"2026-08-0{d}", t, None, None) for d in (1, 2) for t in texts)


def test_roster_agrees_with_current_accounts(spark):
    out = roster.reconcile_roster_counts(spark, data_dir("sf0.01")).collect()
    assert out and not [r for r in out if r.differs]
