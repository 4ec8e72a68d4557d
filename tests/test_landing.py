"""Landing jobs: what they store, replace and leave alone, and streams that resume."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from rollcall.operators import monitor
from rollcall.plans import boards, platform, streams
from rollcall.sources.tables import read_table

from tests.compare import data_dir

DAY = dt.date(2026, 8, 19)


def _table(rows, folder, name, mode="overwrite"):
    rows.write.mode(mode).parquet(os.path.join(str(folder), f"{name}.parquet"))


def _bag(df):
    return sorted(map(str, df.collect()))


@pytest.mark.parametrize("job,table", [(platform.land_shift_snapshot, "shift_volunteers"), (platform.land_user_snapshot, "users")])
def test_a_second_pull_replaces_only_what_it_pulled(spark, tmp_path, job, table):
    source = read_table(spark, data_dir("sf0.01"), "shift_pulls" if table == "shift_volunteers" else "user_pulls")
    name = "shift_pulls" if table == "shift_volunteers" else "user_pulls"
    states = sorted(r[0] for r in source.filter(F.col("as_of_date") == DAY).select("state").distinct().collect())
    kept, emptied = states[0], states[1]
    store = str(tmp_path / "store")
    _table(source, tmp_path / "one", name)
    first = job(spark, str(tmp_path / "one"), store)
    before = _bag(first)
    assert before == _bag(job(spark, str(tmp_path / "one"), store)) and before
    # The next pull fails for one state and comes back empty for another.
    _table(source.filter((F.col("as_of_date") < DAY) | ~F.col("state").isin(kept, emptied)), tmp_path / "two", name)
    after = job(spark, str(tmp_path / "two"), store, pulled=[*states[1:], "ZZ"], failed=[kept])
    assert _bag(after) == [r for r in before if f"state='{emptied}'" not in r]
    assert any(f"state='{kept}'" in r for r in before)


def test_every_pulled_state_is_labelled(spark):
    rows = spark.createDataFrame([("PA", DAY, 1), ("PA", DAY, 2), ("OH", dt.date(2026, 8, 17), 3), ("MI", DAY, 4)],
                                 "state string, as_of_date date, id long")
    got = {r.state: (r.status, r.rows_now, r.prior_rows) for r in monitor.detect_scope_regression(
        rows, "2026-08-19", failed=["MI", "WI"], pulled=["PA", "OH", "NM"]).collect()}
    assert got == {"PA": ("ok", 2, 0), "OH": ("regressed", 0, 1), "NM": ("empty", 0, 0), "MI": ("failed", 1, 0),
                   "WI": ("failed", 0, 0)}


def test_board_days_are_replaced_one_by_one(spark, tmp_path):
    folder = data_dir("sf0.01")
    cards = read_table(spark, folder, "board_cards")
    store = str(tmp_path / "store")
    before = _bag(boards.flatten_board_tasks(spark, folder, store))
    board = cards.filter("task is not null").first().project_gid
    _table(cards.filter(F.col("project_gid") == board), tmp_path / "one", "board_cards")
    _table(read_table(spark, folder, "board_sources"), tmp_path / "one", "board_sources")
    assert _bag(boards.flatten_board_tasks(spark, str(tmp_path / "one"), store)) == before


def test_accounts_stream_resumes_with_late_and_new_files(spark, tmp_path):
    schema = "as_of_date date, state string, id long, email string"

    def arrive(*rows):
        _table(spark.createDataFrame(rows, schema).coalesce(1), tmp_path, "user_pulls", "append")
        return {tuple(r) for r in streams.stream_users_current(spark, str(tmp_path), str(tmp_path / "run")).collect()}
    d17, d18, d19, d20 = (dt.date(2026, 8, d) for d in (17, 18, 19, 20))
    # Made-up accounts.
    assert arrive((d18, "PA", 5, "a@example.org"), (d18, "PA", None, "A@example.org "), (d18, "PA", 2, "b@example.org")) == {
        ("PA", "a@example.org", 5), ("PA", "b@example.org", 2)}
    assert arrive((d17, "PA", 9, "a@example.org"), (d17, "PA", 9, "old@example.org")) == {
        ("PA", "a@example.org", 5), ("PA", "b@example.org", 2)}
    assert arrive((d19, "PA", 3, "a@example.org")) == {("PA", "a@example.org", 3)}
    # The newest day holds nobody with an email, so nobody is current.
    assert arrive((d20, "PA", 7, " ")) == set()
