"""Behaviour that SQL cannot state: idempotent writes, restarts, graph closure, cell parsing."""

import os
import tempfile

from pyspark.sql import Row
from pyspark.sql import functions as F

from rollcall.operators import grid, harmonize, publish
from rollcall.operators.graph import shared_contact_clusters
from rollcall.plans import platform, streams
from rollcall.sources.tables import read_table
from rollcall.sources.writes import replace_snapshot_slice

from tests.compare import data_dir, spark_rows


def test_landing_is_idempotent_and_scoped(spark):
    folder = data_dir("sf0.01")
    out = tempfile.mkdtemp(prefix="rollcall-land-")
    day = platform.land_shift_snapshot(spark, folder)
    states = [r.state for r in day.select("state").distinct().collect()]
    # A state pulled successfully with no rows is cleared; a failed state is left alone.
    old = day.withColumn("as_of_date", F.col("as_of_date"))
    replace_snapshot_slice(old, out, "2026-08-19", pulled=states + ["ZZ"])
    first = sorted(spark_rows(spark.read.parquet(out), ["state", "shift_id", "email"]), key=str)
    replace_snapshot_slice(day, out, "2026-08-19", pulled=states + ["ZZ"])
    second = sorted(spark_rows(spark.read.parquet(out), ["state", "shift_id", "email"]), key=str)
    assert first == second
    assert len(first) == day.count()
    only_one = day.filter(F.col("state") == states[0])
    replace_snapshot_slice(only_one.limit(0), out, "2026-08-19", pulled=[states[0]])
    after = spark.read.parquet(out)
    assert after.filter(F.col("state") == states[0]).count() == 0
    assert after.count() == day.count() - only_one.count()


def test_stream_restart_does_not_double_count(spark):
    folder = data_dir("sf0.01")
    base = tempfile.mkdtemp(prefix="rollcall-stream-")
    first = sorted(spark_rows(streams.stream_claims_hourly(spark, folder, base), ["state", "hour", "claims"]), key=str)
    again = sorted(spark_rows(streams.stream_claims_hourly(spark, folder, base), ["state", "hour", "claims"]), key=str)
    assert first == again
    assert len(os.listdir(os.path.join(base, "store"))) >= 1


def _components(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in pairs:
        parent[find(a)] = find(b)
    groups = {}
    for x in list(parent):
        groups.setdefault(find(x), set()).add(x)
    return groups


def test_clusters_match_brute_force(spark):
    # Made-up accounts: a chain through email then phone, a shared inbox and a loner.
    rows = [
        Row(as_of_date="2026-08-19", state="PA", id=1, email="a@example.org", phone_number="402-555-0101"),
        Row(as_of_date="2026-08-19", state="PA", id=2, email="A@example.org ", phone_number="402-555-0102"),
        Row(as_of_date="2026-08-19", state="PA", id=3, email="c@example.org", phone_number="(402) 555-0102"),
        Row(as_of_date="2026-08-19", state="PA", id=4, email="shared@example.org", phone_number=None),
        Row(as_of_date="2026-08-19", state="PA", id=5, email="shared@example.org", phone_number="n/a"),
        Row(as_of_date="2026-08-19", state="PA", id=6, email="solo@example.org", phone_number="555-0100"),
        Row(as_of_date="2026-08-19", state="OH", id=7, email="a@example.org", phone_number=None),
        Row(as_of_date="2026-08-18", state="PA", id=8, email="c@example.org", phone_number=None),
    ]
    users = spark.createDataFrame(rows).withColumn("as_of_date", F.to_date("as_of_date"))
    got = {(r.state, r.id): (r.cluster_id, r.size) for r in shared_contact_clusters(users).collect()}
    assert got == {("PA", 1): (1, 3), ("PA", 2): (1, 3), ("PA", 3): (1, 3), ("PA", 4): (4, 2), ("PA", 5): (4, 2)}


def test_clusters_on_tables_match_union_find(spark):
    folder = data_dir("sf0.01")
    users = read_table(spark, folder, "user_pulls")
    edges = [(f"{r.state}|{r.id}", f"{r.state}|{r.key}") for r in
             __import__("rollcall.operators.graph", fromlist=["contact_edges"]).contact_edges(users).collect()]
    want = {}
    for members in _components(edges).values():
        accounts = sorted(int(m.split("|")[1]) for m in members if m.split("|")[1].isdigit())
        if len(accounts) >= 2:
            state = next(iter(members)).split("|")[0]
            for a in accounts:
                want[(state, a)] = (accounts[0], len(accounts))
    got = {(r.state, r.id): (r.cluster_id, r.size) for r in shared_contact_clusters(users).collect()}
    assert got == want


def test_grid_melt_edges(spark):
    rows = [
        ("Phase 1", 1, ["Tracker"]),
        ("Phase 1", 2, ["", "", "Training", "", "Hotline"]),
        ("Phase 1", 3, ["State", "Abbrev", "Quiz ready", "", "Number", "Extra"]),
        ("Phase 1", 4, ["Ohio", "OH", "yes - done"]),
        ("Phase 1", 5, ["", "", "orphan"]),
        ("Phase 1", 6, ["D.C.", "", "", "", "Quiz: https://example.org/q).\nask later"]),
    ]
    g = spark.createDataFrame([(r[0], r[1], r[2]) for r in rows], "tab string, row_no long, cells array<string>") \
        .withColumn("as_of_date", F.to_date(F.lit("2026-08-17"))).withColumn("synced_at", F.current_timestamp())
    melted = {(r.sheet_row, r.col_index): (r.col_group, r.col_name, r.cell_value)
              for r in grid.melt_tracker_grid(g).collect()}
    assert melted[(4, 2)] == ("Training", "Quiz ready", "yes - done")
    assert melted[(4, 4)] == ("Hotline", "Number", None)
    assert melted[(4, 5)] == ("Hotline", "Extra", None)
    assert (4, 3) not in melted and not any(k[0] == 5 for k in melted)
    cells = {(r.sheet_row, r.col_index): r for r in grid.parse_tracker_cells(g).collect()}
    assert cells[(4, 2)].verdict == "YES"
    link = cells[(6, 4)]
    assert link.state == "DC" and link.first_url == "https://example.org/q"
    assert link.links[0].link_label == "Quiz" and link.note == "ask later"


def test_classify_and_apply_upsert(spark):
    # Made-up destination rows: one exact twin pair, one case twin, one blank.
    dest = spark.createDataFrame([
        ("T", "r1", "dup@example.org", "A", None, None, None, "PA", None, None),
        ("T", "r2", "dup@example.org", "B", None, None, None, "PA", None, None),
        ("T", "r3", "Case@Example.org", "C", None, None, None, "PA", None, None),
        ("T", "r4", "keep@example.org", "D", None, None, None, "PA", True, "note"),
        ("T", "r5", "  ", None, None, None, None, "PA", None, None),
    ], "target_name string, record_id string, email string, first_name string, last_name string, "
       "phone_number string, county string, state string, shift_lead boolean, notes string").withColumn(
        "created_at", F.current_timestamp())
    keys = spark.createDataFrame([("T", "dup@example.org"), ("T", "case@example.org"), ("T", ""),
                                  ("T", "keep@example.org"), ("T", "new@example.org")], "name string, key string") \
        .withColumn("as_of_date", F.to_date(F.lit("2026-08-19")))
    got = {r.key: (r.exact, r.folded, r.status) for r in publish.classify_keys(keys, dest).collect()}
    assert got == {"dup@example.org": (2, 2, "skip_duplicate"), "case@example.org": (0, 1, "send_flagged"),
                   "": (1, 1, "skip_blank"), "keep@example.org": (1, 1, "send"), "new@example.org": (0, 0, "send")}
    targets = spark.createDataFrame([("T", "PA", True, '{"county": null}')],
                                    "name string, state string, enabled boolean, field_map_overrides string")
    people = spark.createDataFrame([("T", k, {"email": k, "first_name": "New", "county": "X"})
                                    for k in ("keep@example.org", "new@example.org", "case@example.org")],
                                   "name string, key string, values map<string,string>")
    classified = publish.classify_keys(keys, dest)
    out = {r.record_id: r for r in publish.apply_upsert(dest, people, classified, targets).collect()}
    assert out["r4"].first_name == "New" and out["r4"].notes == "note" and out["r4"].county is None
    assert out["r4"].action == "updated" and out["r1"].action == "kept" and out["r3"].action == "kept"
    inserted = [r for r in out.values() if r.action == "inserted"]
    assert sorted(r.email for r in inserted) == ["case@example.org", "new@example.org"]
    assert all(r.county is None for r in inserted)


def test_harmonize_empty_sources_keep_schema(spark):
    folder = data_dir("sf0.01")
    sources = read_table(spark, folder, "form_sources").limit(0)
    records = read_table(spark, folder, "form_records")
    out = harmonize.incident_reports(sources, records)
    assert out.count() == 0
    assert out.columns[:6] == list(harmonize.COMMON_COLUMNS) and "escalation_notes" in out.columns
