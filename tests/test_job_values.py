"""Values of the jobs that write or compose, against plain recounts of the same tables or hand-built rows."""

import datetime as dt
import json
import re
from collections import Counter, defaultdict

import pytest

from rollcall.operators import boards, harmonize, models, roster
from rollcall.plans import  platform, publish
from rollcall.sources.tables import read_table

from tests.compare import data_dir

SMALL = "sf0.001"


@pytest.fixture(scope="module")
def folder():
    return data_dir(SMALL)


def _rows(spark, folder, table):
    return read_table(spark, folder, table).collect()


def test_run_log_counts_keys_and_lists_the_offending_ones(spark):
    folder = data_dir("sf0.01")
    log = publish.build_run_log(spark, folder).collect()
    assert len({(r.stage, r.scope) for r in log}) == len(log)
    held = Counter((r.target_name, r.email.strip()) for r in _rows(spark, folder, "destination_rows") if r.email)
    variants = defaultdict(set)
    for (target, key), _ in held.items():
        variants[target, key.lower()].add(key)
    pulls = _rows(spark, folder, "shift_pulls")
    newest = {s: max(r.as_of_date for r in pulls if r.state == s) for s in {r.state for r in pulls}}
    targets = {t.name: t.state for t in _rows(spark, folder, "upsert_targets") if t.enabled}
    for r in log:
        if r.stage == "pull":
            continue
        keys = {(p.email or "").strip() for p in pulls if p.state == targets[r.scope] and p.as_of_date == newest[p.state]}
        double = {k for k in keys if held[r.scope, k] > 1}
        odd = {k for k in keys - double if variants[r.scope, k.lower()] - {k}}
        assert (r.rows_in, r.skipped_blank, r.skipped_dupe_exact, r.case_variants) == (len(keys), int("" in keys), len(double), len(odd))
        assert json.loads(r.skipped_keys) == sorted(double | odd)
    assert {r.scope for r in log if r.stage == "upsert"} == {t for t, s in targets.items() if s in newest}


def test_shift_job_returns_the_log_it_wrote(spark, folder):
    assert sorted(map(str, publish.sync_shift_upsert(spark, folder).collect())) == sorted(map(str, publish.build_run_log(spark, folder).collect()))


def test_every_target_gets_its_people_numbered_from_one(spark, folder):
    sheets_ = defaultdict(list)
    for r in publish.export_volunteer_sheets(spark, folder).collect():
        sheets_[r.target_key].append((int(r.Row), r.State, r.Email.lower()))
    wanted = defaultdict(set)
    for r in publish.route_to_targets(spark, folder).collect():
        wanted[r.target_key].add((r.state, r.email))
    assert {k: {v[1:] for v in rows} for k, rows in sheets_.items()} == dict(wanted)
    assert all(sorted(v[0] for v in rows) == list(range(1, len(rows) + 1)) for rows in sheets_.values())


def _registrations(spark, folder):
    """(day, state, training, id) of every registration on a stored roster page, read with a plain pattern."""
    found = set()
    for page in _rows(spark, folder, "training_pages"):
        training = re.search(r"/trainings/([0-9]+)", page.url)
        for rid in re.findall(r'phx-value-id="([0-9]+)"', page.html or ""):
            found.add((page.as_of_date, page.state, int(training[1]), int(rid)))
    return found


def test_overlap_of_sources(spark):
    users = spark.createDataFrame([("PA", "A@example.org"), ("PA", "a@example.org "), ("PA", "b@example.org"), ("PA", None)], "state string, email string")
    contacts = spark.createDataFrame([("PA", "a@example.org"), ("PA", "c@example.org"), ("OH", "a@example.org")], "state string, email string")
    cards, registry = (read_table(spark, data_dir(SMALL), t) for t in ("board_cards", "board_sources"))
    cards = cards.filter("false")
    got = {r.state: (r.people, r.platform, r.forms, r.boards, r.platform_and_forms, r.all_three)
           for r in roster.source_overlap(users, contacts, cards, registry).collect()}
    assert got == {"PA": (3, 2, 2, 0, 1, 0), "OH": (1, 0, 1, 0, 0, 0)}


def test_quiz_scores_found_per_base(spark):
    rows = [("PA", "k", "b1", 3, 5), ("PA", "k", "b1", None, 5), ("OH", "o", "b2", None, None)]
    got = harmonize.quiz_score_coverage(spark.createDataFrame(rows, "state string, base_key string, base_id string, score long, score_max long"))
    assert {tuple(r) for r in got.collect()} == {("PA", "k", "b1", 2, 1, 0.5, True), ("OH", "o", "b2", 1, 0, 0.0, False)}


def test_incident_categories_are_learned_from_the_text(spark):
    # Made-up reports; the last two carry no category.
    texts = {"lines": "people waited in a long queue outside", "machines": "the scanner jammed and the tablet was offline"}
    rows = [("b", f"r{i}", c if i % 2 else c.upper() + " ", f"{t} case {i}") for i in range(30) for c, t in texts.items()]
    rows += [("b", "x1", None, "a long queue"), ("b", "x2", None, "scanner offline")]
    reports = spark.createDataFrame([(b, f"{r}{(c or '').strip().lower()}", c, d) for b, r, c, d in rows],
                                    "base_id string, record_id string, category string, description string")
    got = {r.record_id: r for r in models.incident_category_model(reports).collect()}
    assert len(got) == len(rows) and got["x1"].suggested_category == "lines" and got["x2"].suggested_category == "machines"
    assert got["x1"].holdout_accuracy == 1.0


def test_the_first_grader_field_in_order_gives_score_and_maximum(spark):
    payloads = [{"Email": "a@example.org", "Correct Answers Out Of 9": 9, "Correct answers out of 12": 12}, {"Correct Answers Out Of 9": 9}]
    records = spark.createDataFrame([(dt.date(2026, 8, 1), "q", "Quiz", f"r{i}", json.dumps(p), 0, 0) for i, p in enumerate(payloads)],
                                    "as_of_date date, base_id string, table_name string, airtable_record_id string, fields string, "
                                    "airtable_created_time int, synced_at int")
    sources = spark.createDataFrame([("q", "GA", "ga", True, "quiz", None, None)], "base_id string, state string, bq_table_prefix string, "
                                    "enabled boolean, base_type string, exclude_tables array<string>, canonical_overrides string")
    got = {r.record_id: (r.score, r.score_max, r.passed) for r in harmonize.quiz_responses(sources, records).collect()}
    assert got == {"r0": (12, 12, True), "r1": (None, 12, None)}
