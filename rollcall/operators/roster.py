"""The all-time volunteer roster and the activity feed built on it.

One row per (state, normalized email).  Platform accounts come first, then
people who only added themselves through a form, then people who only
appear on recruitment boards; a person lands once, from the highest-ranked
source that holds them, and whole rows win.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.functions.text import blank_to_null, email_key, phone_key, read_timestamp_utc, strip_ws
from rollcall.operators.boards import PIPELINE_KIND, card_email, card_phone, split_title
from rollcall.operators.harmonize import shifted_volunteers
from rollcall.operators.identity import BULK_HOUR_THRESHOLD, CYCLE_START, RETURNING_CODE, with_hour_joins
from rollcall.operators.publish import _newest_people
from rollcall.operators.shifts import REPORT_TODAY, shift_rollup
from rollcall.operators.snapshots import scope_latest_dates

ROSTER_COLUMNS = ("state", "email", "email_raw", "first_name", "last_name", "phone", "county", "zip_code", "role",
                  "source_code", "source_codes_ever", "training", "joined_at", "joined_this_cycle", "is_bulk_upload",
                  "ptv_id", "ptv_shifted_flag", "shift_count", "upcoming_shift_count", "first_shift_date",
                  "latest_shift_date", "in_ptv", "source_system", "is_active", "first_seen_date", "last_seen_date",
                  "ptv_as_of_date")


def _cycle(ts: Column) -> Column:
    return F.coalesce(ts >= F.to_timestamp(F.lit(CYCLE_START)), F.lit(False))


def platform_branch(users: DataFrame, people: DataFrame | None = None) -> DataFrame:
    """Every person ever pulled from the platform, with bulk-upload flags."""
    people = (people if people is not None else _newest_people(users)).withColumn(
        "joined_at", read_timestamp_utc("join_date"))
    people = with_hour_joins(people, "joined_at", BULK_HOUR_THRESHOLD)
    bulk = (F.lower(strip_ws("source_code")) == RETURNING_CODE) | F.col("hour_joins").isNotNull()
    return people.select(
        "state", "email", "email_raw", *[blank_to_null(c).alias(c) for c in ("first_name", "last_name")],
        phone_key("phone_number").alias("phone"),
        *[blank_to_null(c).alias(c) for c in ("county", "zip_code", "role", "source_code")], "source_codes_ever",
        blank_to_null("training").alias("training"), "joined_at",
        _cycle(F.col("joined_at")).alias("joined_this_cycle"), F.coalesce(bulk, F.lit(False)).alias("is_bulk_upload"),
        F.col("id").alias("ptv_id"), (F.lower(strip_ws("shifted")) == "yes").alias("ptv_shifted_flag"),
        F.lit(True).alias("in_ptv"), F.lit("ptv").alias("source_system"), "is_active", "first_seen_date",
        "last_seen_date", "ptv_as_of_date")


def self_add_branch(contacts: DataFrame) -> DataFrame:
    """Form self-adds: the newest form contact record per person."""
    rows = contacts.filter(F.col("email").isNotNull())
    picked = rows.groupBy("state", "email").agg(F.max(F.struct(
        "created_at", "record_id", "synced_at", "email_raw", "first_name", "last_name", "phone", "county",
        "zip_code")).alias("_n"))

    def n(c):
        return F.col(f"_n.{c}")
    return picked.select(
        "state", "email", n("email_raw").alias("email_raw"), n("first_name").alias("first_name"),
        n("last_name").alias("last_name"), phone_key(n("phone")).alias("phone"), n("county").alias("county"),
        n("zip_code").alias("zip_code"), F.lit(None).cast("string").alias("role"),
        F.lit(None).cast("string").alias("source_code"), F.array().cast("array<string>").alias("source_codes_ever"),
        F.lit(None).cast("string").alias("training"), n("created_at").alias("joined_at"),
        _cycle(n("created_at")).alias("joined_this_cycle"), F.lit(False).alias("is_bulk_upload"),
        F.lit(None).cast("long").alias("ptv_id"), F.lit(None).cast("boolean").alias("ptv_shifted_flag"),
        F.lit(False).alias("in_ptv"), F.lit("airtable_self_add").alias("source_system"), F.lit(True).alias("is_active"),
        F.to_date(n("created_at")).alias("first_seen_date"), F.to_date(n("synced_at")).alias("last_seen_date"),
        F.lit(None).cast("date").alias("ptv_as_of_date"))


def board_people(cards: DataFrame, boards: DataFrame) -> DataFrame:
    """Every card with an email on enabled pipeline boards, over all pulls."""
    reg = (boards.filter(F.col("enabled") & (F.col("project_kind") == PIPELINE_KIND))
           .select("project_gid", "state",
                   F.col("email_field_name").alias("_email_field"), F.col("email_from_notes").alias("_email_notes"),
                   F.col("phone_field_name").alias("_phone_field"), F.col("phone_from_notes").alias("_phone_notes")))
    rows = cards.filter(F.col("task").isNotNull()).join(F.broadcast(reg), on="project_gid")
    first, rest = split_title(F.col("task.name"))
    tags = F.array_join(F.array_sort(F.transform(F.col("task.tags"), lambda t: t["name"])), ", ")
    county = F.get(F.filter(F.col("task.custom_fields"), lambda f: F.lower(strip_ws(f["name"])) == "county"), 0)
    return rows.select(
        "state", "project_gid", "as_of_date", card_email().alias("email"), card_phone().alias("phone"),
        first.alias("first_name"), rest.alias("last_name"), county["display_value"].alias("county"),
        F.col("task.created_at").alias("created_at"), F.col("task.modified_at").alias("modified_at"),
        F.nullif(F.lower(tags), F.lit("")).alias("source_code"),
    ).filter(F.col("email").isNotNull())


def board_branch(cards: DataFrame, boards: DataFrame) -> DataFrame:
    """Board-only people: newest card per person; active when on the board's newest pull."""
    people = board_people(cards, boards)
    latest = F.broadcast(scope_latest_dates(cards, ["project_gid"]).withColumnRenamed("as_of_date", "_latest"))
    people = people.join(latest, on="project_gid")
    agg = people.groupBy("state", "email").agg(
        F.max(F.struct("as_of_date", "modified_at", "project_gid", "first_name", "last_name", "phone", "county",
                       "source_code", "created_at")).alias("_n"),
        F.min("as_of_date").alias("first_seen_date"), F.max("as_of_date").alias("last_seen_date"),
        F.array_sort(F.collect_set("source_code")).alias("source_codes_ever"),
        F.bool_or(F.col("as_of_date") == F.col("_latest")).alias("is_active"))

    def n(c):
        return F.col(f"_n.{c}")
    return agg.select(
        "state", "email", F.col("email").alias("email_raw"), n("first_name").alias("first_name"),
        n("last_name").alias("last_name"), n("phone").alias("phone"), n("county").alias("county"),
        F.lit(None).cast("string").alias("zip_code"), F.lit(None).cast("string").alias("role"),
        n("source_code").alias("source_code"), "source_codes_ever",
        F.lit(None).cast("string").alias("training"), n("created_at").alias("joined_at"),
        _cycle(n("created_at")).alias("joined_this_cycle"), F.lit(False).alias("is_bulk_upload"),
        F.lit(None).cast("long").alias("ptv_id"), F.lit(None).cast("boolean").alias("ptv_shifted_flag"),
        F.lit(False).alias("in_ptv"), F.lit("asana").alias("source_system"), "is_active", "first_seen_date",
        "last_seen_date", F.lit(None).cast("date").alias("ptv_as_of_date"))


def merge_by_precedence(*branches: DataFrame, keys=("state", "email")) -> DataFrame:
    """Each key lands once, from the first branch that holds it; whole rows win.

    The branches are stacked with their rank and one grouped
    ``min(struct(rank, row))`` keeps the best-ranked row per key: a single
    shuffle that combines map side, however many branches there are.
    """
    cols = [c for c in branches[0].columns if c not in keys]
    ranked = [b.select(*keys, F.struct(F.lit(i).alias("_rank"), *cols).alias("_row"))
              for i, b in enumerate(branches)]
    stacked = ranked[0]
    for b in ranked[1:]:
        stacked = stacked.unionByName(b)
    best = stacked.groupBy(*keys).agg(F.min("_row").alias("_row"))
    return best.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in cols])


def volunteers(users: DataFrame, shifts: DataFrame, form_sources: DataFrame, form_records: DataFrame,
               cards: DataFrame, boards: DataFrame, today: str = REPORT_TODAY,
               people: DataFrame | None = None, current: DataFrame | None = None) -> DataFrame:
    """The all-time roster with shift totals (zero when a person holds none).

    ``people`` may carry the per-person platform table already built (and
    materialized) by the caller; the current accounts that flag form
    contacts are then its people seen on their state's newest day, so the
    pulls are not scanned again.  ``current`` may likewise carry the current
    form records.
    """
    ptv = platform_branch(users, people)
    accounts = people.filter(F.col("is_active")).select("state", "email") if people is not None else None
    contacts = shifted_volunteers(form_sources, form_records, users, current_keys=accounts, current=current)
    self_adds = self_add_branch(contacts)
    board = board_branch(cards, boards)
    # Every form contact is a self-add candidate, so a board person known from
    # any form contact (or the platform) never lands from the board.
    merged = merge_by_precedence(ptv, self_adds, board)
    totals = shift_rollup(shifts, today)
    out = merged.join(totals, on=["state", "email"], how="left").fillna(0, ["shift_count", "upcoming_shift_count"])
    return out.select(*ROSTER_COLUMNS)


ACTIVITY_COLUMNS = ("state", "email", "event_type", "event_at", "event_date", "source_system", "source_ref", "detail")


def _slug(c: Column) -> Column:
    return F.regexp_replace(F.lower(c), "[^a-z0-9]+", "_")


def volunteer_activity(roster: DataFrame, signups: DataFrame, current_cards: DataFrame,
                       quizzes: DataFrame, checklists: DataFrame, incidents: DataFrame) -> DataFrame:
    """One long feed of eight event kinds per person; every event needs an email.

    A card's stage is one event, dated by the card's last change, however many
    boards or reruns hold the card.
    """
    def branch(df, etype, at, date, system, ref, detail):
        return df.select("state", "email", (F.lit(etype) if isinstance(etype, str) else etype).alias("event_type"),
                         at.cast("timestamp").alias("event_at"), date.alias("event_date"),
                         F.lit(system).alias("source_system"), ref.cast("string").alias("source_ref"),
                         detail.cast("string").alias("detail"))
    r = roster.filter(F.col("email").isNotNull() & F.col("joined_at").isNotNull())
    ptv = r.filter(F.col("source_system") == "ptv")
    adds = r.filter(F.col("source_system") == "airtable_self_add")
    board_adds = r.filter(F.col("source_system") == "asana")
    staged = current_cards.filter(F.col("email").isNotNull() & F.col("stage").isNotNull())
    tags = F.coalesce(F.concat(F.lit(" ["), "source_code", F.lit("]")), F.lit(""))
    score = F.concat(F.lit(": "), F.col("score").cast("string"), F.lit("/"), F.col("score_max").cast("string"))
    parts = [
        branch(ptv, "ptv_registered", F.col("joined_at"), F.to_date("joined_at"), "ptv", F.col("ptv_id"),
               F.col("source_code")),
        branch(adds, "self_added", F.col("joined_at"), F.to_date("joined_at"), "airtable", F.lit(None),
               F.lit("Self-added via form")),
        branch(board_adds, "asana_board_added", F.col("joined_at"), F.to_date("joined_at"), "asana", F.lit(None),
               F.concat(F.lit("Added to board"), tags)),
        branch(staged, F.concat(F.lit("asana_stage_"), _slug(F.col("stage"))), F.col("task_modified_at"),
               F.to_date("task_modified_at"), "asana", F.col("task_gid"),
               F.concat_ws(": ", F.col("board_name"), F.col("stage"))),
        branch(signups.filter(F.col("email").isNotNull()), "shift_claimed", F.col("claimed_at"),
               F.coalesce(F.to_date("claimed_at"), F.col("shift_date")), "ptv", F.col("shift_id"), F.col("locations")),
        branch(quizzes.filter(F.col("email").isNotNull()), "quiz_submitted", F.col("created_at"),
               F.to_date("created_at"), "airtable", F.col("record_id"),
               F.concat(F.col("base_key"), F.coalesce(score, F.lit("")))),
        branch(checklists.filter(F.col("volunteer_email").isNotNull()).withColumnRenamed("volunteer_email", "email"),
               "checklist_submitted", F.col("created_at"), F.to_date("created_at"), "airtable", F.col("record_id"),
               F.col("polling_place")),
        branch(incidents.filter(F.col("volunteer_email").isNotNull()).withColumnRenamed("volunteer_email", "email"),
               "incident_reported", F.col("created_at"), F.to_date("created_at"), "airtable", F.col("record_id"),
               F.col("category")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def source_overlap(users: DataFrame, contacts: DataFrame, cards: DataFrame, boards: DataFrame) -> DataFrame:
    """Per state: people on the platform, in form contacts, on boards, and every overlap.

    Each source contributes distinct (state, email) keys; one aggregation
    per person folds the flags, so no person-pair is ever formed.
    """
    platform = users.select("state", email_key("email").alias("email"), F.lit(1).alias("_s"))
    forms = contacts.select("state", "email", F.lit(2).alias("_s"))
    board = board_people(cards, boards).select("state", "email", F.lit(4).alias("_s"))
    allp = platform.unionByName(forms).unionByName(board).filter(F.col("email").isNotNull())
    flags = allp.groupBy("state", "email").agg(F.bit_or("_s").alias("_f"))

    def has(bit):
        return F.col("_f").bitwiseAND(bit) != 0
    return flags.groupBy("state").agg(
        F.count(F.lit(1)).alias("people"),
        F.count_if(has(1)).alias("platform"), F.count_if(has(2)).alias("forms"), F.count_if(has(4)).alias("boards"),
        F.count_if(has(1) & has(2)).alias("platform_and_forms"), F.count_if(has(1) & has(4)).alias("platform_and_boards"),
        F.count_if(has(2) & has(4)).alias("forms_and_boards"), F.count_if(F.col("_f") == 7).alias("all_three"))


def check_roster_coverage(current_cards: DataFrame, roster: DataFrame) -> DataFrame:
    """Per stage: every current card with an email is on the roster, and lost equals without-email."""
    keys = roster.select("state", "email").distinct().withColumn("_on", F.lit(True))
    j = current_cards.join(keys, on=["state", "email"], how="left")
    prof = j.groupBy("stage").agg(
        F.count(F.lit(1)).alias("cards"), F.count_if(F.col("email").isNotNull()).alias("with_email"),
        F.count_if(F.col("_on").isNotNull()).alias("on_roster"),
        F.count_if(F.col("email").isNull()).alias("without_email"))
    prof = prof.withColumn("lost", F.col("cards") - F.col("on_roster"))
    return prof.withColumn("ok", (F.col("lost") == F.col("without_email")) & (F.col("with_email") == F.col("on_roster")))


def reconcile_roster_counts(people: DataFrame, current_accounts: DataFrame) -> DataFrame:
    """Per state: active platform people on the roster against current accounts.

    Both come from each state's newest pull, so any difference points at a
    grain or normalization fault.
    """
    roster_counts = (people.filter((F.col("source_system") == "ptv") & F.col("is_active"))
                     .groupBy("state").agg(F.count(F.lit(1)).alias("roster_active")))
    current = current_accounts.groupBy("state").agg(F.count(F.lit(1)).alias("current_accounts"))
    both = roster_counts.join(current, on="state", how="full").fillna(0, ["roster_active", "current_accounts"])
    return both.withColumn("differs", F.col("roster_active") != F.col("current_accounts"))


def unmatched_signups(signups: DataFrame, people: DataFrame) -> DataFrame:
    """Per state: current signups, those with an email, and those matching nobody on the roster."""
    keys = people.select("state", "email").distinct().withColumn("_on", F.lit(True))
    # Counted per person before the join: signups without an email are then one row per state.
    held = signups.groupBy("state", "email").agg(F.count(F.lit(1)).alias("n"))
    named = F.col("email").isNotNull()

    def total(condition):
        return F.sum(F.when(condition, F.col("n")).otherwise(0))
    return held.join(keys, on=["state", "email"], how="left").groupBy("state").agg(
        F.sum("n").alias("signups"), total(named).alias("with_email"),
        total(named & F.col("_on").isNull()).alias("unmatched"))
