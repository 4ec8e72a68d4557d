"""Jobs that build the curated roster, the activity feed and their checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollcall.operators import boards, harmonize, roster, shifts
from rollcall.session import checkpoint_dir
from rollcall.sources.tables import read_table


def _t(spark, data_dir, *names):
    return [read_table(spark, data_dir, n) for n in names]


def volunteers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The all-time roster: platform first, then form self-adds, then board cards.

    The per-person platform table is checkpointed once (people, not pulls,
    so it is small next to the history) and read by both the platform
    branch and the current-account flag.
    """
    from rollcall.operators.publish import _newest_people
    users, pulls, fs, fr, cards, regs = _t(spark, data_dir, "user_pulls", "shift_pulls", "form_sources",
                                           "form_records", "board_cards", "board_sources")
    checkpoint_dir(spark)
    people = _newest_people(users).checkpoint(eager=True)
    return roster.volunteers(users, pulls, fs, fr, cards, regs, people=people)


def volunteer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight kinds of events per person in one long feed."""
    users, pulls, fs, fr, fc, cards, regs = _t(spark, data_dir, "user_pulls", "shift_pulls", "form_sources",
                                               "form_records", "field_catalog", "board_cards", "board_sources")
    # The roster feeds three branches of the feed; checkpointing it (in the
    # shared checkpoint folder) computes it once and shortens the lineage.
    checkpoint_dir(spark)
    current = harmonize.shared_current_records(fr)
    people = roster.volunteers(users, pulls, fs, fr, cards, regs, current=current).checkpoint(eager=True)
    return roster.volunteer_activity(
        people, shifts.shift_signups(pulls), boards.board_current_cards(cards, regs), harmonize.quiz_responses(fs, fr, current),
        harmonize.checklist_submissions(fs, fr, fc, current), harmonize.incident_reports(fs, fr, current))


def source_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state: people per source and in every overlap of sources."""
    users, fs, fr, cards, regs = _t(spark, data_dir, "user_pulls", "form_sources", "form_records", "board_cards",
                                    "board_sources")
    contacts = harmonize.shifted_volunteers(fs, fr, users)
    return roster.source_overlap(users, contacts, cards, regs)


def check_roster_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current card with an email is on the roster, by stage."""
    users, pulls, fs, fr, cards, regs = _t(spark, data_dir, "user_pulls", "shift_pulls", "form_sources",
                                           "form_records", "board_cards", "board_sources")
    people = roster.volunteers(users, pulls, fs, fr, cards, regs)
    return roster.check_roster_coverage(boards.board_current_cards(cards, regs), people)


def reconcile_roster_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state: active platform people on the roster against current accounts."""
    from rollcall.operators import identity
    users, pulls, fs, fr, cards, regs = _t(spark, data_dir, "user_pulls", "shift_pulls", "form_sources",
                                           "form_records", "board_cards", "board_sources")
    return roster.reconcile_roster_counts(roster.volunteers(users, pulls, fs, fr, cards, regs),
                                          identity.users_current(users))


def unmatched_signups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state: current signups whose email matches nobody on the roster."""
    users, pulls, fs, fr, cards, regs = _t(spark, data_dir, "user_pulls", "shift_pulls", "form_sources",
                                           "form_records", "board_cards", "board_sources")
    return roster.unmatched_signups(shifts.shift_signups(pulls), roster.volunteers(users, pulls, fs, fr, cards, regs))
