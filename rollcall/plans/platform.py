"""Jobs over the platform's account and shift pulls."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.operators import identity, monitor, shifts, snapshots
from rollcall.session import run_folder
from rollcall.sources.tables import read_table
from rollcall.sources.writes import read_slices, replace_slices, replace_snapshot_slice

# Snapshot day the daily jobs land and compare against.
RUN_DAY = "2026-08-19"


def _users(spark, data_dir):
    return read_table(spark, data_dir, "user_pulls")


def _shifts(spark, data_dir):
    return read_table(spark, data_dir, "shift_pulls")


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current platform accounts: each state's newest pull without exact duplicates."""
    return snapshots.latest_snapshot(_users(spark, data_dir))


def users_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current account per state and normalized email."""
    return identity.users_current(_users(spark, data_dir))


def normalize_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pulled account row with joinable email and phone keys."""
    return identity.normalize_identities(_users(spark, data_dir))


def entity_lifetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every person ever pulled, with first and last seen days and codes ever."""
    return identity.entity_lifetime(_users(spark, data_dir))


def flag_bulk_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """People flagged as bulk uploads, by returning code or hourly join bursts."""
    return identity.flag_bulk_uploads(_users(spark, data_dir))


def mask_contact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current accounts with names, emails and phones masked for sharing."""
    return identity.mask_contact_table(_users(spark, data_dir))


def daily_new_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """New people per state and day."""
    return identity.daily_new_people(_users(spark, data_dir))


def approx_people_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct people ever pulled per state."""
    return identity.approx_people_by_state(_users(spark, data_dir))


def shift_signups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current shift signups, normalized, with claim time and upcoming flag."""
    return shifts.shift_signups(_shifts(spark, data_dir))


def shift_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per person shift totals from current signups."""
    return shifts.shift_rollup(_shifts(spark, data_dir))


def check_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signup keys repeated in the current shift signups."""
    return shifts.check_grain(_shifts(spark, data_dir))


def distinct_people_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct people with shifts in 2026 per state and overall."""
    return shifts.distinct_people_by_year(_shifts(spark, data_dir))


def _land(slice_: DataFrame, path: str, pulled: Sequence[str], failed: Sequence[str]) -> DataFrame:
    """Store the run day's slice without the states whose pull failed; returns the stored day."""
    if failed:
        slice_ = slice_.filter(~F.col("state").isin(list(failed)))
    replace_snapshot_slice(slice_, path, RUN_DAY, [s for s in pulled if s not in failed])
    return read_slices(slice_, path).filter(F.col("as_of_date") == F.lit(RUN_DAY).cast("date"))


def land_shift_snapshot(spark: SparkSession, data_dir: str, store: str | None = None,
                        pulled: Sequence[str] = (), failed: Sequence[str] = ()) -> DataFrame:
    """Land the run day's shift pull as a typed slice per state; returns the stored day.

    ``pulled`` names states whose pull succeeded, with or without rows, and
    ``failed`` those whose pull did not: the former are replaced, the latter
    keep their stored rows.  Each state's label (ok, empty, regressed or
    failed) replaces the day's label in ``pull_status`` beside the slices.
    """
    pulls = _shifts(spark, data_dir)
    store = store or run_folder(spark, "shift-slices")
    landed = _land(shifts.land_shift_slice(pulls, RUN_DAY), f"{store}/shift_volunteers", pulled, failed)
    labels = monitor.detect_scope_regression(pulls, RUN_DAY, failed=failed, pulled=pulled)
    replace_slices(labels.withColumn("as_of_date", F.lit(RUN_DAY).cast("date")), f"{store}/pull_status")
    return landed


def land_user_snapshot(spark: SparkSession, data_dir: str, store: str | None = None,
                       pulled: Sequence[str] = (), failed: Sequence[str] = ()) -> DataFrame:
    """Land the run day's account pull as a typed, duplicate-free slice per state; returns the stored day.

    ``pulled`` and ``failed`` are as for the shift pull.
    """
    store = store or run_folder(spark, "user-slices")
    return _land(identity.land_user_slice(_users(spark, data_dir), RUN_DAY), f"{store}/users", pulled, failed)


def check_identity_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blank and malformed emails and phones among current accounts per state."""
    return monitor.check_identity_quality(_users(spark, data_dir))


def detect_scope_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state: rows on the run day against the last earlier landed day."""
    return monitor.detect_scope_regression(_users(spark, data_dir), RUN_DAY)


def diff_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts only on one side and changed values between the last two days."""
    return monitor.diff_tables(_users(spark, data_dir))


def late_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """State pulls loaded two days or more after their snapshot day."""
    return monitor.late_loads({"users": _users(spark, data_dir), "shifts": _shifts(spark, data_dir)})


def sync_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Freshness of every source family and scope."""
    tables = [read_table(spark, data_dir, n) for n in
              ("user_pulls", "shift_pulls", "board_cards", "board_sources", "tracker_grid", "form_records")]
    return monitor.sync_health(*tables)


def shared_contact_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current accounts linked through shared emails or phones, as clusters."""
    from rollcall.operators.graph import shared_contact_clusters as clusters
    return clusters(_users(spark, data_dir))
