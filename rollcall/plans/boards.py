"""Jobs over kanban board pulls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollcall.operators import boards, layouts
from rollcall.session import run_folder
from rollcall.sources.tables import read_table, read_tables
from rollcall.sources.writes import read_slices, replace_slices


def _cards(spark, data_dir):
    return read_table(spark, data_dir, "board_cards"), read_table(spark, data_dir, "board_sources")


def flatten_board_tasks(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Store nested task documents as one flat row per card, board and pull; returns the stored rows.

    Each board's day is replaced by its new rows; other boards and days stay.
    """
    store = store or run_folder(spark, "board-tasks")
    flat = boards.flatten_board_tasks(*_cards(spark, data_dir))
    replace_slices(flat, store, scope="project_gid")
    return read_slices(flat, store)


def board_current_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current cards of enabled volunteer-pipeline boards, one per task."""
    return boards.board_current_cards(*_cards(spark, data_dir))


def stage_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage changes of each card between successive pulls."""
    cards, _ = _cards(spark, data_dir)
    return boards.stage_transitions(cards)


def board_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per board: cards, email coverage, distinct emails, unranked stages."""
    return boards.board_quality_profile(*_cards(spark, data_dir))


def extract_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Email and phone of every card with where each came from."""
    return boards.extract_contacts(*_cards(spark, data_dir))


def board_structure_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per board and pulled day: sections in display order, custom fields, owner, team and archived flag."""
    return layouts.board_structure_snapshot(*read_tables(spark, data_dir, "board_documents", "board_sources"))


def board_structure_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change of a board's layout between its successive pulls."""
    return layouts.board_structure_drift(board_structure_snapshot(spark, data_dir))
