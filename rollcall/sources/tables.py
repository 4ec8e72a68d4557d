"""Reading the landed Parquet tables.

Each table lives at ``<data_dir>/<name>.parquet`` (a file or a folder of
part files).  Reads are lazy: Catalyst prunes columns and pushes filters
into the Parquet scan, so callers select only what they need.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Snapshot tables and registries this library reads.
TABLES = (
    "user_pulls", "shift_pulls", "form_records", "field_catalog", "board_cards",
    "training_pages", "destination_rows", "tracker_grid", "form_sources",
    "board_sources", "upsert_targets", "export_targets", "source_codes",
    "board_documents", "event_participations",
)


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Lazy DataFrame over one landed table."""
    return spark.read.parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n) for n in names]
