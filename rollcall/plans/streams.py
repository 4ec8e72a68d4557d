"""Streaming jobs: current state maintained as snapshot files arrive.

Each job streams one table with ``availableNow`` (everything present, then
stop) into a store under a fresh folder of the shared checkpoint location,
and returns the current state read back from that store.  Running it again
on the same folders resumes from the checkpoint without double counting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollcall.session import run_folder
from rollcall.sources.tables import table_path
from rollcall.streaming import state


def _run(spark: SparkSession, data_dir: str, table: str, updates_fn, job: str, base: str | None = None):
    src = table_path(data_dir, table)
    stream = state.file_stream(spark, src, spark.read.parquet(src).schema)
    updates = updates_fn(stream)
    base = base or run_folder(spark, job)
    state.run_to_store(updates, f"{base}/store", f"{base}/checkpoint")
    return state.read_store(spark, f"{base}/store", updates.schema)


def stream_users_current(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """Current account per state and email, kept up to date from the pull stream."""
    store = _run(spark, data_dir, "user_pulls", state.users_updates, "stream-users", base)
    return state.users_current_from_store(store)


def stream_claims_hourly(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """Hourly counts of new shift claims per state from the signup stream."""
    store = _run(spark, data_dir, "shift_pulls", state.claims_updates, "stream-claims", base)
    return state.claims_hourly_from_store(store)


def stream_latest_records(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """Newest payload per captured record from the capture-history stream."""
    store = _run(spark, data_dir, "form_records", state.records_updates, "stream-records", base)
    return state.latest_records_from_store(store)
