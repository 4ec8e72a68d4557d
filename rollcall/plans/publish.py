"""Jobs that publish: field maps, guarded upserts, exports and their logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.operators import merges, monitor, publish, shifts
from rollcall.session import run_folder
from rollcall.sources.exports import write_target_exports
from rollcall.sources.tables import read_table
from rollcall.sources.writes import replace_snapshot_slice

RUN_DAY = "2026-08-19"
RUN_AT = "2026-08-19 12:00:00"

# Display headers of the roster extract, in column order.
EXPORT_HEADERS = {
    "row_no": "Row", "id": "Platform ID", "state": "State", "email": "Email", "first_name": "First Name",
    "last_name": "Last Name", "phone_number": "Phone", "county": "County", "zip_code": "Zip Code",
    "join_date": "Join Date", "role": "Role", "training": "Training", "source_code": "Source Code",
    "source_codes_ever": "Codes Ever", "shift_count": "Shifts",
    "upcoming_shift_count": "Upcoming Shifts", "first_shift_date": "First Shift", "latest_shift_date": "Latest Shift",
    "active": "Active", "last_seen_date": "Last Seen",
}


def _t(spark, data_dir, *names):
    return [read_table(spark, data_dir, n) for n in names]


def project_field_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every upsert target's column mapping after overrides."""
    (targets,) = _t(spark, data_dir, "upsert_targets")
    return publish.project_field_map(targets)


def classify_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skip, send or flag each incoming key per enabled upsert target."""
    return publish.classify_upsert(*_t(spark, data_dir, "shift_pulls", "upsert_targets", "destination_rows"))


def apply_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The next version of every destination table after the guarded upsert."""
    pulls, targets, dest = _t(spark, data_dir, "shift_pulls", "upsert_targets", "destination_rows")
    classified = publish.classify_upsert(pulls, targets, dest)
    people = publish.incoming_people(pulls, targets)
    return publish.apply_upsert(dest, people, classified, targets, RUN_AT)


def route_to_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every person paired with each export target that wants them."""
    return publish.route_to_targets(*_t(spark, data_dir, "user_pulls", "export_targets"))


def unregistered_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Popular current codes that no export target covers."""
    return publish.unregistered_codes(*_t(spark, data_dir, "user_pulls", "export_targets"))


def export_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """The all-time platform roster in stable row order."""
    users, pulls = _t(spark, data_dir, "user_pulls", "shift_pulls")
    return publish.export_roster(users, shifts.shift_rollup(pulls))


def routed_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roster rows per enabled target, numbered from 1 in roster order within each target."""
    from rollcall.functions.ordering import positions
    users, pulls, targets = _t(spark, data_dir, "user_pulls", "shift_pulls", "export_targets")
    roster = publish.export_roster(users, shifts.shift_rollup(pulls)).withColumnRenamed("row_no", "_roster_row")
    routed = publish.route_to_targets(users, targets).join(roster, on=["state", "email"])
    return positions(routed, [F.col("_roster_row")], group=["target_key"]).drop("_roster_row")


def export_volunteer_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one ordered extract per enabled target; return what was written, read back."""
    (targets,) = _t(spark, data_dir, "export_targets")
    rows = routed_extracts(spark, data_dir)
    path = run_folder(spark, "volunteer-sheets")
    write_target_exports(rows, targets.filter(F.col("enabled")).select("target_key"), EXPORT_HEADERS, path)
    return spark.read.option("header", True).csv(path)


def build_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shift job's log for the run day: one pull row per state, one upsert row per target."""
    pulls, targets, dest = _t(spark, data_dir, "shift_pulls", "upsert_targets", "destination_rows")
    regression = monitor.detect_scope_regression(pulls, RUN_DAY)
    classified = publish.classify_keys(publish.incoming_keys(pulls, targets), dest).withColumn(
        "as_of_date", F.lit(RUN_DAY).cast("date"))
    log = publish.pull_log(regression, RUN_DAY, RUN_AT).unionByName(
        publish.upsert_log(classified, targets.filter(F.col("enabled")), RUN_AT))
    return log.select(*publish.LOG_COLUMNS)


def stale_upsert_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Targets with skipped or case-variant keys on any of the last seven pulled days."""
    pulls, targets, dest = _t(spark, data_dir, "shift_pulls", "upsert_targets", "destination_rows")
    classified = publish.classify_keys(publish.incoming_keys(pulls, targets, current_only=False), dest)
    log = publish.upsert_log(classified, targets.filter(F.col("enabled")), RUN_AT)
    return publish.stale_upsert_report(log, RUN_DAY, 7)


def sync_shift_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily shift job end to end; returns its run log as written.

    Lands the run day's slice (per state partitions, replacing only the
    pulled states), labels regressions, classifies keys, writes the next
    destination version beside the current one and appends the run log.
    """
    pulls, targets, dest = _t(spark, data_dir, "shift_pulls", "upsert_targets", "destination_rows")
    base = run_folder(spark, "shift-sync")
    replace_snapshot_slice(shifts.land_shift_slice(pulls, RUN_DAY), f"{base}/shift_volunteers", RUN_DAY)
    classified = publish.classify_upsert(pulls, targets, dest)
    people = publish.incoming_people(pulls, targets)
    publish.apply_upsert(dest, people, classified, targets, RUN_AT).write.mode("overwrite").partitionBy(
        "target_name").parquet(f"{base}/destinations/version=1")
    build_run_log(spark, data_dir).write.mode("append").parquet(f"{base}/run_log")
    return spark.read.parquet(f"{base}/run_log")


def seed_partner_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partner export targets to propose: codes that the archive marks as external and no target covers."""
    return publish.seed_partner_targets(*(read_table(spark, data_dir, t) for t in ("user_pulls", "source_codes", "export_targets")))


def destination_merge_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Destination records that share an email, with what differs between them."""
    return merges.destination_merge_list(*[read_table(spark, data_dir, t) for t in ("destination_rows", "upsert_targets", "shift_pulls")])
