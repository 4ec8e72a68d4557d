"""Jobs that fit and apply the learned helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollcall.operators import harmonize, models, pages
from rollcall.sources.tables import read_table


def attendance_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attendance probability for every non-cancelled training registration."""
    signups = pages.assemble_training_signups(read_table(spark, data_dir, "training_pages"))
    return models.attendance_model(signups)


def incident_category_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggested category for every current incident report."""
    incidents = harmonize.incident_reports(read_table(spark, data_dir, "form_sources"),
                                           read_table(spark, data_dir, "form_records"))
    return models.incident_category_model(incidents)
