"""Typed form capture naming and typing."""

from pyspark.sql import functions as F

from rollcall.sources import capture


def test_column_names_collide_in_schema_order():
    assert capture.column_names(["zip_code", "zip_code", "_2nd", "_unnamed", "zip_code"]) == [
        "zip_code", "zip_code_2", "_2nd", "_unnamed", "zip_code_3"]


def test_typed_table_follows_catalog(spark):
    # Made-up captured records of one table, with a drifted payload and an absent field.
    recs = spark.createDataFrame([
        ("2026-08-17", "b1", "T", "r1", '{"Score": 4.5, "Count": 2.5, "Done": true, "When": "2026-08-01T10:00:00.000Z", "Tags": ["x"]}'),
        ("2026-08-17", "b1", "T", "r2", '{"Score": "n/a", "Done": "yes"}'),
    ], "as_of_date string, base_id string, table_name string, airtable_record_id string, fields string") \
        .withColumn("as_of_date", F.to_date("as_of_date")).withColumn("synced_at", F.current_timestamp()) \
        .withColumn("airtable_created_time", F.current_timestamp())
    fields = [("Score", "number", "score"), ("Count", "count", "count"), ("Done", "checkbox", "done"), ("Checked", "checkbox", "checked"),
              ("When", "dateTime", "when"), ("Tags", "multipleSelects", "tags"), ("Missing", "singleLineText", "missing")]
    out = {r._airtable_record_id: r for r in capture.typed_table(recs, "b1", "T", fields).collect()}
    assert out["r1"].score == 4.5 and out["r1"]["count"] == 3 and out["r1"].done is True
    assert str(out["r1"].when) == "2026-08-01 10:00:00" and out["r1"].tags == '["x"]' and out["r1"].missing is None
    assert out["r1"].checked is None  # an absent field is unknown, not false
    assert out["r2"].score is None and out["r2"].done is False and out["r2"]["count"] is None
