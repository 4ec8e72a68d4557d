"""Edge cases of the normalization, state and cell rules on small hand-built rows."""

from pyspark.sql import functions as F

from rollcall.functions.states import resolve_state
from rollcall.functions.text import email_key, phone_key, read_date, read_hms, read_timestamp_utc, sanitize_name


def one(spark, value, expr):
    return spark.createDataFrame([(value,)], "v string").select(expr(F.col("v")).alias("x")).first().x


def test_email_key(spark):
    assert one(spark, " Ann@Example.ORG ", email_key) == "ann@example.org"
    assert one(spark, "\tAnn@Example.org ", email_key) == "ann@example.org"
    assert one(spark, "   ", email_key) is None
    assert one(spark, None, email_key) is None


def test_email_key_is_idempotent(spark):
    once = one(spark, "  MiXed@Case.Org ", email_key)
    assert one(spark, once, email_key) == once


def test_phone_key(spark):
    assert one(spark, "+1 (402) 555-0100", phone_key) == "4025550100"
    assert one(spark, "555-0100", phone_key) == "5550100"
    assert one(spark, "n/a", phone_key) is None
    assert one(spark, "", phone_key) is None


def test_strict_dates_and_times(spark):
    assert str(one(spark, "2026-08-19", read_date)) == "2026-08-19"
    assert one(spark, "08/19/2026", read_date) is None
    assert one(spark, "2026-02-30", read_date) is None
    assert one(spark, "25:00:00", read_hms) is None
    assert one(spark, "9:00 AM", read_hms) is None
    assert one(spark, "09:00:00", read_hms) == "09:00:00"


def test_join_timestamps(spark):
    assert str(one(spark, "2026-08-19 10:11:12", read_timestamp_utc)) == "2026-08-19 10:11:12"
    assert str(one(spark, "2026-08-19T10:11:12Z", read_timestamp_utc)) == "2026-08-19 10:11:12"
    assert str(one(spark, "2026-08-19 10:11:12.5", read_timestamp_utc)) == "2026-08-19 10:11:12.500000"
    assert one(spark, "2025", read_timestamp_utc) is None
    assert one(spark, "junk", read_timestamp_utc) is None


def test_sanitized_names(spark):
    assert one(spark, "Zip Code", sanitize_name) == "zip_code"
    assert one(spark, "zip-code", sanitize_name) == "zip_code"
    assert one(spark, "2nd", sanitize_name) == "_2nd"
    assert one(spark, "???", sanitize_name) == "_unnamed"


def test_state_resolution(spark):
    def res(v):
        return one(spark, v, lambda c: resolve_state(c))
    assert res("D.C.") == "DC"
    assert res("ohio.") == "OH"
    assert res("Lousiana") == "LA"
    assert res("Ohioo") is None
    assert res("Washington") == "WA"
    assert res("washington dc") == "DC"
    assert res("​Texas") == "TX"
