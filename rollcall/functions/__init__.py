"""Column expressions shared by the operators (all Spark built-ins)."""

from rollcall.functions.text import (
    blank_to_null,
    clean_text,
    email_key,
    first_email,
    phone_key,
    read_date,
    read_hms,
    read_timestamp_utc,
    read_timestamp_z,
    sanitize_name,
    strip_ws,
)

__all__ = [
    "blank_to_null", "clean_text", "email_key", "first_email", "phone_key",
    "read_date", "read_hms", "read_timestamp_utc", "read_timestamp_z",
    "sanitize_name", "strip_ws",
]
