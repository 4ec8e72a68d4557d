"""Text normalization and strict parsing as native Column expressions.

Everything here compiles to JVM expressions, so it stays inside whole-stage
code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as edge whitespace: ASCII whitespace, vertical tab,
# every Unicode space separator (no-break space, thin spaces, ideographic
# space...), NEL and the four information separators.
WS_CLASS = r"[\s\x{0B}\p{Z}\x{85}\x{1C}-\x{1F}]"
# The same characters spelled out, for trimming without a regular expression:
# tab, line feed, vertical tab, form feed, carriage return, the four
# information separators, space, NEL, no-break space, ogham space mark,
# the spaces U+2000 to U+200A, line and paragraph separators, narrow
# no-break space, medium mathematical space and ideographic space.
WS_CHARS = "".join(chr(c) for c in (0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x1C, 0x1D, 0x1E, 0x1F, 0x20, 0x85, 0xA0,
                                    0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000))

# Contact pattern used to find an email inside free text; \w is Unicode.
EMAIL_IN_TEXT = r"(?U)[\w.+-]+@[\w-]+\.[\w.-]*\w"
# Phone pattern used to find a phone number inside free text.
PHONE_IN_TEXT = r"\+?\d[\d\-.()\s]{8,}\d"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove leading and trailing whitespace, Unicode spaces included.

    A character-set trim rather than a regular expression: same result,
    a fraction of the cost on every email and name of every pull.
    """
    return F.trim(_col(c), F.lit(WS_CHARS))


def blank_to_null(c) -> Column:
    """Edge-trimmed text, NULL when nothing is left."""
    return F.nullif(strip_ws(c), F.lit(""))


def clean_text(c) -> Column:
    """Alias of :func:`blank_to_null` for descriptive call sites."""
    return blank_to_null(c)


def email_key(c) -> Column:
    """Join key for an email: edge-trimmed, lower-cased, NULL when empty."""
    return F.nullif(F.lower(strip_ws(c)), F.lit(""))


def phone_key(c, min_digits: int = 1) -> Column:
    """Join key for a phone: its digits, the last ten when longer.

    NULL when fewer than ``min_digits`` digits are present.
    """
    digits = F.regexp_replace(_col(c), r"[^0-9]", "")
    return F.when(F.length(digits) >= max(min_digits, 1), F.substring(digits, -10, 10))


def first_email(text) -> Column:
    """First email-looking run in free text, NULL when there is none."""
    return F.regexp_substr(_col(text), F.lit(EMAIL_IN_TEXT))


def read_date(c) -> Column:
    """Text ``YYYY-MM-DD`` (and nothing else) as a date; otherwise NULL."""
    c = _col(c)
    return F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(c, "yyyy-MM-dd"))


def read_hms(c) -> Column:
    """Text kept only when it is a valid ``HH:MM:SS`` clock time."""
    c = _col(c)
    return F.when(c.rlike(r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"), c)


def read_timestamp_z(c) -> Column:
    """Text ``YYYY-MM-DDTHH:MM:SSZ`` read as a UTC timestamp; otherwise NULL."""
    c = _col(c)
    plain = F.concat(F.substring(c, 1, 10), F.lit(" "), F.substring(c, 12, 8), F.lit("Z"))
    return F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"),
                  F.try_to_timestamp(plain, F.lit("yyyy-MM-dd HH:mm:ssX")))


def read_timestamp_utc(c) -> Column:
    """Join-date text read as UTC.

    Accepts ``YYYY-MM-DD HH:MM:SS`` with an optional fraction, or
    ``YYYY-MM-DDTHH:MM:SSZ``. Anything else, blank included, gives NULL.
    """
    c = _col(c)
    spaced = c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?\z")
    seconds = F.try_to_timestamp(F.concat(F.substring(c, 1, 19), F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX"))
    frac = F.regexp_extract(c, r"\.([0-9]+)\z", 1)
    micros = F.when(frac != "", F.rpad(F.substring(frac, 1, 6), 6, "0").cast("long")).otherwise(F.lit(0))
    with_frac = F.timestamp_micros(F.unix_micros(seconds) + micros)
    return F.when(spaced, with_frac).otherwise(read_timestamp_z(c))


def sanitize_name(c) -> Column:
    """Display name to a column-safe name.

    Trim, lower-case, turn anything outside ``[a-z0-9_]`` into ``_``,
    collapse runs, strip edge underscores, prefix ``_`` before a leading
    digit and use ``_unnamed`` when nothing is left.
    """
    s = F.regexp_replace(F.lower(strip_ws(c)), r"[^a-z0-9_]", "_")
    s = F.regexp_replace(s, r"_+", "_")
    s = F.regexp_replace(s, r"^_+|_+$", "")
    s = F.when(s.rlike(r"^[0-9]"), F.concat(F.lit("_"), s)).otherwise(s)
    return F.when(s == "", F.lit("_unnamed")).otherwise(s)
