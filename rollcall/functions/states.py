"""US state codes, names and the free-text aliases the planning sheet uses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollcall.functions.text import WS_CLASS, strip_ws

# The 50 states and the District of Columbia: code and upper-case name.
STATES = (
    ("AL", "ALABAMA"), ("AK", "ALASKA"), ("AZ", "ARIZONA"), ("AR", "ARKANSAS"), ("CA", "CALIFORNIA"),
    ("CO", "COLORADO"), ("CT", "CONNECTICUT"), ("DE", "DELAWARE"), ("FL", "FLORIDA"), ("GA", "GEORGIA"),
    ("HI", "HAWAII"), ("ID", "IDAHO"), ("IL", "ILLINOIS"), ("IN", "INDIANA"), ("IA", "IOWA"),
    ("KS", "KANSAS"), ("KY", "KENTUCKY"), ("LA", "LOUISIANA"), ("ME", "MAINE"), ("MD", "MARYLAND"),
    ("MA", "MASSACHUSETTS"), ("MI", "MICHIGAN"), ("MN", "MINNESOTA"), ("MS", "MISSISSIPPI"), ("MO", "MISSOURI"),
    ("MT", "MONTANA"), ("NE", "NEBRASKA"), ("NV", "NEVADA"), ("NH", "NEW HAMPSHIRE"), ("NJ", "NEW JERSEY"),
    ("NM", "NEW MEXICO"), ("NY", "NEW YORK"), ("NC", "NORTH CAROLINA"), ("ND", "NORTH DAKOTA"), ("OH", "OHIO"),
    ("OK", "OKLAHOMA"), ("OR", "OREGON"), ("PA", "PENNSYLVANIA"), ("RI", "RHODE ISLAND"), ("SC", "SOUTH CAROLINA"),
    ("SD", "SOUTH DAKOTA"), ("TN", "TENNESSEE"), ("TX", "TEXAS"), ("UT", "UTAH"), ("VT", "VERMONT"),
    ("VA", "VIRGINIA"), ("WA", "WASHINGTON"), ("WV", "WEST VIRGINIA"), ("WI", "WISCONSIN"), ("WY", "WYOMING"),
    ("DC", "DISTRICT OF COLUMBIA"),
)

# Free-text spellings that resolve although they are neither a code nor a name.
ALIASES = (("WASHINGTON DC", "DC"), ("LOUSIANA", "LA"))

# Invisible characters turned into spaces before any text rule applies:
# no-break space, narrow no-break space, zero-width space, byte-order mark.
INVISIBLES = "\u00a0\u202f\u200b\ufeff"


def _lookup() -> Column:
    pairs = [(code, code) for code, _ in STATES] + [(name, code) for code, name in STATES] + list(ALIASES)
    return F.create_map(*[F.lit(x) for pair in pairs for x in pair])


def replace_invisibles(c: Column) -> Column:
    return F.translate(c, INVISIBLES, " " * len(INVISIBLES))


def state_key(c: Column) -> Column:
    """Cleaned key: invisibles to spaces, upper-case, no dots or commas, one space per run."""
    s = F.upper(replace_invisibles(c))
    s = F.regexp_replace(s, "[.,]", "")
    return strip_ws(F.regexp_replace(s, f"{WS_CLASS}+", " "))


def resolve_state(*candidates: Column) -> Column:
    """Two-letter code of the first candidate that resolves; NULL otherwise."""
    table = _lookup()
    return F.coalesce(*[F.try_element_at(table, state_key(c)) for c in candidates])
