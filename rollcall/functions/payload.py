"""Reading values out of captured JSON payloads keyed by display name.

Payloads are parsed once into ``map<string, variant>`` so every value keeps
its JSON type: numbers print without a spurious ``.0``, strings come out
unquoted, and arrays or objects can be told apart from scalars.

The helpers build Spark SQL expression text over a column reference and
hand it to the JVM in one call, which keeps plan construction cheap even
for contracts with dozens of columns.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PAYLOAD_TYPE = "map<string,variant>"


def sql_string(text: str) -> str:
    """A Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def parse_payload(c: str = "fields") -> Column:
    return F.from_json(F.col(c), PAYLOAD_TYPE)


def value_sql(m: str, key: str) -> str:
    """Payload value under a display name; a JSON null reads as absent."""
    v = f"try_element_at({m}, {sql_string(key)})"
    return f"(CASE WHEN schema_of_variant({v}) <> 'VOID' THEN {v} END)"


def is_scalar_sql(v: str) -> str:
    return (f"({v} IS NOT NULL AND NOT startswith(schema_of_variant({v}), 'ARRAY') "
            f"AND NOT startswith(schema_of_variant({v}), 'OBJECT') AND schema_of_variant({v}) <> 'VOID')")


def text_sql(v: str) -> str:
    """Scalar value as text; whole floating numbers print as integers."""
    d = f"try_variant_get({v}, '$', 'double')"
    return (f"(CASE WHEN NOT {is_scalar_sql(v)} THEN CAST(NULL AS STRING) "
            f"WHEN schema_of_variant({v}) IN ('DOUBLE', 'FLOAT') AND {d} = floor({d}) "
            f"THEN CAST(try_variant_get({v}, '$', 'bigint') AS STRING) ELSE CAST({v} AS STRING) END)")


def long_sql(v: str) -> str:
    """Integer by way of a double, rounded half away from zero; never fails."""
    d = f"coalesce(try_variant_get({v}, '$', 'double'), try_cast({text_sql(v)} AS DOUBLE))"
    return f"try_cast(round({d}) AS BIGINT)"


def flag_sql(v: str) -> str:
    """True only for a JSON ``true``; anything else, absence included, is false."""
    return f"coalesce(schema_of_variant({v}) = 'BOOLEAN' AND try_variant_get({v}, '$', 'boolean'), false)"


def first_sql(v: str) -> str:
    """First element of an array value as text (lookups and record links)."""
    return f"(CASE WHEN startswith(schema_of_variant({v}), 'ARRAY') THEN try_variant_get({v}, '$[0]', 'string') END)"
