"""Expressions for the five device identifier types, each logged raw or hashed with MD5 or SHA-1."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Identifier fields in priority order. The prefixes prevent collisions between identifier types.
IDENTIFIER_PREFIXES = {
    "imei": "IM:",
    "idfa": "DF:",
    "mac": "MC:",
    "androidid": "AD:",
    "openudid": "OU:",
    "imeimd5": "IMM:",
    "idfamd5": "DFM:",
    "macmd5": "MCM:",
    "androididmd5": "ADM:",
    "openudidmd5": "OUM:",
    "imeisha1": "IMS:",
    "idfasha1": "DFS:",
    "macsha1": "MCS:",
    "androididsha1": "ADS:",
    "openudidsha1": "OUS:",
}
IDENTIFIER_FIELDS = tuple(IDENTIFIER_PREFIXES)
RAW_IDENTIFIER_FIELDS = IDENTIFIER_FIELDS[:5]


def identifier_sql(field: str) -> str:
    """Build SQL that prefixes and uppercases an identifier field, yielding null if it is null or empty."""
    prefix = IDENTIFIER_PREFIXES[field]
    return f"CASE WHEN {field} != '' THEN concat('{prefix}', upper({field})) END"


def has_identifier() -> Column:
    """Check whether the event has a device identifier. Plain comparisons allow predicate pushdown."""
    return F.expr(" OR ".join(f"{field} != ''" for field in IDENTIFIER_FIELDS))


def identifiers() -> Column:
    """Return an array of the event's identifiers in priority order, uppercased and prefixed."""
    # Unlike `array_compact`, `array_remove` supports codegen.
    elements_sql = ", ".join(
        f"coalesce({identifier_sql(field)}, '')" for field in IDENTIFIER_FIELDS
    )
    return F.expr(f"array_remove(array({elements_sql}), '')")


def user_id() -> Column:
    """Return the event's highest-priority identifier, or null if it has none."""
    return F.expr(f"coalesce({', '.join(map(identifier_sql, IDENTIFIER_FIELDS))})")


def identifier_kind(identifier: Column) -> Column:
    """Extract an identifier's type prefix, without the colon."""
    return F.substring_index(identifier, ":", 1)
