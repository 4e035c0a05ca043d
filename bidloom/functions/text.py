"""String helpers for the log format, which treats any character up to U+0020 as whitespace."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PADDING = r"[\x00-\x20]*+"
BLANK_PATTERN = rf"^{PADDING}\z"
BLANK_OR_NULL_PATTERN = rf"^{PADDING}(?i:null)?{PADDING}\z"


def is_blank(text: Column) -> Column:
    """Check whether the string is empty or contains only whitespace."""
    return text.rlike(BLANK_PATTERN)


def null_if_empty(text: Column) -> Column:
    """Convert empty strings to null."""
    return F.nullif(text, F.lit(""))


def utf16_length(text: Column) -> Column:
    """Return the length in UTF-16 code units. A surrogate pair, such as an emoji, counts as two."""
    return F.shiftright(F.octet_length(F.encode(text, "UTF-16BE")), 1)
