"""Helpers for event timestamps, which channels log as strings in three formats with no time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from bidloom.functions.text import PADDING

_YEAR = "(?!0000)[0-9]{4}"
_HOUR = "(?:[01][0-9]|2[0-3])"
_SIXTY = "[0-5][0-9]"

# yyyy-M-d HH:mm:ss or yyyy/M/d HH:mm:ss
_SEPARATED_TIME_PATTERN = rf"^{PADDING}{_YEAR}([-/])[0-9]{{1,2}}\1[0-9]{{1,2}} {_HOUR}:{_SIXTY}:{_SIXTY}{PADDING}\z"
# yyyyMMddHHmmss
_COMPACT_TIME_PATTERN = rf"^{PADDING}({_YEAR})([0-9]{{2}})([0-9]{{2}})({_HOUR})({_SIXTY})({_SIXTY}){PADDING}\z"

_ORIGIN = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"


def parse_time(text: Column) -> Column:
    """Parse a string as `timestamp_ntz`, returning null for unsupported formats and invalid dates."""
    normalized = F.when(
        text.rlike(_SEPARATED_TIME_PATTERN), F.replace(text, F.lit("/"), F.lit("-"))
    ).when(
        text.rlike(_COMPACT_TIME_PATTERN),
        F.regexp_replace(text, _COMPACT_TIME_PATTERN, "$1-$2-$3 $4:$5:$6"),
    )
    return normalized.try_cast("timestamp_ntz")


def request_time() -> Column:
    """Return the event timestamp, or null if `requestdate` is invalid."""
    return parse_time(F.col("requestdate"))


def event_day() -> Column:
    """Return the event date, or null if `requestdate` is invalid."""
    return request_time().cast("date")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds between two NTZ timestamps. `timestamp_diff` would use the session time zone."""
    return (end - start).cast("long")


def elapsed_seconds(timestamp: Column) -> Column:
    """Convert an NTZ timestamp to seconds since 0001-01-01 00:00:00."""
    return seconds_between(F.expr(_ORIGIN), timestamp)


def hour_start(timestamp: Column) -> Column:
    """Truncate an NTZ timestamp to the hour. `date_trunc` would use the session time zone."""
    return timestamp.cast("date").cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(timestamp)
    )
