"""Missing value handling for event tables, and data quality metrics for raw logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidloom.functions.numbers import parse_number_sql
from bidloom.functions.text import BLANK_OR_NULL_PATTERN
from bidloom.functions.times import parse_time
from bidloom.operators.execution import select_wide
from bidloom.operators.parsing import split_log
from bidloom.schema import (
    DOUBLE,
    DOUBLE_FIELDS,
    FIELD_TYPES,
    FIELDS,
    INT,
    INT_FIELDS,
    TEXT_FIELDS,
    filled,
    fill_null_sql,
)


def fill_missing(events: DataFrame) -> DataFrame:
    """Select the 85 log fields, replacing nulls with '' or 0. Unlike `fillna`, this preserves NaN."""
    return select_wide(events, (), {name: fill_null_sql(name) for name in FIELDS})


def normalize_blanks(events: DataFrame) -> DataFrame:
    """Fill nulls as in `fill_missing`, and replace whitespace-only and literal "null" strings with ''."""
    text_exprs = {
        name: f"IF(NOT {_is_missing_sql(name)}, {name}, '')" for name in TEXT_FIELDS
    }
    return select_wide(
        events, (), {name: text_exprs.get(name, fill_null_sql(name)) for name in FIELDS}
    )


def event_times(events: DataFrame) -> DataFrame:
    """Return each event's session ID, raw date strings and timezone-naive timestamps (null if unparseable)."""
    return events.select(
        *map(filled, ("sessionid", "requestdate", "callbackdate")),
        parse_time(events.requestdate).alias("request_time"),
        parse_time(events.callbackdate).alias("callback_time"),
    )


def pack_fields(events: DataFrame) -> DataFrame:
    """Pack the string and int fields into two arrays in log order, followed by the double columns.

    Non-log columns, and log fields whose type differs from the log schema, come first.
    """
    passthrough_columns = [
        f.name for f in events.schema if FIELD_TYPES.get(f.name) != f.dataType
    ]
    text_fields_sql = ", ".join(
        name for name in TEXT_FIELDS if name not in passthrough_columns
    )
    return events.selectExpr(
        *passthrough_columns,
        f"array({text_fields_sql}) AS text_fields",
        f"array({', '.join(INT_FIELDS)}) AS int_fields",
        *DOUBLE_FIELDS,
    )


def field_quality(lines: DataFrame) -> DataFrame:
    """Count the blank, invalid numeric and valid raw values for each of the 85 fields."""

    def is_invalid_number_sql(field_names: tuple[str, ...], parse_sql: str) -> str:
        positions = ", ".join(str(FIELDS.index(name)) for name in field_names)
        return f"position IN ({positions}) AND {parse_sql} IS NULL"

    verdict_sql = f"""
        CASE WHEN {_is_missing_sql("value")} THEN 'blank'
             WHEN {is_invalid_number_sql(INT_FIELDS, parse_number_sql("value", INT))} THEN 'invalid'
             WHEN {is_invalid_number_sql(DOUBLE_FIELDS, parse_number_sql("value", DOUBLE))} THEN 'invalid'
             ELSE 'good' END AS verdict"""
    counts = (
        split_log(lines)
        .select(
            F.posexplode(F.slice("fields", 1, len(FIELDS))).alias("position", "value")
        )
        .selectExpr("position", verdict_sql)
        .groupBy("position")
        .agg(
            *[
                F.count_if(F.col("verdict") == v).alias(v)
                for v in ("blank", "invalid", "good")
            ]
        )
    )
    field_positions = lines.sparkSession.sql(
        "SELECT posexplode(split(:names, ',')) AS (position, field)",
        {"names": ",".join(FIELDS)},
    )
    return field_positions.join(counts, "position", "left").fillna(0)


def _is_missing_sql(column: str) -> str:
    # Check the first character so that most values skip the regex.
    prefilter = (
        f"({column} < '!' OR startswith({column}, 'n') OR startswith({column}, 'N'))"
    )
    return (
        f"({column} = '' OR {prefilter} AND {column} RLIKE r'{BLANK_OR_NULL_PATTERN}')"
    )
