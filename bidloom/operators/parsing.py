"""Parse text lines into typed events. Inputs have a `line` column; `keep` lists pass-through columns."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bidloom.functions.documents import STRICT_JSON, is_json_object
from bidloom.functions.numbers import parse_number_sql
from bidloom.functions.text import BLANK_OR_NULL_PATTERN, BLANK_PATTERN, is_blank
from bidloom.operators.execution import (
    compute_once,
    select_wide,
    repartition_for_parallelism,
)
from bidloom.schema import EVENT_SCHEMA, FIELD_TYPES, FIELDS, TEXT, fill_null_sql

WRONG_FIELD_COUNT = "wrong field count"
INVALID_NUMBER = "invalid number in "


def split_log(lines: DataFrame) -> DataFrame:
    """Split lines into `fields` on every comma, ignoring quoting, and keep those with at least 85 fields."""
    split_lines = compute_once(
        repartition_for_parallelism(lines), fields=F.split("line", ",")
    )
    return split_lines.filter(F.size("fields") >= len(FIELDS))


def short_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that `split_log` drops for having too few fields."""
    comma_count = F.octet_length("line") - F.octet_length(F.replace("line", F.lit(",")))
    return lines.filter(comma_count + 1 < len(FIELDS))


def parse_log(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse raw lines into events. Short lines are dropped, extra fields ignored, invalid numbers set to 0."""
    return select_wide(split_log(lines), keep, _lenient_fields(_split_field))


def parse_csv(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse one CSV record per line into events, honouring quotes and padding short records.

    The CSV parser only splits the fields. They are cast here, using the same rules as `parse_log`.
    """
    # Prepend an empty field so that the parser doesn't strip a byte order mark from the first real field.
    string_schema = ", ".join(f"{name} string" for name in ("front", *FIELDS))
    record = F.from_csv(F.concat(F.lit(","), "line"), string_schema, {"escape": '"'})
    parsed = repartition_for_parallelism(
        lines.filter(~is_blank(F.col("line")))
    ).withColumn("record", record)
    return select_wide(
        parsed, keep, _lenient_fields(lambda name: f"coalesce(record.{name}, '')")
    )


def validate_log(
    lines: DataFrame, keep: Sequence[str] = (), null_is_blank: bool = False
) -> DataFrame:
    """Parse every line into an event with a `defect` column, which is null if the line is well formed.

    A well-formed line has exactly 85 fields after trailing empty ones are removed, and each numeric field
    is valid or blank (parsed as 0). With `null_is_blank`, the string "null" also counts as blank.
    """
    blank_pattern = BLANK_OR_NULL_PATTERN if null_is_blank else BLANK_PATTERN

    def cast_field_sql(name: str) -> str:
        field_sql = _split_field(name)
        if FIELD_TYPES[name] == TEXT:
            return field_sql
        zero_if_blank = f"CASE WHEN {field_sql} RLIKE r'{blank_pattern}' THEN 0 END"
        return f"coalesce({parse_number_sql(field_sql, FIELD_TYPES[name])}, {zero_if_blank})"

    checks = [f"WHEN field_count != {len(FIELDS)} THEN '{WRONG_FIELD_COUNT}'"] + [
        f"WHEN {name} IS NULL THEN '{INVALID_NUMBER}{name}'"
        for name in FIELDS
        if FIELD_TYPES[name] != TEXT
    ]
    split_lines = repartition_for_parallelism(lines).withColumn(
        "fields", F.split(F.rtrim("line", F.lit(",")), ",")
    )
    columns = {
        "field_count": "size(fields)",
        **{name: cast_field_sql(name) for name in FIELDS},
    }
    events = select_wide(split_lines, keep, columns)
    return events.selectExpr(
        "* EXCEPT (field_count)", f"CASE {' '.join(checks)} END AS defect"
    )


def parse_json(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse lines that are JSON objects into events. Missing or wrongly typed values default to '' or 0."""
    json_lines = compute_once(
        repartition_for_parallelism(lines), is_object=is_json_object(F.col("line"))
    ).filter("is_object")
    parsed = json_lines.withColumn(
        "event", F.from_json("line", EVENT_SCHEMA, STRICT_JSON)
    )
    return select_wide(
        parsed.select(*keep, "event.*"),
        keep,
        {name: fill_null_sql(name) for name in FIELDS},
    )


def event_to_json() -> Column:
    """Serialize the event as a JSON object keyed by field name."""
    return F.to_json(F.expr(f"struct({', '.join(FIELDS)})"))


def events_from_json(lines: DataFrame, schema: StructType = EVENT_SCHEMA) -> DataFrame:
    """Deserialize events written by `event_to_json`. Assumes the JSON is well formed."""
    return lines.select(F.from_json("line", schema).alias("event")).select("event.*")


def _split_field(name: str) -> str:
    return f"get(fields, {FIELDS.index(name)})"


def _lenient_fields(get_field_sql: Callable[[str], str]) -> dict[str, str]:
    return {
        name: (
            get_field_sql(name)
            if dtype == TEXT
            else f"coalesce({parse_number_sql(get_field_sql(name), dtype)}, 0)"
        )
        for name, dtype in FIELD_TYPES.items()
    }
