"""Numeric validation and parsing for the log format.

Spark's casts are more permissive than the format (they accept ' 1' as an int and 'inf' as a double)
and slow on invalid input, so a regex guards each cast. The rules are SQL strings because a log line
has 37 numeric fields, and parsing one string per column is far cheaper than chaining Column calls.
"""

from __future__ import annotations

from pyspark.sql.types import DataType

from bidloom.functions.text import PADDING
from bidloom.schema import DOUBLE, INT

_DECIMAL = r"(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?[dDfF]?"

# Regex for valid numeric literals, by data type.
NUMBER_PATTERNS = {
    INT: r"^[+-]?[0-9]++\z",
    DOUBLE: rf"^{PADDING}[+-]?(?:{_DECIMAL}|NaN|Infinity){PADDING}\z",
}


def parse_number_sql(sql_expr: str, data_type: DataType) -> str:
    """Build SQL that parses `sql_expr` as an int or a double, yielding null if it is invalid."""
    return (
        f"CASE WHEN {sql_expr} RLIKE r'{NUMBER_PATTERNS[data_type]}' "
        f"THEN try_cast({sql_expr} AS {data_type.simpleString()}) END"
    )
