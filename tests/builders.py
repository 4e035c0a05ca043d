"""Builders for small test inputs. All events, identifiers and log lines are synthetic."""

from __future__ import annotations

import bz2
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from bidloom.operators.tagging import TagDictionaries
from bidloom.schema import EVENT_SCHEMA, FIELDS

REQUEST = {"requestmode": 1, "processnode": 1}
IMPRESSION = {"requestmode": 2, "iseffective": 1}
CLICK = {"requestmode": 3, "iseffective": 1}
BID = {"iseffective": 1, "isbilling": 1, "isbid": 1, "adorderid": 7}
WIN = {
    "iseffective": 1,
    "isbilling": 1,
    "iswin": 1,
    "winprice": 2000.0,
    "adpayment": 500.0,
}


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, to_arrow_schema(struct)))


def texts(spark: SparkSession, values: Iterable[str | None]) -> DataFrame:
    return make_df(spark, "text string", [(value,) for value in values])


def events(spark: SparkSession, *rows: dict) -> DataFrame:
    """Build an events DataFrame. Unspecified fields are null."""
    return spark.createDataFrame(_make_event_table(rows))


def lines(spark: SparkSession, *values: str) -> DataFrame:
    rows = [("a.log", line_id, line) for line_id, line in enumerate(values)]
    return make_df(spark, "log_file string, line_id long, line string", rows)


def make_tag_dictionaries(
    spark: SparkSession, apps=(), stop_words=(), areas=()
) -> TagDictionaries:
    return TagDictionaries(
        make_df(spark, "appid string, appname string", apps),
        texts(spark, stop_words).toDF("word"),
        make_df(spark, "geohash string, business string", areas),
    )


def make_log_line(**fields) -> str:
    """Build a raw 85-field log line. Fields default to empty, except the last one, `mediatype`."""
    values = {**dict.fromkeys(FIELDS, ""), "mediatype": 1, **fields}
    assert len(values) == len(FIELDS)
    return ",".join(map(str, values.values()))


def write_lines(path: Path, *values: str) -> str:
    content = "".join(f"{line}\n" for line in values).encode()
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(bz2.compress(content) if path.suffix == ".bz2" else content)
    return str(path)


def write_events(path: Path, *rows: dict) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_make_event_table(rows), path)
    return str(path)


def read_output_lines(output_dir: Path) -> list[str]:
    return sorted(
        line
        for part in output_dir.glob("part-*")
        for line in part.read_text().splitlines()
    )


def _make_event_table(rows: Sequence[dict]) -> pa.Table:
    assert all(name in FIELDS for row in rows for name in row)
    return pa.Table.from_pylist(list(rows), to_arrow_schema(EVENT_SCHEMA))
