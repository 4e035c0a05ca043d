"""Readers for ad events in each supported input and storage format."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from bidloom.functions.documents import is_json_object
from bidloom.functions.times import event_day
from bidloom.operators import parsing
from bidloom.schema import EVENT_SCHEMA, REGION_COLUMNS
from bidloom.sources.lines import read_lines, with_line_ids
from bidloom.storage.filesystem import FileSystem
from bidloom.storage.scratch import scratch_path
from bidloom.storage.store import Store
from bidloom.tables import EVENTS

# In a region-partitioned table, events whose region isn't a valid partition value use this fallback
# as their province and city. The original values are preserved in two extra columns.
FALLBACK_PARTITION_VALUE = "__UNFILED__"
FALLBACK_PARTITION_DIR = "/".join(
    f"{name}={FALLBACK_PARTITION_VALUE}" for name in REGION_COLUMNS
)
EXACT_REGION_COLUMNS = {name: f"exact_{name}" for name in REGION_COLUMNS}


def read_events(spark: SparkSession, path: str, day: date | None = None) -> DataFrame:
    """Read events from a day-partitioned store or a Parquet table, optionally filtered to one day.

    The Parquet table may be unpartitioned or partitioned by region. The explicit schema avoids
    reading footers and keeps a city partition value such as `07` a string.
    """
    store = Store(spark, path)
    if store.holds(EVENTS):
        stored_df = store.read(EVENTS)
        return (
            stored_df.filter(stored_df.event_day == day) if day else stored_df
        ).drop("log_file", "event_day")
    events = spark.read.schema(EVENT_SCHEMA).parquet(path)
    if FileSystem(spark, path).exists(f"{path}/{FALLBACK_PARTITION_DIR}"):
        fallback_reader = spark.read.schema(
            events.withColumnsRenamed(EXACT_REGION_COLUMNS).schema
        )
        valid_region_events = events.filter(
            ~events.provincename.eqNullSafe(FALLBACK_PARTITION_VALUE)
        )
        events = valid_region_events.union(
            fallback_reader.parquet(f"{path}/{FALLBACK_PARTITION_DIR}")
        )
    return events.filter(event_day() == day) if day else events


def stream_events(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream events from Parquet files as they arrive in a directory."""
    reader = spark.readStream.schema(EVENT_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """Parse raw comma-separated logs into typed events."""
    return parsing.parse_log(read_lines(spark, path))


def read_csv_log(spark: SparkSession, path: str) -> DataFrame:
    """Parse logs that use CSV quoting into typed events."""
    return parsing.parse_csv(read_lines(spark, path))


def read_json_feed(
    spark: SparkSession, path: str, infer_schema: bool = False
) -> DataFrame:
    """Parse JSON Lines into typed events, each with its `log_file` and `line_id`.

    With `infer_schema`, the columns are inferred from the feed instead. This exposes new fields and
    type drift at the cost of an extra pass over the data.
    """
    lines = read_lines(spark, path)
    if not infer_schema:
        return parsing.parse_json(with_line_ids(lines), keep=["log_file", "line_id"])
    staging_path = scratch_path(spark, "documents")
    lines.filter(is_json_object(lines.line)).select("line").write.text(staging_path)
    return spark.read.json(staging_path)
