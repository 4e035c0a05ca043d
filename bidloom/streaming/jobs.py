"""Entry points for streaming jobs that monitor an input directory for new files.

Each job resumes from the checkpoint in its output directory. Without an `interval`, it processes
all available data, stops and returns its result table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bidloom import tables
from bidloom.schema import EVENT_SCHEMA_DDL
from bidloom.sources.dictionaries import read_stored_table, read_tag_dictionaries
from bidloom.sources.events import stream_events
from bidloom.sources.lines import stream_lines
from bidloom.storage.identities import read_identity_map
from bidloom.storage.store import Store
from bidloom.streaming.events import (
    track_click_attribution,
    track_identities,
    track_user_profiles,
)
from bidloom.streaming.logs import (
    ingest_log,
    track_hourly_app_kpis,
    track_region_kpis,
    track_spend,
)


def stream_log_ingest(
    spark: SparkSession,
    logs: str,
    output: str,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Ingest incoming logs into a Parquet event table with exactly-once semantics."""
    ingest_log(
        stream_lines(spark, logs, files_per_batch), output, interval
    ).awaitTermination()
    return (
        spark.read.schema(f"log_file string, line_id long, {EVENT_SCHEMA_DDL}")
        .parquet(output)
        .drop("batch")
    )


def stream_region_kpis(
    spark: SparkSession,
    logs: str,
    store: str,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain running KPIs per province and city."""
    lines = stream_lines(spark, logs, files_per_batch)
    track_region_kpis(lines, store, interval).awaitTermination()
    return Store(spark, store).read(tables.REGION_KPIS)


def stream_hourly_app_kpis(
    spark: SparkSession,
    logs: str,
    app_store: str,
    store: str,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain hourly KPIs per app, updating earlier hours when late events arrive."""
    lines = stream_lines(spark, logs, files_per_batch)
    apps = read_stored_table(spark, app_store, tables.APP_NAMES)
    track_hourly_app_kpis(lines, apps, store, interval).awaitTermination()
    return Store(spark, store).read(tables.HOURLY_APP_KPIS).drop("event_day")


def stream_spend_without_repeats(
    spark: SparkSession,
    logs: str,
    store: str,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain billed spend per advertiser, deduplicating redelivered lines."""
    track_spend(
        stream_lines(spark, logs, files_per_batch), store, interval
    ).awaitTermination()
    return Store(spark, store).read(tables.ADVERTISER_SPEND)


def stream_click_attribution(
    spark: SparkSession,
    events: str,
    store: str,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Attribute clicks to impressions, including unmatched clicks in the result."""
    event_stream = stream_events(spark, events, files_per_batch)
    track_click_attribution(event_stream, store, interval).awaitTermination()
    return Store(spark, store).read(tables.ATTRIBUTED_CLICKS).drop("event_day")


def stream_user_profiles(
    spark: SparkSession,
    events: str,
    app_dictionary: str,
    stop_words: str,
    store: str,
    area_store: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain a tag profile for each user."""
    event_stream = stream_events(spark, events, files_per_batch)
    dictionaries = read_tag_dictionaries(spark, app_dictionary, stop_words, area_store)
    track_user_profiles(event_stream, dictionaries, store, interval).awaitTermination()
    return Store(spark, store).read(tables.USER_PROFILES)


def stream_identity_components(
    spark: SparkSession,
    events: str,
    store: str,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain the identity map, merging components when a new event links them."""
    event_stream = stream_events(spark, events, files_per_batch)
    track_identities(event_stream, store, interval).awaitTermination()
    return read_identity_map(Store(spark, store))
