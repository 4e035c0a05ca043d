"""Jobs that incrementally merge new logs into a store without reprocessing historical events.

`initial_events` is an event table read once to bootstrap a new store. Where exactly-once processing
is required, each file name is committed atomically with its data, so a failure at any point causes
neither data loss nor duplicates.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidloom.functions.times import event_day
from bidloom.operators.identity import compare_maps
from bidloom.operators.parsing import parse_log
from bidloom.operators.reports import kpi_report
from bidloom.operators.upsert import merge_daily_partitions
from bidloom.schema import REGION_COLUMNS
from bidloom.sources.events import read_events, read_log
from bidloom.sources.lines import list_files, read_files
from bidloom.storage.identities import add_to_identity_map, read_identity_map
from bidloom.storage.scratch import materialize
from bidloom.storage.store import Store, Table
from bidloom.tables import (
    DAILY_KPI_FILES,
    DAILY_KPIS,
    EVENT_FILES,
    EVENTS,
    IDENTITY_MEMBERS,
)

# Backfills are committed in batches to bound the size of the file list and checkpoint progress.
FILES_PER_COMMIT = 10_000


def incremental_log_ingest(
    spark: SparkSession, logs: str, store: str, initial_events: str | None = None
) -> DataFrame:
    """Append unprocessed log files to a date-partitioned event store and return daily counts."""
    target = Store(spark, store)
    if initial_events and not target.holds(EVENTS):
        target.commit(
            replace={EVENTS: _with_event_day(read_events(spark, initial_events))}
        )
    for files_df, events_df in _iter_new_file_batches(target, EVENT_FILES, logs):
        target.commit(append={EVENTS: events_df, EVENT_FILES: files_df})
        target.compact(EVENT_FILES)
    source_file = F.col("log_file")
    return (
        target.read(EVENTS)
        .groupBy("event_day")
        .agg(
            F.count_if(source_file.isNull()).alias("old_events"),
            F.count(source_file).alias("new_events"),
            F.count_distinct(source_file).alias("files"),
        )
    )


def daily_kpi_merge(
    spark: SparkSession, logs: str, store: str, initial_events: str | None = None
) -> DataFrame:
    """Merge unprocessed log files into the daily regional KPIs, rewriting only affected partitions."""
    target = Store(spark, store)
    dimensions = ["event_day", *REGION_COLUMNS]
    if initial_events and not target.holds(DAILY_KPIS):
        initial_df = _with_event_day(read_events(spark, initial_events))
        target.commit(replace={DAILY_KPIS: kpi_report(initial_df, dimensions)})
    for files_df, events_df in _iter_new_file_batches(target, DAILY_KPI_FILES, logs):
        merged_df = merge_daily_partitions(
            target.read(DAILY_KPIS), kpi_report(events_df, dimensions), dimensions
        )
        target.commit(
            replace={DAILY_KPIS: merged_df}, append={DAILY_KPI_FILES: files_df}
        )
        target.compact(DAILY_KPI_FILES)
    return target.read(DAILY_KPIS)


def identity_incremental_merge(
    spark: SparkSession, logs: str, store: str, initial_events: str | None = None
) -> DataFrame:
    """Merge logs into the stored identity map and return each identifier's old and new label."""
    target = Store(spark, store)
    if initial_events and not target.holds(IDENTITY_MEMBERS):
        add_to_identity_map(target, read_events(spark, initial_events))
    previous_map_df = read_identity_map(target)
    add_to_identity_map(target, read_log(spark, logs))
    return compare_maps(previous_map_df, read_identity_map(target))


def _with_event_day(events: DataFrame) -> DataFrame:
    return events.withColumn("event_day", event_day())


def _iter_new_file_batches(
    store: Store, processed_files: Table, logs: str
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield (files, events) for unprocessed log files, in batches of up to `FILES_PER_COMMIT` files."""
    input_files_df = list_files(store.spark, logs)
    new_files_df = materialize(
        input_files_df.join(store.read(processed_files), "log_file", "left_anti"),
        "new-files",
    )
    pending_df = new_files_df
    while file_names := [
        name for (name,) in pending_df.orderBy("log_file").take(FILES_PER_COMMIT)
    ]:
        events_df = parse_log(
            read_files(store.spark, logs, file_names), keep=["log_file"]
        )
        yield new_files_df.filter(
            new_files_df.log_file.between(file_names[0], file_names[-1])
        ), _with_event_day(events_df)
        pending_df = new_files_df.filter(new_files_df.log_file > file_names[-1])
