"""Streaming jobs over raw log lines from `sources.lines.stream_lines`."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bidloom.functions.kpis import KPI_INPUT_COLUMNS, WIN
from bidloom.functions.times import event_day, hour_start, request_time
from bidloom.operators.apps import app_kpis, filter_events_with_app
from bidloom.operators.execution import compute_once
from bidloom.operators.joins import lookup_join
from bidloom.operators.parsing import parse_log
from bidloom.operators.reports import sum_kpis, kpi_report
from bidloom.operators.upsert import merge_daily_partitions
from bidloom.sources.lines import with_line_ids
from bidloom.storage.filesystem import FileSystem
from bidloom.storage.scratch import materialize, scratch_scope
from bidloom.storage.store import Store, build_day_partition_filter
from bidloom.streaming.runner import start, start_store_query, state_partitions
from bidloom.tables import (
    ADVERTISER_SPEND,
    BILLED_LINES,
    BILLING_KPIS,
    HOURLY_APP_KPIS,
    HOURLY_KPIS,
    REGION_KPIS,
)

REGION_STATE_PARTITIONS = 8
IDS_PER_BATCH = 2**38


def ingest_log(
    lines: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Append typed events, each with its `log_file` and `line_id`, to the Parquet table in `output_dir`.

    Lines from text files have no id yet, and Spark can only number streaming rows inside `foreachBatch`.
    In that case each micro-batch gets its own id range, is staged, and is then renamed to `batch=<id>`.
    """
    lineage_columns = ["log_file", "line_id"]
    if "line_id" in lines.columns:
        writer = parse_log(lines, keep=lineage_columns).writeStream.format("parquet")
        return start(writer.option("path", output_dir), output_dir, interval)

    def write_batch_if_absent(batch_df: DataFrame, batch_id: int) -> None:
        fs = FileSystem(batch_df.sparkSession, output_dir)
        batch_path = f"{output_dir}/batch={batch_id}"
        if not fs.exists(batch_path):
            staging_path = f"{output_dir}/_unfinished/{uuid.uuid4().hex}"
            with scratch_scope(batch_df.sparkSession):
                parse_log(
                    with_line_ids(batch_df, batch_id * IDS_PER_BATCH),
                    keep=lineage_columns,
                ).write.parquet(staging_path)
            fs.rename(staging_path, batch_path)

    return start(
        lines.writeStream.foreachBatch(write_batch_if_absent), output_dir, interval
    )


def track_region_kpis(
    lines: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Incrementally update `REGION_KPIS`. Region cardinality is low, so totals fit in Spark's state store."""

    def commit_totals(store: Store, totals: DataFrame, batch_id: int) -> None:
        store.commit(replace={REGION_KPIS: totals}, batch=batch_id)

    writer = kpi_report(parse_log(lines)).writeStream.outputMode("complete")
    with state_partitions(lines.sparkSession, REGION_STATE_PARTITIONS):
        return start_store_query(writer, output_dir, interval, commit_totals)


def track_hourly_app_kpis(
    lines: DataFrame, apps: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Incrementally update `HOURLY_APP_KPIS`, rewriting only the day partitions a micro-batch affects."""
    time_keys = ["event_day", "hour_start"]

    def upsert_batch(store: Store, batch_df: DataFrame, batch_id: int) -> None:
        event_time = F.col("time")
        timestamped_events = compute_once(
            filter_events_with_app(parse_log(batch_df)), time=request_time()
        )
        events = timestamped_events.filter(event_time.isNotNull()).withColumns(
            {"event_day": event_time.cast("date"), "hour_start": hour_start(event_time)}
        )
        batch_kpis = app_kpis(events, apps, within=time_keys, kpis=HOURLY_KPIS)
        merged_kpis = merge_daily_partitions(
            store.read(HOURLY_APP_KPIS), batch_kpis, [*time_keys, "appname"]
        )
        store.commit(replace={HOURLY_APP_KPIS: merged_kpis}, batch=batch_id)

    return start_store_query(lines.writeStream, output_dir, interval, upsert_batch)


def track_spend(
    lines: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Incrementally update `ADVERTISER_SPEND`, deduplicating identical lines so each is billed once.

    The SHA-256 digest of every billed line is stored, partitioned by event day. Duplicates share the
    same event day, so a micro-batch only scans the partitions for its own days, however old they are.
    """

    def bill_batch(store: Store, batch_df: DataFrame, batch_id: int) -> None:
        digest = F.unhex(F.sha2("line", 256)).alias("digest")
        win_events = parse_log(batch_df, keep=["line"]).filter(WIN)
        charges = win_events.select(
            digest, event_day().alias("event_day"), "advertisersid", *KPI_INPUT_COLUMNS
        )
        distinct_charges = materialize(charges.distinct(), "charges")
        billed_lines = store.read(BILLED_LINES).filter(
            build_day_partition_filter(distinct_charges, "event_day")
        )
        duplicates = lookup_join(
            billed_lines, distinct_charges.select("digest"), "digest", "left_semi"
        )
        new_charges = materialize(
            distinct_charges.join(duplicates, "digest", "left_anti"), "new-charges"
        )
        batch_kpis = kpi_report(new_charges, ["advertisersid"], kpis=BILLING_KPIS)
        totals = sum_kpis(
            store.read(ADVERTISER_SPEND).unionByName(batch_kpis), ["advertisersid"]
        )
        store.commit(
            replace={ADVERTISER_SPEND: totals},
            append={BILLED_LINES: new_charges.select("event_day", "digest")},
            batch=batch_id,
        )
        store.compact(BILLED_LINES)

    return start_store_query(lines.writeStream, output_dir, interval, bill_batch)
