"""Streaming jobs over typed events.

The result tables grow with traffic, so each micro-batch appends only its changes. `Store.read` merges
them on read, and compaction merges commits of similar size. Each job selects its columns on the
stream itself, because Spark can't push column pruning from `foreachBatch` down to the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bidloom.functions.identifiers import IDENTIFIER_FIELDS
from bidloom.functions.tags import TAGGED_FIELDS
from bidloom.operators.attribution import (
    TOUCHPOINT_FIELDS,
    attribute_clicks,
    touchpoints,
)
from bidloom.operators.joins import lookup_join
from bidloom.operators.profiles import user_profiles
from bidloom.operators.tagging import TagDictionaries
from bidloom.storage.identities import add_to_identity_map
from bidloom.storage.scratch import materialize
from bidloom.storage.store import Store, build_day_partition_filter
from bidloom.streaming.runner import start_store_query
from bidloom.tables import ATTRIBUTED_CLICKS, TOUCHPOINTS, USER_PROFILES


def track_click_attribution(
    events: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Incrementally update `ATTRIBUTED_CLICKS`, reattributing clicks when their impressions arrive late.

    Each micro-batch is matched against stored touchpoints from the same sessions, on the same or
    adjacent days.
    """

    def attribute_batch(store: Store, batch_df: DataFrame, batch_id: int) -> None:
        dated_touchpoints = touchpoints(batch_df).withColumn(
            "event_day", F.to_date("time")
        )
        new_touchpoints = materialize(dated_touchpoints, "touchpoints")
        days_to_scan = new_touchpoints.selectExpr(
            "stack(3, event_day - 1, event_day, event_day + 1) AS event_day"
        )
        stored_df = store.entries(TOUCHPOINTS).filter(
            build_day_partition_filter(days_to_scan, "event_day")
        )
        history_df = lookup_join(
            stored_df,
            new_touchpoints.select("sessionid").distinct(),
            "sessionid",
            "left_semi",
        )
        clicks = attribute_clicks(new_touchpoints.unionByName(history_df).distinct())
        dated_clicks = clicks.withColumn("event_day", F.to_date("click_time"))
        store.commit(
            append={TOUCHPOINTS: new_touchpoints, ATTRIBUTED_CLICKS: dated_clicks},
            batch=batch_id,
        )
        store.compact(TOUCHPOINTS)
        store.compact(ATTRIBUTED_CLICKS)

    writer = events.select(*TOUCHPOINT_FIELDS).writeStream
    return start_store_query(writer, output_dir, interval, attribute_batch)


def track_user_profiles(
    events: DataFrame,
    dictionaries: TagDictionaries,
    output_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Incrementally update `USER_PROFILES` by appending each micro-batch's tag weights."""

    def append_profiles(store: Store, batch_df: DataFrame, batch_id: int) -> None:
        store.commit(
            append={USER_PROFILES: user_profiles(batch_df, dictionaries)},
            batch=batch_id,
        )
        store.compact(USER_PROFILES)

    writer = events.select(*IDENTIFIER_FIELDS, *TAGGED_FIELDS).writeStream
    return start_store_query(writer, output_dir, interval, append_profiles)


def track_identities(
    events: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Incrementally update the stored identity map, merging components when an event links them."""
    writer = events.select(*IDENTIFIER_FIELDS).writeStream
    return start_store_query(writer, output_dir, interval, add_to_identity_map)
