"""Last-touch attribution of clicks to impressions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bidloom.functions.kpis import CLICK, IMPRESSION
from bidloom.functions.times import elapsed_seconds, request_time, seconds_between
from bidloom.operators.execution import compute_once

WINDOW_SECONDS = 1800
TOUCHPOINT_FIELDS = ("sessionid", "requestmode", "iseffective", "requestdate")


def touchpoints(events: DataFrame) -> DataFrame:
    """Return distinct (sessionid, time, is_click) rows for impressions and clicks with a session and time."""
    touchpoint_events = events.filter(f"sessionid != '' AND ({IMPRESSION} OR {CLICK})")
    timestamped = compute_once(touchpoint_events, time=request_time()).filter(
        "time IS NOT NULL"
    )
    return timestamped.selectExpr(
        "sessionid", "time", f"{CLICK} AS is_click"
    ).distinct()


def attribute_clicks(
    touchpoint_events: DataFrame, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Attribute each click among distinct touchpoints to its session's latest impression in the window.

    This as-of join generates no click-impression pairs. Time is split into window-sized buckets, each
    impression is replicated into the next bucket, and each bucket is scanned in order. Times are whole
    seconds, so bucket size is bounded even if traffic is heavily skewed to one session id.
    """
    bucket = F.floor(elapsed_seconds(F.col("time")) / window_seconds)
    buckets = F.when(F.col("is_click"), F.array(bucket)).otherwise(
        F.array(bucket, bucket + 1)
    )
    running_window = Window.partitionBy("sessionid", "slot").orderBy("time")
    latest_impression = F.max(F.when(~F.col("is_click"), F.col("time"))).over(
        running_window
    )
    delay = seconds_between(F.col("latest"), F.col("time"))
    return (
        touchpoint_events.withColumn("slot", F.explode(buckets))
        .withColumn("latest", latest_impression)
        .filter("is_click")
        .select(
            "sessionid",
            F.col("time").alias("click_time"),
            F.when(delay <= window_seconds, F.col("latest")).alias("impression_time"),
            F.when(delay <= window_seconds, delay).alias("delay_seconds"),
        )
    )


def best_attribution(attempts: DataFrame) -> DataFrame:
    """Deduplicate attribution attempts to one row per click, keeping the latest impression."""
    click_keys = attempts.drop("impression_time", "delay_seconds").columns
    return attempts.groupBy(click_keys).agg(
        F.max("impression_time").alias("impression_time"),
        F.min("delay_seconds").alias("delay_seconds"),
    )
