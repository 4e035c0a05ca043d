"""User activity: sessionization into visits, and cohort retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bidloom.functions.times import (
    elapsed_seconds,
    event_day,
    request_time,
    seconds_between,
)
from bidloom.operators.execution import compute_once
from bidloom.operators.profiles import with_user

VISIT_GAP_SECONDS = 1800


def user_visits(events: DataFrame, gap_seconds: int = VISIT_GAP_SECONDS) -> DataFrame:
    """Sessionize events into (user_id, began, ended, events) visits, split by gaps over `gap_seconds`.

    Events are pre-aggregated into time buckets of `gap_seconds`, which cannot span two visits. Only
    buckets are sorted, so even a placeholder user has at most 48 rows a day to sort by default.
    """
    timestamped = compute_once(with_user(events), time=request_time()).filter(
        "time IS NOT NULL"
    )
    bucket = F.floor(elapsed_seconds(F.col("time")) / gap_seconds)
    buckets = timestamped.groupBy("user_id", bucket.alias("slot")).agg(
        F.min("time").alias("began"),
        F.max("time").alias("ended"),
        F.count("*").alias("events"),
    )
    user_window = Window.partitionBy("user_id").orderBy("slot")
    idle_seconds = seconds_between(F.lag("ended").over(user_window), F.col("began"))
    return (
        buckets.withColumn("after_pause", idle_seconds > gap_seconds)
        .withColumn("visit", F.count_if("after_pause").over(user_window))
        .groupBy("user_id", "visit")
        .agg(
            F.min("began").alias("began"),
            F.max("ended").alias("ended"),
            F.sum("events").alias("events"),
        )
        .drop("visit")
    )


def retention(events: DataFrame) -> DataFrame:
    """Compute day-N retention for each cohort of users first seen on the same day."""
    dated = compute_once(with_user(events), day=event_day()).filter("day IS NOT NULL")
    cohorts = (
        dated.select("user_id", "day")
        .distinct()
        .withColumn("first_day", F.min("day").over(Window.partitionBy("user_id")))
        .groupBy("first_day", F.datediff("day", "first_day").alias("days_later"))
        .agg(F.count("*").alias("users"))
    )
    cohort_size = F.max("users").over(Window.partitionBy("first_day"))
    return cohorts.withColumn("share", F.col("users") / cohort_size)
