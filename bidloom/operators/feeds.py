"""Daily change feed of audience membership per tag, derived from the stored daily profiles."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bidloom.operators.history import parse_stored_tags

MEMBER_KEYS = ["tag", "user_id"]


@dataclass(frozen=True)
class Membership:
    """A user is in a tag's audience while its rolling weight sum over `window_days` is at least `least_weight`."""

    window_days: int = 3
    least_weight: int = 2

    def __post_init__(self) -> None:
        if min(self.window_days, self.least_weight) < 1:
            raise ValueError("the window and the least weight must be positive")


def audience_changes(
    daily_profiles: DataFrame,
    members: DataFrame,
    first_day: date,
    last_day: date,
    rule: Membership,
) -> DataFrame:
    """Return (change_day, tag, user_id, action, window_weight) per membership change ("add" or "remove").

    `members` is the (tag, user_id) snapshot that buyers have from before `first_day`. Changes are relative
    to it, so they stay consistent even if older profiles were corrected or the rule has changed.

    The rolling sum is evaluated only on days when a weight enters or leaves the window, so the cost
    scales with the profiles, not with the date range or the window length.
    """
    start_day = F.lit(first_day)
    day = F.col("profile_day")
    in_range = daily_profiles.filter(
        day.between(F.date_sub(start_day, rule.window_days - 1), last_day)
    )
    entry_day = F.greatest(day, start_day)
    expiry_day = F.date_add(day, rule.window_days)
    weight = F.col("weight")
    delta = F.stack(F.lit(2), entry_day, weight, expiry_day, -weight).alias(
        "change_day", "step"
    )
    deltas = (
        parse_stored_tags(in_range)
        .filter("weight > 0")
        .select(*MEMBER_KEYS, delta, F.lit(False).alias("was_member"))
    )
    daily_deltas = (
        deltas.filter(F.col("change_day") <= last_day)
        .union(members.select(*MEMBER_KEYS, start_day, F.lit(0), F.lit(True)))
        .repartition(*MEMBER_KEYS)
        .groupBy(*MEMBER_KEYS, "change_day")
        .agg(F.sum("step").alias("step"), F.max("was_member").alias("was_member"))
    )
    member_window = Window.partitionBy(MEMBER_KEYS).orderBy("change_day")
    is_member = F.col("window_weight") >= rule.least_weight
    return (
        daily_deltas.withColumn("window_weight", F.sum("step").over(member_window))
        .withColumn(
            "was_member", F.coalesce(F.lag(is_member).over(member_window), "was_member")
        )
        .filter(is_member != F.col("was_member"))
        .withColumn("action", F.when(is_member, "add").otherwise("remove"))
        .select("change_day", *MEMBER_KEYS, "action", "window_weight")
    )


def replay_changes(members: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply `changes` to a buyer's `members` snapshot and return the resulting (tag, user_id) rows."""
    deltas = changes.selectExpr(*MEMBER_KEYS, "IF(action = 'add', 1, -1) AS vote")
    totals = (
        deltas.union(members.select(*MEMBER_KEYS, F.lit(1)))
        .groupBy(MEMBER_KEYS)
        .agg(F.sum("vote").alias("vote"))
    )
    return totals.filter("vote > 0").select(MEMBER_KEYS)
