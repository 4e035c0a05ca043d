"""Views over stored daily profiles: rows of (user_id, profile_day, tags), one per user and day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidloom.operators.components import connected_components
from bidloom.operators.profiles import merge_by_component, sum_weights

HALF_LIFE_DAYS = 7


def parse_stored_tags(daily_profiles: DataFrame) -> DataFrame:
    """Return (user_id, profile_day, piece, tag, weight) for each well-formed `tag:weight` entry."""
    entries = daily_profiles.select(
        "user_id", "profile_day", F.explode(F.split("tags", ",")).alias("piece")
    )
    entry = F.col("piece")
    weight_str = F.substring_index(entry, ":", -1)
    return entries.filter(
        entry.contains(":") & weight_str.rlike(r"^[0-9]{1,9}\z")
    ).select(
        "user_id",
        "profile_day",
        "piece",
        F.left(entry, F.length(entry) - F.length(weight_str) - 1).alias("tag"),
        weight_str.try_cast("long").alias("weight"),
    )


def wide_history(daily_profiles: DataFrame) -> DataFrame:
    """Return one row per user, with a (label, tags) struct for each stored day in chronological order."""
    label = F.concat(
        F.lit("day"), F.replace(F.col("profile_day").cast("string"), F.lit("-"))
    )
    return daily_profiles.groupBy("user_id").agg(
        F.min("profile_day").alias("first_day"),
        F.max("profile_day").alias("last_day"),
        F.sort_array(F.collect_list(F.struct(label.alias("label"), "tags"))).alias(
            "cells"
        ),
    )


def decayed_profiles(
    daily_profiles: DataFrame, half_life_days: float = HALF_LIFE_DAYS
) -> DataFrame:
    """Build long-term profiles, where `faded_weight` is the sum of weights with exponential time decay.

    A user has at most one row per day, so the compact tag strings are shuffled by user once, and both
    aggregations then run without shuffling the far more numerous exploded tag rows.
    """
    latest_day = daily_profiles.select(F.max("profile_day")).scalar()
    decay_factor = F.pow(0.5, F.datediff(latest_day, "profile_day") / half_life_days)
    daily_weights = sum_weights(
        parse_stored_tags(daily_profiles.repartition("user_id")),
        "user_id",
        "profile_day",
    )
    return daily_weights.groupBy("user_id", "tag").agg(
        F.sum("weight").alias("weight"),
        F.count("*").alias("days"),
        F.max("profile_day").alias("last_day"),
        F.sum(F.col("weight") * decay_factor).alias("faded_weight"),
    )


def unified_history(daily_profiles: DataFrame) -> DataFrame:
    """Merge the profiles of linked identifiers across all days. A tag with weight 0 is an alias of its user."""
    entries = parse_stored_tags(daily_profiles)
    aliases = entries.filter("weight = 0").selectExpr("user_id AS src", "tag AS dst")
    links = aliases.union(daily_profiles.select("user_id", "user_id"))
    weights = sum_weights(entries.filter("weight > 0"), "user_id")
    return merge_by_component(weights, connected_components(links), "id")
