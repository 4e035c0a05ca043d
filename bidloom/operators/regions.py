"""Backfill missing provinces and cities from other events with the same IP address."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidloom.operators.joins import lookup_join
from bidloom.schema import REGION_COLUMNS, filled

# Channels log a missing region as an empty string or the Chinese word for "unknown".
MISSING_NAMES = ("", "未知")


def address_regions(events: DataFrame) -> DataFrame:
    """(ip, provincename, cityname) where more than half of an address's complete events agree."""
    region_counts = (
        events.filter(_is_complete() & (F.col("ip") != ""))
        .groupBy("ip", *REGION_COLUMNS)
        .count()
    )
    top_region = F.max(F.struct("count", *REGION_COLUMNS)).alias("top")
    candidates = region_counts.groupBy("ip").agg(
        top_region, F.sum("count").alias("all")
    )
    return candidates.filter("2 * top.count > all").select(
        "ip", "top.provincename", "top.cityname"
    )


def backfill_regions(events: DataFrame, regions: DataFrame) -> DataFrame:
    """Backfill event regions from `address_regions` and add a `status` column.

    The status is `logged` for a complete region and `filled` for a backfilled one. It is `unknown` if
    the IP has no region, or its region conflicts with a logged name. Only incomplete events are joined.
    """
    region_lookup = regions.select("ip", F.struct(*REGION_COLUMNS).alias("listed"))
    match_conditions = [
        _is_missing(name) | (F.col(name) == F.col("listed")[name])
        for name in REGION_COLUMNS
    ]
    can_backfill = (
        F.col("listed").isNotNull() & match_conditions[0] & match_conditions[1]
    )
    region_exprs = {
        name: F.when(can_backfill, F.col("listed")[name]).otherwise(filled(name))
        for name in REGION_COLUMNS
    }
    backfilled_events = lookup_join(
        events.filter(~_is_complete()), region_lookup, "ip"
    ).withColumns(
        {**region_exprs, "status": F.when(can_backfill, "filled").otherwise("unknown")}
    )
    complete_events = events.filter(_is_complete()).withColumn(
        "status", F.lit("logged")
    )
    return complete_events.unionByName(backfilled_events.drop("listed"))


def _is_missing(col_name: str) -> Column:
    return F.coalesce(col_name, F.lit("")).isin(*MISSING_NAMES)


def _is_complete() -> Column:
    return ~_is_missing("provincename") & ~_is_missing("cityname")
