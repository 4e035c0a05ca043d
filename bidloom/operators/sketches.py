"""Approximate aggregations that use fixed-size sketches to avoid shuffling every user or price."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bidloom.functions.identifiers import has_identifier, identifiers
from bidloom.functions.kpis import WIN
from bidloom.functions.times import event_day
from bidloom.operators.execution import compute_once
from bidloom.operators.joins import lookup_join
from bidloom.operators.profiles import with_user
from bidloom.operators.reports import roll_up_regions
from bidloom.schema import REGION_COLUMNS, filled
from bidloom.storage.scratch import materialize

# A HyperLogLog sketch of 2^13 registers takes at most 8 KB and has a standard error near 1.1%.
SKETCH_BITS = 13
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
COUNTER_BUCKETS = 16_384


def region_reach(events: DataFrame) -> DataFrame:
    """Count events and estimate distinct users per city, per province and overall."""
    approx_users = F.hll_sketch_estimate(F.hll_union_agg("users")).alias("users")
    return roll_up_regions(
        _summarize(events, *REGION_COLUMNS),
        F.sum("events").alias("events"),
        approx_users,
    )


def daily_app_summaries(events: DataFrame) -> DataFrame:
    """Return (appid, event_day, events, users), where `users` is an HLL sketch that can be saved and merged."""
    dated_events = compute_once(events.filter("appid != ''"), event_day=event_day())
    return _summarize(
        dated_events.filter("event_day IS NOT NULL"), "appid", "event_day"
    )


def rolling_app_reach(summaries: DataFrame, days: int = 7) -> DataFrame:
    """Estimate each app's distinct users over the `days` calendar days ending on each summarized day."""
    window = Window.partitionBy("appid").orderBy(F.unix_date("event_day"))
    rolling_sketch = F.hll_union_agg("users").over(window.rangeBetween(1 - days, 0))
    approx_users = F.hll_sketch_estimate(rolling_sketch).alias(f"users_{days}d")
    return summaries.select("appid", "event_day", "events", approx_users)


def win_price_quantiles(events: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile clearing price per channel and ad slot type."""
    price = filled("winprice")
    quantiles = F.percentile_approx(price, [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        events.filter(F.expr(WIN) & ~F.isnan(price))
        .groupBy(filled("adplatformproviderid"), filled("adspacetype"))
        .agg(F.count("*").alias("wins"), quantiles.alias("q"))
        .selectExpr("* EXCEPT (q)", "q[0] AS p50", "q[1] AS p90", "q[2] AS p99")
    )


def frequent_identifiers(events: DataFrame, one_in: int = 200) -> DataFrame:
    """Find heavy hitters: identifiers that occur in at least 1 / `one_in` of the identified events.

    The first pass counts into a fixed number of hash buckets. A frequent identifier must be in a
    frequent bucket, so the second pass computes exact counts only for identifiers in those buckets.
    """
    occurrences = (
        events.filter(has_identifier())
        .select(F.posexplode(identifiers()).alias("position", "identifier"))
        .withColumn("bucket", F.pmod(F.xxhash64("identifier"), F.lit(COUNTER_BUCKETS)))
    )
    bucket_counts = occurrences.groupBy("bucket").agg(
        F.count("*").alias("events"), F.expr("count_if(position = 0) AS firsts")
    )
    buckets = materialize(bucket_counts, "buckets")
    total_events = buckets.agg(F.sum("firsts")).first()[0] or 0
    is_frequent = F.col("events") * one_in >= total_events
    return (
        lookup_join(occurrences, buckets.filter(is_frequent), "bucket", "left_semi")
        .groupBy("identifier")
        .agg(
            F.count("*").alias("events"),
            F.lit(total_events).cast("long").alias("total_events"),
        )
        .filter(is_frequent)
    )


def _summarize(events: DataFrame, *dimensions: str) -> DataFrame:
    sketch = F.hll_sketch_agg("user_id", SKETCH_BITS)
    grouped = with_user(events).groupBy(*map(filled, dimensions))
    return grouped.agg(F.count("*").alias("events"), sketch.alias("users"))
