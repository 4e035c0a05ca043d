"""Jobs for campaign booking, planning and analysis."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from bidloom.models.inventory import forecast_inventory
from bidloom.operators import campaigns, market, touches
from bidloom.sources.dictionaries import read_tag_dictionaries
from bidloom.sources.events import read_events


def ad_inventory_forecast(
    spark: SparkSession, events: str, first_day: date, hours: int = 96
) -> DataFrame:
    """Forecast hourly ad requests by channel and slot type, using history before `first_day`."""
    return forecast_inventory(read_events(spark, events), first_day, hours)


def media_plan_by_reach(spark: SparkSession, events: str, steps: int = 10) -> DataFrame:
    """Build a media plan per province by greedily selecting the apps with the most incremental reach."""
    return campaigns.media_plan(read_events(spark, events), steps)


def frequency_cap_excess(
    spark: SparkSession, events: str, caps: Sequence[int]
) -> DataFrame:
    """Measure each ad's impressions and spend in excess of daily per-person frequency caps."""
    return campaigns.frequency_cap_excess(read_events(spark, events), caps)


def advertiser_audience_insights(
    spark: SparkSession,
    events: str,
    app_dictionary: str,
    stop_words: str,
    tags: int = 20,
) -> DataFrame:
    """Report the most over-represented tags among the people who click each advertiser's ads."""
    dictionaries = read_tag_dictionaries(spark, app_dictionary, stop_words)
    return campaigns.audience_insights(read_events(spark, events), dictionaries, tags)


def ad_fatigue(spark: SparkSession, events: str, exposures: int = 5) -> DataFrame:
    """Report each ad's click-through rate at a person's first, second and later exposures."""
    return campaigns.ad_fatigue(read_events(spark, events), exposures)


def multi_touch_attribution(
    spark: SparkSession, events: str, look_back_hours: int = 168
) -> DataFrame:
    """Attribute each click across the channels and apps that served the advertiser's ads to that person."""
    return touches.compute_attribution_credits(
        read_events(spark, events), timedelta(hours=look_back_hours)
    )


def bid_landscape(spark: SparkSession, events: str, price_step: int = 500) -> DataFrame:
    """Estimate win probability by channel and bid price from won and lost bids."""
    return market.bid_landscape(read_events(spark, events), price_step)


def channel_traffic_alerts(spark: SparkSession, events: str) -> DataFrame:
    """Flag hours when a channel's traffic is far above or below the level expected from other channels."""
    return market.channel_traffic_alerts(read_events(spark, events))
