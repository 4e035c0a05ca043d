"""Approximate queries and ML models. These have no SQL equivalent, so tests check their accuracy instead."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from bidloom.jobs import audiences, campaigns, models
from bidloom.models import device_links, invalid_traffic
from bidloom.operators import sketches
from bidloom.plans.dataset import Dataset

HOLDOUT_FROM = date(2026, 3, 12)


def approx_region_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users per city, per province and overall."""
    return sketches.region_reach(Dataset(spark, data_dir).events())


def approx_rolling_app_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each app's distinct users over the trailing seven days from saved daily summaries."""
    dataset = Dataset(spark, data_dir)
    store_path = dataset.output()
    audiences.save_app_summaries(spark, dataset.path("ad_events"), store_path)
    return audiences.rolling_app_reach(spark, store_path)


def approx_win_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate clearing-price quantiles per channel and ad slot type."""
    return sketches.win_price_quantiles(Dataset(spark, data_dir).events())


def approx_frequent_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter identifiers that account for at least 0.5% of identified traffic."""
    return sketches.frequent_identifiers(Dataset(spark, data_dir).events())


def click_probability_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the click probability of each holdout impression with a model trained on earlier days."""
    dataset = Dataset(spark, data_dir)
    return models.train_model(
        spark, dataset.path("ad_events"), dataset.output(), "click", HOLDOUT_FROM
    )


def win_probability_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the win probability of each holdout bid with a model trained on earlier auctions."""
    dataset = Dataset(spark, data_dir)
    return models.train_model(
        spark, dataset.path("ad_events"), dataset.output(), "win", HOLDOUT_FROM
    )


def audience_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into 12 segments by keyword interests."""
    dataset = Dataset(spark, data_dir)
    return audiences.audience_clusters(
        spark, *dataset.paths("ad_events", "stop_words"), dataset.output()
    )


def lookalike_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lookalike users by keyword interests, using app category 2's users as the seed audience."""
    dataset = Dataset(spark, data_dir)
    input_paths = dataset.paths("ad_events", "stop_words")
    return audiences.lookalike_audience(
        spark, *input_paths, dataset.output(), known_if="apptype = 2"
    )


def probable_device_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find separate identities that probably belong to the same person."""
    return device_links.find_probable_links(Dataset(spark, data_dir).events())


def invalid_traffic_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each device and app for bot or device-farm traffic."""
    return invalid_traffic.invalid_traffic_scores(Dataset(spark, data_dir).events())


def ad_inventory_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual hourly ad requests per channel and slot type for four holdout days."""
    return campaigns.ad_inventory_forecast(
        spark, Dataset(spark, data_dir).path("ad_events"), HOLDOUT_FROM
    )


def app_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top ten new apps for each person, based on the days before the holdout period."""
    return audiences.app_recommendations(
        spark, Dataset(spark, data_dir).path("ad_events"), HOLDOUT_FROM
    )


def friend_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each person's PageRank in the friend graph to a tolerance of 0.001."""
    return audiences.friend_influence(
        spark, *Dataset(spark, data_dir).paths("people", "friendships")
    )
