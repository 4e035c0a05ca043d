"""Event tagging queries for individual taggers and the combined tag set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bidloom.functions.tags import ad_slot_tagger, device_tagger, media_tagger
from bidloom.operators import tagging
from bidloom.operators.execution import repartition_for_parallelism
from bidloom.plans.dataset import Dataset
from bidloom.plans.sql_views import kpis, build_statement


def _session_tags_sql(tag_relation: str) -> str:
    return build_statement(
        f"""
        SELECT sessionid, tag, 1::BIGINT AS weight
        FROM {tag_relation} JOIN stored_events USING (event_number) WHERE tag IS NOT NULL"""
    )


def ad_slot_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each event with its ad slot type, slot name and channel."""
    return tagging.tag_rows(Dataset(spark, data_dir).events(), ad_slot_tagger())


AD_SLOT_TAGS_SQL = _session_tags_sql("slot_tag_rows")


def device_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each event with its operating system, device model, network, carrier, province and city."""
    return tagging.tag_rows(Dataset(spark, data_dir).events(), device_tagger())


DEVICE_TAGS_SQL = _session_tags_sql("device_tag_rows")


def app_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each event with its app name, falling back to the app dictionary if none was logged."""
    dataset = Dataset(spark, data_dir)
    return tagging.app_tags(dataset.events(), dataset.apps())


APP_TAGS_SQL = _session_tags_sql("app_tag_rows")


def keyword_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each event with its content keywords, filtering by length and excluding stop words."""
    dataset = Dataset(spark, data_dir)
    return tagging.keyword_tags(dataset.events(), dataset.stop_words())


KEYWORD_TAGS_SQL = _session_tags_sql("keyword_tag_rows")


def business_area_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each geolocated event with the business areas stored for its geohash."""
    dataset = Dataset(spark, data_dir)
    return tagging.business_area_tags(dataset.events(), dataset.areas())


BUSINESS_AREA_TAGS_SQL = _session_tags_sql("area_tag_rows")


def event_tags_extended(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's full tag set, plus app category and media type from an extra tagger."""
    dataset = Dataset(spark, data_dir)
    return tagging.event_tags(
        repartition_for_parallelism(dataset.events()),
        dataset.tag_dictionaries(),
        [media_tagger()],
    )


EVENT_TAGS_EXTENDED_SQL = _session_tags_sql(
    """(
    FROM all_tag_rows
    UNION SELECT event_number, 'AT' || apptype FROM stored_events WHERE apptype > 0
    UNION SELECT event_number, 'MT' || mediatype FROM stored_events WHERE mediatype > 0)"""
)


def tag_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute delivery KPIs and rates per tag to show which tags are worth targeting."""
    dataset = Dataset(spark, data_dir)
    return tagging.tag_kpis(dataset.events(), dataset.tag_dictionaries())


TAG_KPIS_SQL = build_statement(f"""
    SELECT tag, {kpis()}, wins / nullif(bids, 0) AS win_rate, clicks / nullif(impressions, 0) AS ctr
    FROM all_tag_rows JOIN stored_events USING (event_number) GROUP BY tag""")
