"""Jobs for campaign audience segmentation, profiling and expansion."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, timedelta
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidloom.functions.tags import ad_slot_tagger, device_tagger
from bidloom.models import interests
from bidloom.models.recommendations import recommend_apps
from bidloom.operators import anonymity, feeds, hotspots, influence, itemsets, sketches
from bidloom.operators.audiences import SegmentRule, segment_members
from bidloom.operators.identity import identity_map
from bidloom.operators.profiles import sum_weights, user_keywords, with_user
from bidloom.operators.tagging import tag_rows
from bidloom.sinks.files import require_absent, write_parquet, write_text
from bidloom.sources.dictionaries import read_stop_words, read_stored_table
from bidloom.sources.events import read_events
from bidloom.sources.friends import read_friendships, read_people
from bidloom.storage.scratch import materialize, scratch_scope
from bidloom.storage.store import Store
from bidloom.tables import (
    APP_SUMMARIES,
    AUDIENCE_CHANGES,
    AUDIENCE_MEMBERS,
    AUDIENCE_PROGRESS,
    PROFILE_DAYS,
)


def audience_segment_export(
    spark: SparkSession,
    events: str,
    output: str,
    required: Mapping[str, int] | None = None,
    alternatives: Mapping[str, int] | None = None,
    excluded: Mapping[str, int] | None = None,
) -> DataFrame:
    """Export all identifiers of the people whose ad slot and device tags match a segment rule.

    Each rule argument maps tags to minimum weights; see `SegmentRule`. Overwrites any existing export.
    """
    rule = SegmentRule(required or {}, alternatives or {}, excluded or {})
    events_df = read_events(spark, events)
    tagged_df = tag_rows(
        with_user(events_df), ad_slot_tagger(), device_tagger(), keys=["user_id"]
    )
    members_df = segment_members(
        sum_weights(tagged_df, "user_id"), identity_map(events_df), rule
    )
    write_text(members_df.select("identifier"), output, replace=True)
    return members_df


def audience_clusters(
    spark: SparkSession, events: str, stop_words: str, output: str, segments: int = 12
) -> DataFrame:
    """Cluster users by keyword interests, writing to `<output>/members` and `<output>/centres`."""
    require_absent(spark, f"{output}/members", f"{output}/centres")
    keywords_df = _build_keyword_profiles(spark, events, stop_words)
    members_df = write_parquet(
        interests.cluster_users(keywords_df, segments), f"{output}/members"
    )
    write_parquet(
        interests.describe_segments(keywords_df, members_df), f"{output}/centres"
    )
    return members_df


def lookalike_audience(
    spark: SparkSession, events: str, stop_words: str, output: str, known_if: str
) -> DataFrame:
    """Write the IDs of the users most similar to a seed audience.

    The seed audience consists of users with an event matching the SQL condition `known_if`.
    """
    require_absent(spark, output)
    seed_df = with_user(read_events(spark, events).filter(known_if))
    scores_df = interests.lookalike_audience(
        _build_keyword_profiles(spark, events, stop_words), seed_df
    )
    write_text(scores_df.filter("selected").select("user_id"), output)
    return scores_df


def save_app_summaries(spark: SparkSession, events: str, store: str) -> DataFrame:
    """Save daily user sketches for each app, overwriting the days present in the input."""
    target = Store(spark, store)
    target.commit(
        replace={
            APP_SUMMARIES: sketches.daily_app_summaries(read_events(spark, events))
        }
    )
    return target.read(APP_SUMMARIES)


def rolling_app_reach(spark: SparkSession, store: str, days: int = 7) -> DataFrame:
    """Estimate each app's distinct users over a rolling window, reading only the saved sketches."""
    return sketches.rolling_app_reach(Store(spark, store).read(APP_SUMMARIES), days)


def audience_change_feed(
    spark: SparkSession,
    profiles: str,
    store: str,
    window_days: int = 3,
    least_weight: int = 2,
) -> DataFrame:
    """Publish each tag's audience membership changes for unpublished days and return the full feed.

    A user is a member while the tag's total weight over `window_days` is at least `least_weight`.
    Published days are immutable and new days are committed atomically, so a failed run is safe to retry.
    """
    rule = feeds.Membership(window_days, least_weight)
    profiles_df = read_stored_table(spark, profiles, PROFILE_DAYS)
    feed_store = Store(spark, store)
    progress = feed_store.read(AUDIENCE_PROGRESS).first()
    unpublished_df = (
        profiles_df.filter(F.col("profile_day") > progress.published_day)
        if progress
        else profiles_df
    )
    earliest_day, last_day = unpublished_df.agg(
        F.min("profile_day"), F.max("profile_day")
    ).first()
    if last_day:
        first_day = (
            progress.published_day + timedelta(days=1) if progress else earliest_day
        )
        members_df = feed_store.read(AUDIENCE_MEMBERS)
        published_day = F.lit(last_day).alias("published_day")
        with scratch_scope(spark):
            changes_df = materialize(
                feeds.audience_changes(
                    profiles_df, members_df, first_day, last_day, rule
                ),
                "changes",
            )
            state = {
                AUDIENCE_MEMBERS: feeds.replay_changes(members_df, changes_df),
                AUDIENCE_PROGRESS: spark.range(1).select(published_day),
            }
            feed_store.commit(replace=state, append={AUDIENCE_CHANGES: changes_df})
    return feed_store.read(AUDIENCE_CHANGES)


def anonymous_audience_map(
    spark: SparkSession,
    events: str,
    stop_words: str,
    output: str,
    least_persons: int = 5,
) -> DataFrame:
    """Publish a k-anonymous map of audience locations by interest, with k = `least_persons`."""
    require_absent(spark, output)
    events_df = read_events(spark, events)
    stop_words_df = read_stop_words(spark, stop_words)
    with scratch_scope(spark):
        zones_df = anonymity.audience_map(events_df, stop_words_df, least_persons)
        anonymity.validate_k_anonymity(zones_df, least_persons)
        return write_parquet(zones_df, output)


def frequent_interest_segments(
    spark: SparkSession,
    events: str,
    stop_words: str,
    least_persons: int = 5,
    least_share: Fraction = Fraction(1, 500),
) -> DataFrame:
    """Mine frequent itemsets of interest keywords with enough support to be sold as segments."""
    events_df = read_events(spark, events)
    stop_words_df = read_stop_words(spark, stop_words)
    return itemsets.interest_segments(
        events_df, stop_words_df, least_persons, least_share
    )


def location_hotspots(
    spark: SparkSession, events: str, within_m: float = 500, least_persons: int = 5
) -> DataFrame:
    """Find dense spatial clusters of people as candidates for new business areas."""
    return hotspots.location_hotspots(
        read_events(spark, events), within_m, least_persons
    )


def app_recommendations(
    spark: SparkSession, events: str, before: date, apps: int = 10
) -> DataFrame:
    """Recommend new apps to each person for install campaigns, using events prior to `before`."""
    return recommend_apps(read_events(spark, events), before, apps)


def friend_influence(spark: SparkSession, people: str, friendships: str) -> DataFrame:
    """Score each person's influence in the social graph to select seeds for word-of-mouth campaigns."""
    return influence.friend_influence(
        read_people(spark, people), read_friendships(spark, friendships)
    )


def _build_keyword_profiles(
    spark: SparkSession, events: str, stop_words: str
) -> DataFrame:
    keywords_df = user_keywords(
        read_events(spark, events), read_stop_words(spark, stop_words)
    )
    return materialize(keywords_df, "keywords")
