"""Jobs that build user profiles and merge them across linked identifiers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from bidloom.operators import profiles, rendering
from bidloom.operators.tally import BucketCounter
from bidloom.sinks.files import require_absent, write_text
from bidloom.sources.dictionaries import read_stored_table, read_tag_dictionaries
from bidloom.sources.events import read_events
from bidloom.sources.lines import read_lines
from bidloom.storage.scratch import materialize
from bidloom.storage.store import Store, build_day_partition_filter
from bidloom.tables import PROFILE_DAYS


def user_profiles(
    spark: SparkSession,
    events: str,
    app_dictionary: str,
    stop_words: str,
    output: str,
    area_store: str | None = None,
) -> DataFrame:
    """Write a line of weighted tags for each user; fails if the output exists."""
    require_absent(spark, output)
    dictionaries = read_tag_dictionaries(spark, app_dictionary, stop_words, area_store)
    profiles_df = materialize(
        profiles.user_profiles(read_events(spark, events), dictionaries), "profiles"
    )
    write_text(rendering.profile_lines(profiles_df), output)
    return profiles_df


def unified_profiles(
    spark: SparkSession,
    events: str,
    app_dictionary: str,
    stop_words: str,
    output: str,
    area_store: str | None = None,
) -> DataFrame:
    """Write each person's identifiers and merged tags as text; fails if the output exists."""
    require_absent(spark, output)
    dictionaries = read_tag_dictionaries(spark, app_dictionary, stop_words, area_store)
    merged_df = profiles.unified_profiles(read_events(spark, events), dictionaries)
    profiles_df = materialize(merged_df, "unified-profiles")
    write_text(rendering.unified_profile_lines(profiles_df), output)
    return profiles_df


def daily_profile_store(
    spark: SparkSession,
    events: str,
    app_dictionary: str,
    stop_words: str,
    store: str,
    area_store: str | None = None,
    day: date | None = None,
    initial: str | None = None,
) -> DataFrame:
    """Upsert the profiles for one day, or for all days, into the profile store.

    A new store is initialized from the Parquet export `initial` if given, and is otherwise empty. Only
    day partitions with new profiles are rewritten, and rerunning a day is idempotent.
    """
    target = Store(spark, store)
    if initial and not target.holds(PROFILE_DAYS):
        target.commit(
            replace={PROFILE_DAYS: read_stored_table(spark, initial, PROFILE_DAYS)}
        )
    dictionaries = read_tag_dictionaries(spark, app_dictionary, stop_words, area_store)
    counter = BucketCounter(rendering.CELL_KEYS)
    daily_df = profiles.daily_profiles(
        read_events(spark, events, day), dictionaries, stored=True, tally=counter
    )
    updates_df = materialize(
        rendering.daily_cells(daily_df, tally=counter), "daily-cells"
    )
    existing_df = target.read(PROFILE_DAYS).filter(
        build_day_partition_filter(updates_df, "profile_day")
    )
    unchanged_df = existing_df.join(updates_df, ["user_id", "profile_day"], "left_anti")
    target.commit(replace={PROFILE_DAYS: unchanged_df.unionByName(updates_df)})
    return target.read(PROFILE_DAYS)


def merge_name_tag_records(spark: SparkSession, records: str) -> DataFrame:
    """Merge tab-separated records that share an account name, summing their interest tags."""
    return profiles.merge_name_tag_lines(read_lines(spark, records))
