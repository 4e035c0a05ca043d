"""Jobs that upsert into the stored dictionaries (lookup tables).

`initial` is a Parquet export used to bootstrap a dictionary that is not in the store yet. Each job
returns the full dictionary with the `action` applied to each entry, and is safe to rerun.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from bidloom.operators.geo import geocoded_cells
from bidloom.operators.upsert import upsert_with_actions
from bidloom.sources.dictionaries import (
    read_app_dictionary,
    read_geo_replies,
    read_stored_table,
)
from bidloom.sources.events import read_events
from bidloom.storage.store import Store, Table
from bidloom.tables import APP_NAMES, BUSINESS_AREAS


def app_dictionary_upsert(
    spark: SparkSession, app_dictionary: str, store: str, initial: str | None = None
) -> DataFrame:
    """Upsert app names from the dictionary file into the store, retaining apps not in the file."""
    updates_df = read_app_dictionary(spark, app_dictionary)
    return _upsert(Store(spark, store), APP_NAMES, updates_df, initial)


def business_area_refresh(
    spark: SparkSession,
    events: str,
    geo_replies: str,
    store: str,
    initial: str | None = None,
) -> DataFrame:
    """Upsert business areas for logged geohash cells from saved geocoder responses, with no API calls."""
    geocoded_df = geocoded_cells(
        read_events(spark, events), read_geo_replies(spark, geo_replies)
    )
    return _upsert(Store(spark, store), BUSINESS_AREAS, geocoded_df, initial)


def _upsert(
    store: Store, table: Table, updates_df: DataFrame, initial: str | None
) -> DataFrame:
    needs_bootstrap = initial is not None and not store.holds(table)
    existing_df = (
        read_stored_table(store.spark, initial, table)
        if needs_bootstrap
        else store.read(table)
    )
    table_with_action = replace(table, schema=f"{table.schema}, action string")
    store.commit(
        replace={table_with_action: upsert_with_actions(existing_df, updates_df)}
    )
    return store.read(table_with_action)
