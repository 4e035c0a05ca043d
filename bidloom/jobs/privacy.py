"""Jobs that handle user data erasure (right to be forgotten) requests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from bidloom.operators.erasure import (
    contains_any_identifier,
    identifiers_to_erase,
    erase_from_profiles,
)
from bidloom.operators.identity import guarded_identity_map
from bidloom.sources.dictionaries import read_stored_table
from bidloom.sources.events import read_events
from bidloom.storage.scratch import scratch_scope
from bidloom.storage.store import Store
from bidloom.tables import (
    GUARDED_IDENTITIES,
    PENDING_ERASURES,
    PROFILE_DAYS,
    UNPURGED_FOLDERS,
)


class ErasureIncomplete(RuntimeError):
    """Raised when data is erased from the current table versions but may remain in older `folders`."""

    def __init__(self, folders: Sequence[str]) -> None:
        super().__init__(
            "\n".join(
                ["erasure incomplete: purge these folders and run again", *folders]
            )
        )
        self.folders = folders


def identity_opt_out(
    spark: SparkSession,
    requests: str,
    identity_store: str,
    profile_store: str,
    initial_events: str | None = None,
    initial_profiles: str | None = None,
) -> DataFrame:
    """Erase the requested users from both stores and return the remaining records.

    `requests` is a Parquet table with an `identifier` column. New stores are initialized from
    `initial_events` and `initial_profiles`. The identity map is updated first, in the same commit as the
    list of erased identifiers, so the next run can resume if the job stops between the two stores.

    Superseded versions written by this run are deleted, but the library never deletes versions from
    earlier runs. If any remain, the job lists them in the identity store's `unpurged_folders` table and
    raises `ErasureIncomplete`. A rerun succeeds once they have been purged.
    """
    if identity_store.rstrip("/") == profile_store.rstrip("/"):
        raise ValueError("the two stores need separate folders")
    identities = Store(spark, identity_store)
    profiles = Store(spark, profile_store)
    with scratch_scope(spark):
        if initial_events and not identities.holds(GUARDED_IDENTITIES):
            initial_map_df = guarded_identity_map(read_events(spark, initial_events))
            identities.commit(replace={GUARDED_IDENTITIES: initial_map_df})
        if initial_profiles and not profiles.holds(PROFILE_DAYS):
            profiles.commit(
                replace={
                    PROFILE_DAYS: read_stored_table(
                        spark, initial_profiles, PROFILE_DAYS
                    )
                }
            )
        _erase_pending(identities, profiles)
        requests_df = spark.read.schema("identifier string").parquet(requests)
        identity_map_df = identities.read(GUARDED_IDENTITIES)
        erasures_df = identifiers_to_erase(
            requests_df, identity_map_df, profiles.read(PROFILE_DAYS)
        )
        if contains_any_identifier(
            erasures_df, identity_map_df, profiles.read(PROFILE_DAYS)
        ):
            remaining_df = identity_map_df.join(erasures_df, "identifier", "left_anti")
            identities.commit(
                replace={
                    GUARDED_IDENTITIES: remaining_df,
                    PENDING_ERASURES: erasures_df,
                }
            )
            _erase_pending(identities, profiles)
    _require_purged(identities, profiles)
    identities_df = identities.read(GUARDED_IDENTITIES).selectExpr(
        "'identity_map'", "identifier", "date(NULL)", "component"
    )
    profiles_df = profiles.read(PROFILE_DAYS).selectExpr("'profiles'", "*")
    return identities_df.union(profiles_df).toDF(
        "store", "identifier", "profile_day", "content"
    )


def _erase_pending(identities: Store, profiles: Store) -> None:
    pending_df = identities.read(PENDING_ERASURES)
    if not pending_df.isEmpty():
        profiles.rewrite(
            PROFILE_DAYS, erase_from_profiles(profiles.read(PROFILE_DAYS), pending_df)
        )
        identities.commit(replace={PENDING_ERASURES: pending_df.limit(0)})


def _require_purged(identities: Store, profiles: Store) -> None:
    unpurged = identities.discard_own(
        GUARDED_IDENTITIES, PENDING_ERASURES
    ) + profiles.discard_own(PROFILE_DAYS)
    if unpurged or not identities.read(UNPURGED_FOLDERS).isEmpty():
        unpurged_df = identities.spark.createDataFrame(
            list(zip(unpurged)), UNPURGED_FOLDERS.schema
        )
        identities.commit(replace={UNPURGED_FOLDERS: unpurged_df})
    if unpurged:
        raise ErasureIncomplete(unpurged)
