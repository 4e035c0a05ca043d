"""Append-only storage for the identity map.

Each identifier is written once, with its component's label at that time. When components merge, a
second, much smaller table records the label changes, so member rows never need updating.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from bidloom.operators.identity import identity_changes, identity_map, relabel
from bidloom.storage.store import Store
from bidloom.tables import IDENTITY_MEMBERS, IDENTITY_MERGES


def read_identity_map(store: Store) -> DataFrame:
    """Return the current (identifier, component) rows."""
    return relabel(store.read(IDENTITY_MEMBERS), store.read(IDENTITY_MERGES))


def add_to_identity_map(
    store: Store, events: DataFrame, batch: int | None = None
) -> None:
    """Merge the events' identifiers and links into the identity map in a single commit."""
    if store.holds(IDENTITY_MEMBERS):
        members, merges = identity_changes(
            store.read(IDENTITY_MEMBERS), store.read(IDENTITY_MERGES), events
        )
        store.commit(
            append={IDENTITY_MEMBERS: members, IDENTITY_MERGES: merges}, batch=batch
        )
    else:
        store.commit(
            append={IDENTITY_MEMBERS: identity_map(events).toDF("identifier", "label")},
            batch=batch,
        )
    store.compact(IDENTITY_MEMBERS)
    store.compact(IDENTITY_MERGES)
