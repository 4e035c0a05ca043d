"""Identity resolution: group the device identifiers that belong to the same person.

Identifiers on the same event are linked, and links are transitive. An identity map has one
(identifier, component) row per identifier, where `component` is the smallest identifier in its
connected component.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bidloom.functions.identifiers import (
    IDENTIFIER_FIELDS,
    IDENTIFIER_PREFIXES,
    RAW_IDENTIFIER_FIELDS,
    has_identifier,
    identifier_kind,
    identifier_sql,
    identifiers,
)
from bidloom.operators.components import connected_components
from bidloom.operators.execution import compute_once, repartition_for_parallelism
from bidloom.operators.joins import lookup_join, semi_join
from bidloom.schema import filled
from bidloom.storage.scratch import materialize

MAX_FANOUT = 5

# Takes the high-fanout identifiers and returns those that are exempt from blocking.
Exemption = Callable[[DataFrame], DataFrame]


class Resolution(NamedTuple):
    """Events with an `identity` column, and the underlying (identifier, identity) mapping."""

    events: DataFrame
    members: DataFrame


def event_identifiers(events: DataFrame) -> DataFrame:
    """Return (sessionid, user_id, identifiers) for each event that has an identifier."""
    identified = events.filter(has_identifier()).select(
        filled("sessionid"), identifiers().alias("identifiers")
    )
    return identified.selectExpr(
        "sessionid", "identifiers[0] AS user_id", "identifiers"
    )


def identifier_lists(events: DataFrame) -> DataFrame:
    """Return (identifiers, events) for each distinct combination of identifier values.

    A device logs the same few combinations repeatedly, so graph operations start from this aggregate.
    """
    combinations = events.filter(has_identifier()).groupBy(*IDENTIFIER_FIELDS).count()
    return combinations.select(
        identifiers().alias("identifiers"), F.col("count").alias("events")
    )


def identity_edges(events: DataFrame) -> DataFrame:
    """Return the distinct edges from each event's first identifier to all of its identifiers."""
    return _links_from_lists(identifier_lists(events), hub="identifiers[0]").distinct()


def identity_map(events: DataFrame) -> DataFrame:
    """Build the identity map for the events as a scratch table."""
    return identity_map_from_lists(identifier_lists(events))


def identity_map_from_lists(id_lists: DataFrame, stored: bool = False) -> DataFrame:
    """Build the identity map from the output of `identifier_lists` as a scratch table.

    Set `stored` if the lists are already materialized, so that edges are read directly from them
    instead of from an exploded copy.
    """
    return connected_components(_links_from_lists(id_lists), stored=stored).toDF(
        "identifier", "component"
    )


def identity_map_with_digests(events: DataFrame) -> DataFrame:
    """Build an identity map that also links each raw identifier to its logged digests."""
    digest_edges = (
        hashed_links(events).filter("NOT seen_together").select("raw_id", "hashed_id")
    )
    edges = _links_from_lists(identifier_lists(events)).union(digest_edges)
    return connected_components(edges).toDF("identifier", "component")


def identity_changes(
    members: DataFrame, merges: DataFrame, events: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the (identifier, label) members and (label, component) merges to append for new events.

    The events are resolved in isolation, and their components are then connected to the existing
    components they overlap. `members` is therefore scanned once, as a lookup, and stays out of the
    graph iterations.
    """
    batch_map = identity_map(events).toDF("identifier", "group")
    matched_members = materialize(
        semi_join(members, batch_map.select("identifier"), "identifier"), "sighted"
    )
    overlaps = relabel(matched_members, merges).join(batch_map, "identifier")
    edges = materialize(
        overlaps.selectExpr("group AS src", "component AS dst").distinct(), "overlaps"
    )
    label_updates = (
        connected_components(edges)
        .toDF("label", "component")
        .filter("label != component")
    )

    new_members = batch_map.toDF("identifier", "label").join(
        matched_members, "identifier", "left_anti"
    )
    new_merges = label_updates.join(
        edges.selectExpr("dst AS label"), "label", "left_semi"
    )
    # Repoint earlier merges whose target has now been merged too, so merge chains never form.
    updated_merges = lookup_join(
        merges.toDF("earlier", "label"), label_updates, "label", "inner"
    ).drop("label")
    return relabel(new_members, label_updates).toDF(
        "identifier", "label"
    ), new_merges.union(updated_merges)


def relabel(members: DataFrame, merges: DataFrame) -> DataFrame:
    """Apply (label, component) merges to (identifier, label) rows and return the identity map."""
    merged = lookup_join(members, merges, "label")
    return merged.selectExpr("identifier", "coalesce(component, label) AS component")


def latest_merges(entries: DataFrame) -> DataFrame:
    """Return the latest merge for each label. Component IDs only decrease, so the minimum is the latest."""
    return entries.groupBy("label").agg(F.min("component").alias("component"))


def compare_maps(old_map: DataFrame, new_map: DataFrame) -> DataFrame:
    """Return each identifier in the new map with both components and a `status`: new, moved or same."""
    return new_map.join(
        old_map.toDF("identifier", "old_component"), "identifier", "left"
    ).selectExpr(
        "identifier",
        "old_component",
        "component",
        """CASE WHEN old_component IS NULL THEN 'new'
                WHEN old_component != component THEN 'moved'
                ELSE 'same' END AS status""",
    )


def high_fanout_identifiers(events: DataFrame, min_fanout: int = 2) -> DataFrame:
    """Find identifiers that co-occur with several others of one kind, such as a MAC with three IMEIs.

    `fanout` is the maximum number of distinct co-occurring identifiers of any one kind, `companions`
    is the total across all kinds, and `events` is the number of events that contain the identifier.
    """
    return _fanouts(identifier_lists(events)).filter(F.col("fanout") >= min_fanout)


def guarded_identity_map(events: DataFrame, max_fanout: int = MAX_FANOUT) -> DataFrame:
    """Build an identity map with high-fanout identifiers flagged as `blocked` and excluded from linking."""
    blocked, edges = _guarded_links(events, max_fanout)
    unblocked = connected_components(edges).selectExpr(
        "vertex AS identifier", "false AS blocked", "component"
    )
    return unblocked.union(blocked.selectExpr("identifier", "true", "identifier"))


def resolve_guarded(
    events: DataFrame, max_fanout: int = MAX_FANOUT, exempt: Exemption | None = None
) -> Resolution:
    """Add each event's component in the guarded map as `identity`, or null if it has no unblocked ID."""
    _, edges = _guarded_links(events, max_fanout, exempt)
    labels = connected_components(edges).toDF("src", "identity")
    list_identities = lookup_join(edges.filter("src = dst"), labels, "src").select(
        "identifiers", "identity"
    )
    identities = materialize(list_identities.distinct(), "identities")
    events_with_ids = compute_once(
        repartition_for_parallelism(events), identifiers=identifiers()
    )
    resolved = lookup_join(events_with_ids, identities, "identifiers").drop(
        "identifiers"
    )
    return Resolution(resolved, labels.toDF("identifier", "identity"))


def hashed_links(events: DataFrame) -> DataFrame:
    """Match raw identifiers to logged MD5 and SHA-1 digests of their upper- or lower-case form.

    `seen_together` is true if any event contains both; otherwise only the hash match links them.
    """
    pair_structs_sql = ", ".join(
        f"named_struct('raw', {identifier_sql(raw_field)}, 'hashed', {identifier_sql(raw_field + algorithm)}, "
        f"'digest', '{algorithm}', 'prefix', '{IDENTIFIER_PREFIXES[raw_field + algorithm]}')"
        for raw_field in RAW_IDENTIFIER_FIELDS
        for algorithm in ("md5", "sha1")
    )
    combinations = events.filter(has_identifier()).select(*IDENTIFIER_FIELDS).distinct()
    pairs = combinations.selectExpr(f"inline(array({pair_structs_sql}))").filter(
        "coalesce(raw, hashed) IS NOT NULL"
    )
    distinct_pairs = materialize(pairs.distinct(), "sightings")

    raw_value = F.expr("substr(raw, instr(raw, ':') + 1)")
    digests = [
        F.when(F.col("digest") == "md5", F.md5(case_variant)).otherwise(
            F.sha1(case_variant)
        )
        for case_variant in (raw_value, F.lower(raw_value))
    ]
    candidates = (
        distinct_pairs.filter("raw IS NOT NULL")
        .select("*", F.explode(F.array_distinct(F.array(*digests))).alias("hex"))
        .withColumn("hashed_id", F.concat("prefix", F.upper("hex")))
        .groupBy(F.col("raw").alias("raw_id"), "hashed_id")
        .agg(F.expr("bool_or(hashed <=> hashed_id) AS seen_together"))
    )
    logged_hashes = distinct_pairs.selectExpr("hashed AS hashed_id").distinct()
    return candidates.join(logged_hashes, "hashed_id", "left_semi").select(
        candidates.columns
    )


def _links_from_lists(
    id_lists: DataFrame, hub: str = "array_min(identifiers)"
) -> DataFrame:
    """Build edges from each list's `hub` to all of its identifiers.

    Using the smallest identifier as the hub lets a list contract in a single level.
    """
    # Lists are never empty, but a plain `explode` would make Spark check that for every event.
    return id_lists.withColumn("src", F.expr(hub)).selectExpr(
        "src", "explode_outer(identifiers) AS dst"
    )


def _guarded_links(
    events: DataFrame, max_fanout: int, exempt: Exemption | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return the blocked identifiers, and (identifiers, src, dst) edges among each list's unblocked ones."""
    indexed_lists = identifier_lists(events).withColumn(
        "list", F.monotonically_increasing_id()
    )
    id_lists = materialize(indexed_lists, "identifier-lists")
    high_fanout = _fanouts(id_lists).filter(F.col("fanout") > max_fanout)
    blocked = materialize(high_fanout.select("identifier"), "blocked")
    if exempt:
        blocked = materialize(
            blocked.join(exempt(blocked), "identifier", "left_anti"), "blocked"
        )
    entries = id_lists.withColumn("identifier", F.explode_outer("identifiers"))
    hub = F.min("identifier").over(Window.partitionBy("list"))
    unblocked = lookup_join(entries, blocked, "identifier", "left_anti")
    return blocked, unblocked.select(
        "identifiers", hub.alias("src"), F.col("identifier").alias("dst")
    )


def _fanouts(id_lists: DataFrame) -> DataFrame:
    # A list has at most 15 identifiers, which bounds the double explode. Self-pairs supply the event count.
    is_self_pair = F.col("companion") == F.col("identifier")
    return (
        id_lists.withColumn("identifier", F.explode_outer("identifiers"))
        .withColumn("companion", F.explode_outer("identifiers"))
        .groupBy("identifier", "companion")
        .agg(F.sum("events").alias("events"))
        .groupBy("identifier", identifier_kind(F.col("companion")))
        .agg(
            F.count_if(~is_self_pair).alias("companions"),
            F.sum(F.when(is_self_pair, F.col("events"))).alias("events"),
        )
        .groupBy("identifier")
        .agg(
            F.max("companions").alias("fanout"),
            F.sum("companions").alias("companions"),
            F.sum("events").alias("events"),
        )
    )
