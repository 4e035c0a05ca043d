"""Find and remove the stored data of people who submitted right-to-erasure requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidloom.operators.components import connected_components
from bidloom.operators.history import parse_stored_tags
from bidloom.operators.joins import lookup_join, semi_join
from bidloom.storage.scratch import materialize


def identifiers_to_erase(
    requests: DataFrame, identities: DataFrame, daily_profiles: DataFrame
) -> DataFrame:
    """Return a scratch table of the requested identifiers, uppercased, and all identifiers linked to them.

    Links are followed transitively across the guarded identity map and the aliases in `daily_profiles`.
    Links through blocked identifiers are ignored, so unrelated users who share one are not erased.
    """
    aliases = (
        parse_stored_tags(daily_profiles)
        .filter("weight = 0")
        .selectExpr("user_id AS src", "tag AS dst")
        .distinct()
    )
    links = materialize(aliases, "aliases")
    blocked_ids = materialize(
        identities.filter("blocked").select("identifier"), "blocked"
    )
    for endpoint in ("src", "dst"):
        links = lookup_join(links, blocked_ids.toDF(endpoint), endpoint, "left_anti")
    identity_links = identities.filter("NOT blocked").selectExpr(
        "component AS src", "identifier AS dst"
    )
    components = connected_components(links.unionByName(identity_links)).toDF(
        "identifier", "component"
    )
    requested_ids = materialize(
        requests.select(F.upper("identifier").alias("identifier")).dropna(), "asked"
    )
    matched = materialize(
        semi_join(components, requested_ids, "identifier")
        .select("component")
        .distinct(),
        "leaving",
    )
    linked_ids = lookup_join(components, matched, "component", "left_semi").select(
        "identifier"
    )
    return materialize(linked_ids.union(requested_ids).distinct(), "erased")


def contains_any_identifier(
    identifiers: DataFrame, identities: DataFrame, daily_profiles: DataFrame
) -> bool:
    """Return whether any of the identifiers appears in the identity map or the stored profiles."""
    aliases = parse_stored_tags(daily_profiles).filter("weight = 0").select("tag")
    stored_ids = (
        identities.select("identifier")
        .union(daily_profiles.select("user_id"))
        .union(aliases)
    )
    return not lookup_join(stored_ids, identifiers, "identifier", "left_semi").isEmpty()


def erase_from_profiles(daily_profiles: DataFrame, erased_ids: DataFrame) -> DataFrame:
    """Drop the profile rows of `erased_ids` and remove aliases that reference them from the remaining rows."""
    join_keys = ["user_id", "profile_day"]
    retained = lookup_join(
        daily_profiles, erased_ids.toDF("user_id"), "user_id", "left_anti"
    )
    alias_refs = lookup_join(
        parse_stored_tags(retained).filter("weight = 0"),
        erased_ids.toDF("tag"),
        "tag",
        "left_semi",
    )
    removals = materialize(
        alias_refs.groupBy(join_keys).agg(F.collect_set("piece").alias("unwanted")),
        "mentions",
    )
    retained_entries = F.filter(
        F.split("tags", ","), lambda entry: ~F.array_contains("unwanted", entry)
    )
    tags = F.when(F.col("unwanted").isNull(), F.col("tags")).otherwise(
        F.array_join(retained_entries, ",")
    )
    return lookup_join(retained, removals, join_keys).select(
        *join_keys, tags.alias("tags")
    )
