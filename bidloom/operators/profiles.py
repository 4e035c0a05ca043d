"""Profiles: weighted tags per user, per day and per person.

Profiles are stored as (user_id, tag, weight) rows rather than a map per user, because a placeholder
identifier can account for a large share of all tags. Unified profiles are stored as
(component, kind, item, weight) rows: one per member of a connected component and one per tag.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidloom.functions.identifiers import (
    IDENTIFIER_FIELDS,
    has_identifier,
    identifier_sql,
    user_id,
)
from bidloom.functions.numbers import parse_number_sql
from bidloom.functions.times import event_day
from bidloom.operators.components import connected_components
from bidloom.operators.execution import compute_once, repartition_for_parallelism
from bidloom.operators.identity import identifier_lists, identity_map_from_lists
from bidloom.operators.joins import lookup_join
from bidloom.operators.tagging import TagDictionaries, aggregate_tags, keyword_tags
from bidloom.operators.tally import BucketCounter
from bidloom.schema import INT
from bidloom.storage.scratch import materialize


def sum_weights(df: DataFrame, *keys: str) -> DataFrame:
    """Sum tag weights by key and tag."""
    return df.groupBy(*keys, "tag").agg(F.sum("weight").alias("weight"))


def with_user(events: DataFrame) -> DataFrame:
    """Filter to events with an identifier and add the first identifier as `user_id`."""
    return compute_once(events.filter(has_identifier()), user_id=user_id())


def user_tags(
    events: DataFrame,
    dictionaries: TagDictionaries,
    extra_taggers: Sequence[Column] = (),
) -> DataFrame:
    """Count events per user and tag."""
    return _tag_weights(
        with_user(repartition_for_parallelism(events)),
        dictionaries,
        ["user_id"],
        extra_taggers,
    )


def user_keywords(events: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Compute `user_tags` for keyword tags only."""
    return sum_weights(
        keyword_tags(with_user(events), stop_words, keys=["user_id"]), "user_id"
    )


def user_profiles(
    events: DataFrame,
    dictionaries: TagDictionaries,
    extra_taggers: Sequence[Column] = (),
    within: Sequence[str] = (),
    stored: bool = False,
    tally: BucketCounter | None = None,
) -> DataFrame:
    """Return `user_tags` plus each user's other identifiers as zero-weight tags.

    `within` lists additional grouping columns, such as a day; each user gets one profile per group.
    If `stored` is set, the result is materialized in scratch tables, whose rows `tally` can count.
    """
    aliases = [
        F.expr(f"nullif({identifier_sql(name)}, user_id)")
        for name in IDENTIFIER_FIELDS[1:]
    ]
    keys = ["user_id", *within]
    return _tag_weights(
        with_user(repartition_for_parallelism(events)),
        dictionaries,
        keys,
        extra_taggers,
        aliases,
        stored,
        tally,
    )


def daily_profiles(
    events: DataFrame,
    dictionaries: TagDictionaries,
    stored: bool = False,
    tally: BucketCounter | None = None,
) -> DataFrame:
    """Compute `user_profiles` per `profile_day`, skipping events without a valid day."""
    dated_events = compute_once(events, profile_day=event_day()).filter(
        "profile_day IS NOT NULL"
    )
    return user_profiles(
        dated_events, dictionaries, within=["profile_day"], stored=stored, tally=tally
    )


def unified_profiles(events: DataFrame, dictionaries: TagDictionaries) -> DataFrame:
    """Build one profile per person, with linked identifiers and tag weights summed over their events.

    Tags are excluded from the graph computation. Events are joined to the completed identity map
    first, so the many tag rows they produce are shuffled only once.
    """
    labelled_events, identity_map = with_person(
        repartition_for_parallelism(events), events
    )
    return _build_unified_profiles(
        identity_map, "id", person_tags(labelled_events, dictionaries)
    )


def with_person(
    events: DataFrame, all_events: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the identified `events` with their `component`, and the identity map that assigns it.

    The map is built from `all_events`. Its per-user event counts are reused to detect hot keys
    without an extra scan.
    """
    id_lists = materialize(identifier_lists(all_events), "identifier-lists")
    identity_map = identity_map_from_lists(id_lists, stored=True).toDF(
        "user_id", "component"
    )
    event_counts = id_lists.selectExpr("identifiers[0] AS user_id", "events AS count")
    return (
        lookup_join(
            with_user(events), identity_map, "user_id", key_counts=event_counts
        ),
        identity_map,
    )


def person_keywords(labelled_events: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Return distinct (component, tag) keyword rows for events labelled with a `component`."""
    return (
        keyword_tags(labelled_events, stop_words, keys=["component"])
        .select("component", "tag")
        .distinct()
    )


def person_tags(
    labelled_events: DataFrame,
    dictionaries: TagDictionaries,
    marks: Sequence[Column] = (),
) -> DataFrame:
    """Aggregate labelled events into (component, tag, weight) rows, adding `marks` as zero-weight tags."""
    return _tag_weights(labelled_events, dictionaries, ["component"], marks=marks)


def unify_profiles(profiles: DataFrame) -> DataFrame:
    """Build `unified_profiles` from stored `user_profiles`, using zero-weight tags as graph edges."""
    edges = profiles.selectExpr(
        "user_id AS src", "IF(weight = 0, tag, user_id) AS dst"
    ).distinct()
    return merge_by_component(
        profiles.filter("weight > 0"), connected_components(edges), "id"
    )


def merge_by_component(
    weights: DataFrame, component_map: DataFrame, member_kind: str
) -> DataFrame:
    """Build unified profiles from (member, tag, weight) rows and a (member, component) mapping."""
    component_map = component_map.toDF("member", "component")
    labelled_weights = lookup_join(
        weights.toDF("member", "tag", "weight"),
        component_map,
        "member",
        costly_facts=True,
    )
    return _build_unified_profiles(
        component_map, member_kind, sum_weights(labelled_weights, "component")
    )


def merge_name_tag_lines(lines: DataFrame) -> DataFrame:
    """Build unified profiles from tab-separated lines of account names and `tag:weight` tokens.

    Names on the same line are linked. Lines without a name and tokens with an invalid weight are skipped.
    """
    tokenized = compute_once(lines, tokens=F.split("line", "\t"))
    names = F.filter("tokens", lambda token: (token != "") & ~token.contains(":"))
    records = compute_once(tokenized, names=names).filter("size(names) > 0")
    parsed_tags = (
        records.selectExpr("names[0] AS name", "explode(tokens) AS token")
        .filter("contains(token, ':')")
        .selectExpr("name", "split(token, ':') AS pieces")
        .selectExpr(
            "name",
            "pieces[0] AS tag",
            f"{parse_number_sql('get(pieces, 1)', INT)} AS weight",
        )
    )
    weights = sum_weights(parsed_tags, "name").filter("weight IS NOT NULL")
    edges = records.selectExpr("names[0] AS src", "explode(names) AS dst")
    return merge_by_component(weights, connected_components(edges), "name")


def _tag_weights(
    events: DataFrame,
    dictionaries: TagDictionaries,
    keys: Sequence[str],
    extra_taggers: Sequence[Column] = (),
    marks: Sequence[Column] = (),
    stored: bool = False,
    tally: BucketCounter | None = None,
) -> DataFrame:
    total_weight = F.sum("weight").alias("weight")
    return aggregate_tags(
        events,
        dictionaries,
        keys,
        [total_weight],
        extra_taggers=extra_taggers,
        marks=marks,
        stored=stored,
        tally=tally,
    )


def _build_unified_profiles(
    component_map: DataFrame, member_kind: str, weights: DataFrame
) -> DataFrame:
    members = component_map.select(
        "component", F.lit(member_kind), component_map.columns[0], F.lit(0)
    )
    tags = weights.select("component", F.lit("tag"), "tag", "weight")
    return members.union(tags).toDF("component", "kind", "item", "weight")
