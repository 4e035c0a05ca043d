"""Operators on the friend graph, with people as vertices and (src, dst) friendships as undirected edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidloom.operators.components import connected_components
from bidloom.operators.joins import lookup_join
from bidloom.storage.scratch import materialize

PAIR_KEYS = ["person_a", "person_b"]


def friend_groups(people: DataFrame, friendships: DataFrame) -> DataFrame:
    """Label each person with their connected component's smallest ID (`component`) and size (`members`).

    IDs that are missing from `people` still connect others, but aren't counted as members.
    """
    labels = connected_components(friendships).toDF("person_id", "label")
    labelled_people = people.join(labels, "person_id", "left").selectExpr(
        "person_id",
        "coalesce(label, person_id) AS component",
        "* EXCEPT (person_id, label)",
    )
    members = materialize(labelled_people, "members")
    component_sizes = members.groupBy("component").agg(F.count("*").alias("members"))
    return lookup_join(members, component_sizes, "component").select(
        *members.columns, "members"
    )


def common_friend_counts(friendships: DataFrame) -> DataFrame:
    """Return each pair of friends with both friend counts and the number of mutual friends."""
    distinct_pairs = (
        friendships.filter("src != dst")
        .selectExpr(*_ordered_pair("src", "dst"))
        .distinct()
    )
    pairs = materialize(distinct_pairs, "pairs")
    endpoints = pairs.select(F.explode(F.array(*PAIR_KEYS)).alias("person"))
    degrees = materialize(endpoints.groupBy("person").count(), "degrees")
    pairs = lookup_join(pairs, degrees.toDF("person_a", "friends_a"), "person_a")
    pairs = materialize(
        lookup_join(pairs, degrees.toDF("person_b", "friends_b"), "person_b"), "pairs"
    )

    triangle_edges = [("low", "middle"), ("low", "high"), ("middle", "high")]
    edges_sql = ", ".join(
        f"struct({', '.join(_ordered_pair(*edge))})" for edge in triangle_edges
    )
    triangle_counts = (
        _triangles(pairs)
        .selectExpr(f"inline(array({edges_sql}))")
        .groupBy(PAIR_KEYS)
        .count()
    )
    return pairs.join(triangle_counts, PAIR_KEYS, "left").selectExpr(
        *PAIR_KEYS, "friends_a", "friends_b", "coalesce(count, 0) AS common_friends"
    )


def _triangles(pairs: DataFrame) -> DataFrame:
    """Enumerate each triangle once, as (low, middle, high) ordered by degree.

    Each edge is stored only in the adjacency list of its lower-degree endpoint. With m edges, no list
    can exceed sqrt(2m) entries, and a high-degree vertex's list is nearly empty.
    """
    oriented_edges = pairs.selectExpr(
        "IF(friends_a <= friends_b, person_a, person_b) AS person",
        "IF(friends_a <= friends_b, person_b, person_a) AS friend",
    )
    adjacency_lists = materialize(
        oriented_edges.groupBy("person").agg(F.collect_list("friend").alias("above")),
        "up",
    )
    candidate_edges = adjacency_lists.filter("size(above) > 1").selectExpr(
        "person AS low", "explode(above) AS middle", "above AS above_low"
    )
    with_neighbours = lookup_join(
        candidate_edges,
        adjacency_lists.toDF("middle", "above_middle"),
        "middle",
        "inner",
    )
    return with_neighbours.selectExpr(
        "low", "middle", "explode(array_intersect(above_low, above_middle)) AS high"
    )


def _ordered_pair(left: str, right: str) -> list[str]:
    return [
        f"least({left}, {right}) AS person_a",
        f"greatest({left}, {right}) AS person_b",
    ]
