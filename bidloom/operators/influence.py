"""PageRank over the friend graph, with a guaranteed error bound for every person.

The graph is undirected, so the transition matrix has real eigenvalues and Chebyshev semi-iteration
applies (Golub and Varga, 1961). With a damping factor of 0.85, the error shrinks by a factor of 0.56
per iteration instead of 0.85, so it converges in less than a third of the iterations. Adjacency lists
are split into bounded chunks to spread high-degree vertices across tasks, and their incoming
contributions are partially aggregated before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidloom.operators.joins import lookup_join
from bidloom.storage.scratch import materialize, materialize_with_cleanup

FRIENDS_PER_LIST = 4096

_ADJACENCY_LIST_KEYS = ["person_id", "list"]
_MAX_ITERATIONS = 1000


def friend_influence(
    people: DataFrame,
    friendships: DataFrame,
    damping: float = 0.85,
    tolerance: float = 0.001,
    friends_per_list: int = FRIENDS_PER_LIST,
) -> DataFrame:
    """Return (person_id, friends, influence) for every person in `people` or `friendships`.

    A person's influence is 1 - damping, plus `damping` times the sum over their friends of influence
    divided by degree. Every score has a relative error of at most `tolerance`. Edge direction,
    duplicate edges and self-loops are ignored when counting friends.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError(
            "the damping must lie in [0, 1), and the tolerance must be positive"
        )
    solve = partial(_solve_pagerank, friendships, damping, tolerance, friends_per_list)
    scores = materialize_with_cleanup(people.sparkSession, solve, "influence")
    unpaired_ids = (
        friendships.filter("(src != dst) IS NOT TRUE")
        .selectExpr("coalesce(src, dst)")
        .dropna()
    )
    person_ids = people.select("person_id").union(unpaired_ids).distinct()
    return scores.join(person_ids, "person_id", "full").fillna(
        {"friends": 0, "influence": 1 - damping}
    )


def _solve_pagerank(
    friendships: DataFrame, damping: float, tolerance: float, per_list: int
) -> DataFrame:
    both_directions = F.expr("stack(2, src, dst, dst, src) AS (person_id, friend)")
    edges = materialize(
        friendships.filter("src != dst").select(both_directions).distinct(), "arcs"
    )
    degrees = materialize(edges.groupBy("person_id").count(), "degrees")
    state = degrees.selectExpr(
        "person_id", "count AS friends", "1D AS influence", "1D AS previous"
    )
    list_count = F.ceil(F.col("friends") / per_list)
    edges_with_degree = lookup_join(edges, state, "person_id", key_counts=degrees)
    # Cache partitioned and sorted to avoid reshuffling. Lost partitions are rebuilt from the materialized edges.
    adjacency = (
        edges_with_degree.groupBy(
            "person_id", F.pmod(F.xxhash64("friend"), list_count).alias("list")
        )
        .agg(F.collect_list("friend").alias("members"))
        .sortWithinPartitions(_ADJACENCY_LIST_KEYS)
        .cache()
    )
    try:
        for weight in _chebyshev_weights(damping):
            state = materialize(
                _pagerank_step(state, adjacency, list_count, damping, weight), "scores"
            )
            # The solution is a positive linear combination of the constant terms, and the error is the same
            # combination of the residuals, so bounding residuals relative to those terms bounds the relative error.
            if state.filter(F.col("residual") > tolerance * (1 - damping)).isEmpty():
                return state.selectExpr("person_id", "friends", "previous AS influence")
    finally:
        adjacency.unpersist()
    raise ArithmeticError(
        f"a tolerance of {tolerance} was not reached in {_MAX_ITERATIONS} steps"
    )


def _pagerank_step(
    state: DataFrame,
    adjacency: DataFrame,
    list_count: Column,
    damping: float,
    weight: float,
) -> DataFrame:
    """Run one iteration, returning the updated scores along with the `previous` scores and their residuals."""
    list_index = F.explode(F.sequence(F.lit(0), list_count - 1)).alias("list")
    contributions = state.select(
        "person_id", list_index, F.expr("influence / friends AS share")
    )
    incoming = adjacency.join(contributions, _ADJACENCY_LIST_KEYS).select(
        F.explode("members").alias("person_id"), "share"
    )
    state_aggs = [
        F.max(name).alias(name) for name in ("friends", "influence", "previous")
    ]
    grouped = state.unionByName(incoming, allowMissingColumns=True).groupBy("person_id")
    aggregated = grouped.agg(
        *state_aggs, (1 - damping + damping * F.sum("share")).alias("target")
    )
    return aggregated.select(
        "person_id",
        "friends",
        (weight * F.col("target") + (1 - weight) * F.col("previous")).alias(
            "influence"
        ),
        F.col("influence").alias("previous"),
        F.abs(F.col("target") - F.col("influence")).alias("residual"),
    )


def _chebyshev_weights(damping: float) -> Iterator[float]:
    yield 1.0
    weight = 2.0
    for _ in range(_MAX_ITERATIONS - 1):
        weight = 1 / (1 - damping**2 * weight / 4)
        yield weight
