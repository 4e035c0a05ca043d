"""Connected components by iterative graph contraction.

Each level splits the edges into subgraphs and assigns every vertex a root: the smallest vertex
reachable within its subgraph. If a vertex has different roots in different subgraphs, those roots
are connected, which gives the edges of the next level. Once the edges fit in one block of bounded
size, a single task labels them, and the labels are propagated back down the levels.

Initially each edge is its own subgraph, which needs only an aggregation and a join, and no Python
worker. This collapses stars and small clusters, the bulk of an identity graph. When it no longer
halves the edge count, tasks label whole blocks of edges instead, which shrinks even long paths by
a constant factor per level. Neither strategy sends all edges of a high-degree vertex to one task.

The smallest vertex of a component is a root wherever it occurs, so it becomes the component label.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from bidloom.operators import kernels
from bidloom.operators.joins import lookup_join
from bidloom.storage.scratch import materialize

LINKS_PER_BLOCK = 500_000
BYTES_PER_BLOCK = 16 * 2**20


def connected_components(
    edges: DataFrame,
    links_per_block: int = LINKS_PER_BLOCK,
    bytes_per_block: int = BYTES_PER_BLOCK,
    stored: bool = False,
) -> DataFrame:
    """Return a scratch table of (vertex, component) for each endpoint of the non-null (src, dst) edges.

    `component` is the smallest reachable vertex. Direction and duplicates are ignored, and a
    self-loop adds an isolated vertex. Vertices are numbers or strings. The two block limits bound
    per-task memory and don't affect the result. The edges are scanned several times, so they are
    materialized first, unless `stored` indicates that they come directly from a stored table.
    """
    block_labeller = kernels.make_block_labeller(links_per_block, bytes_per_block)
    links = edges.select("src", "dst")
    if not stored:
        links = materialize(links, "links")
    parents_by_level = []
    prev_num_blocks = math.inf
    is_halving = True
    while (
        num_blocks := _estimate_block_count(links, links_per_block, bytes_per_block)
    ) > 1:
        is_halving = is_halving and num_blocks <= prev_num_blocks / 2
        prev_num_blocks = num_blocks
        if is_halving:
            parents, links = _contract_links(links)
        else:
            parents, links = _contract_blocks(
                links, math.ceil(num_blocks), block_labeller, len(parents_by_level)
            )
        parents_by_level.append(parents)
    # Label the final level as a single block, since no later level could merge separate blocks.
    roots = materialize(
        _block_roots(links.repartition(1), kernels.make_block_labeller(), seed=0),
        "labels",
    )
    for parents in reversed(parents_by_level):
        roots = materialize(_propagate_labels(parents, roots), "labels")
    return roots.withColumnRenamed("root", "component")


def _estimate_block_count(
    links: DataFrame, links_per_block: int, bytes_per_block: int
) -> float:
    """Estimate the blocks needed by edge count or by string bytes, whichever requires more."""
    is_string = isinstance(links.schema["src"].dataType, StringType)
    string_bytes = (
        F.octet_length("src") + F.octet_length("dst") if is_string else F.lit(0)
    )
    num_links, total_bytes = links.agg(F.count("*"), F.sum(string_bytes)).first()
    return max(num_links / links_per_block, (total_bytes or 0) / bytes_per_block)


def _contract_links(links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Contract each edge to its smaller endpoint; return (vertex, smallest root) rows and edges between roots."""
    roots = links.selectExpr(
        "explode(array(src, dst)) AS vertex", "least(src, dst) AS root"
    )
    root_bounds = roots.groupBy("vertex").agg(
        F.min("root").alias("parent"), F.max("root").alias("root")
    )
    level = materialize(root_bounds, "level")
    multi_root = level.filter("root != parent")
    # A root never exceeds its vertex, so `multi_root` already has the needed rows where vertex = root.
    other_roots = lookup_join(
        roots.filter("vertex != root"), multi_root.drop("root"), "vertex", "inner"
    )
    next_links = materialize(
        _links_between_roots(other_roots.unionByName(multi_root)), "links"
    )
    return level.selectExpr("vertex", "parent AS root"), next_links


def _contract_blocks(
    links: DataFrame, num_blocks: int, labeller: Callable, seed: int
) -> tuple[DataFrame, DataFrame]:
    """Contract each block within a task; return (vertex, smallest root) rows and edges between roots."""
    roots = _block_roots(_partition_by_vertex(links, num_blocks, seed), labeller, seed)
    level = materialize(_with_parent(roots), "level")
    return level.filter("root = parent").select("vertex", "root"), _links_between_roots(
        level
    )


def _links_between_roots(level: DataFrame) -> DataFrame:
    return (
        level.filter("root != parent")
        .selectExpr("root AS src", "parent AS dst")
        .distinct()
    )


def _block_roots(links: DataFrame, labeller: Callable, seed: int) -> DataFrame:
    """Return (vertex, root) for each vertex of each block."""
    vertex_type = links.schema["src"].dataType.simpleString()
    # Sorting makes block boundaries deterministic, so a retried task produces the same rows.
    sorted_links = links.withColumn(
        "position", _random_sort_key(seed)
    ).sortWithinPartitions("position", "src", "dst")
    return sorted_links.drop("position").mapInArrow(
        labeller, f"vertex {vertex_type}, root {vertex_type}"
    )


def _with_parent(roots: DataFrame) -> DataFrame:
    """Deduplicate (vertex, root) rows and add `parent`, the vertex's smallest root.

    A vertex has at most one row per block here, regardless of its degree.
    """
    vertex_window = Window.partitionBy("vertex").orderBy("root")
    return (
        roots.select(
            "*",
            F.first("root").over(vertex_window).alias("parent"),
            F.lag("root").over(vertex_window).alias("previous"),
        )
        .filter("root IS DISTINCT FROM previous")
        .drop("previous")
    )


def _partition_by_vertex(links: DataFrame, num_blocks: int, seed: int) -> DataFrame:
    """Repartition edges so that those sharing a vertex tend to be co-located.

    Each edge is keyed by the endpoint with the smaller hash. Unlike hash partitioning, range
    partitioning avoids skew by spreading a high-degree vertex over as many tasks as needed.
    """
    is_forward = F.expr(f"hash({seed}, src) <= hash({seed}, dst)")
    oriented_links = links.select(
        F.when(is_forward, links.src).otherwise(links.dst).alias("src"),
        F.when(is_forward, links.dst).otherwise(links.src).alias("dst"),
    )
    return oriented_links.repartitionByRange(num_blocks, _random_sort_key(seed))


def _random_sort_key(seed: int) -> Column:
    """Build a pseudorandom sort key that keeps edges with the same `src` together."""
    high_bits = f"shiftleft(bigint(hash({seed}, src)), 32)"
    return F.expr(f"{high_bits} | shiftrightunsigned(xxhash64(src, dst), 32)")


def _propagate_labels(parents: DataFrame, labels: DataFrame) -> DataFrame:
    """Assign each vertex its root's label; a root with no edges at the next level is its own label."""
    root_labels = labels.toDF("root", "label")
    return lookup_join(parents, root_labels, "root").selectExpr(
        "vertex", "coalesce(label, root) AS root"
    )
