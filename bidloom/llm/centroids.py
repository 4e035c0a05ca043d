"""Compute subtree sums over a parent-pointer forest using centroid decomposition.

A *component* is a connected part of the forest, identified by its root node, `top`. Nodes whose subtrees
hold more than half of its weight form a path from the root to the *centroid*. Each split sums the
centroid's subtree within the component, adds that total to every node on the path, and removes the
centroid. Each remaining component has at most half the weight, so a node is involved in a logarithmic
number of splits regardless of tree depth.

Large components are split in parallel using joins and aggregations. Small components are hashed into
bundles, and each bundle is processed in a single task by running the same algorithm on arrays.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidloom.operators.joins import lookup_join
from bidloom.storage.scratch import materialize

SMALL_COMPONENT_MAX_NODES = 4096

_NODES_PER_BUNDLE = 2**17


def subtree_sums(
    nodes: DataFrame,
    paths: DataFrame,
    values: Sequence[str],
    small_component: int = SMALL_COMPONENT_MAX_NODES,
) -> DataFrame:
    """Return (node, *values), with each long-typed column in `values` summed over the node's subtree.

    `nodes` has columns (node, parent, top, depth, weight, path, *values). `top` is the root of the node's
    tree, and `weight` is the subtree sum of any positive quantity. `path` identifies a path from the root
    through the node, and `paths` lists those paths as (path, depth, node, parent).

    Components of up to `small_component` nodes are processed in a single task; the threshold does not
    affect the result. Only roots may have a null `parent`. Other columns are ignored, and empty input
    produces an empty result.
    """
    if small_component < 1:
        raise ValueError("a component has at least one node")
    partial_sums = [
        F.lit(0).cast("long").alias(_partial_sum_name(name)) for name in values
    ]
    pending_df = nodes.select(
        "node", "parent", "top", "depth", "weight", "path", *values, *partial_sums
    )
    small_dfs = []
    while not (
        large_df := _find_large_components(pending_df, small_component)
    ).isEmpty():
        joined_df = lookup_join(pending_df, large_df, "top")
        small_dfs.append(joined_df.filter("whole IS NULL").select(pending_df.columns))
        split_df = _split(joined_df.filter("whole IS NOT NULL"), paths, values)
        pending_df = materialize(split_df.select(pending_df.columns), "components")

    def decompose_bundle(bundle: pa.Table) -> pa.Table:
        return _decompose_locally(bundle, values)

    num_partitions = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_bundles = max(math.ceil(nodes.count() / _NODES_PER_BUNDLE), num_partitions)
    components_df = reduce(DataFrame.union, small_dfs, pending_df).drop("depth", "path")
    grouped = components_df.withColumn(
        "bundle", F.pmod(F.xxhash64("top"), F.lit(num_bundles))
    ).groupBy("bundle")
    return grouped.applyInArrow(decompose_bundle, nodes.select("node", *values).schema)


def _partial_sum_name(name: str) -> str:
    """Return the name of the column holding a value's partial sum from earlier splits."""
    return f"gained_{name}"


def _find_large_components(nodes: DataFrame, size_threshold: int) -> DataFrame:
    sizes_df = nodes.groupBy("top").agg(
        F.count("*").alias("nodes"), F.max("weight").alias("whole")
    )
    return materialize(
        sizes_df.filter(F.col("nodes") > size_threshold).drop("nodes"), "large"
    )


def _split(nodes: DataFrame, paths: DataFrame, values: Sequence[str]) -> DataFrame:
    """Split each component at its centroid, which becomes a zero-weight singleton with a final sum."""
    on_path = 2 * F.col("weight") > F.col("whole")
    deepest_node = F.max(F.struct("depth", "node", "weight")).alias("centroid")
    centroids_df = materialize(
        nodes.filter(on_path).groupBy("top").agg(deepest_node), "centroids"
    )

    # A node descends from the centroid if its ancestor at centroid depth + 1 is a child of the centroid.
    level = F.least("depth", F.col("centroid.depth") + 1)
    ancestors_df = paths.selectExpr(
        "path", "depth AS level", "node AS branch", "parent AS fork"
    )
    probe_df = lookup_join(nodes, centroids_df, "top").withColumn("level", level)
    labeled_df = lookup_join(
        probe_df, ancestors_df, ["path", "level"], costly_facts=True
    )
    new_root = F.expr(
        "CASE centroid.node WHEN node THEN node WHEN fork THEN branch END"
    )
    labeled_df = materialize(
        labeled_df.withColumn("new_top", new_root).drop("level", "branch", "fork"),
        "sides",
    )

    subtrees = labeled_df.filter("new_top IS NOT NULL").groupBy("top")
    totals_df = subtrees.agg(
        F.struct(*[F.sum(name).alias(name) for name in values]).alias("total")
    )
    path_mask = on_path.cast("long")
    return lookup_join(labeled_df, materialize(totals_df, "totals"), "top").withColumns(
        {
            **{
                _partial_sum_name(name): F.col(_partial_sum_name(name))
                + path_mask * F.col("total")[name]
                for name in values
            },
            "weight": F.col("weight") - path_mask * F.col("centroid.weight"),
            "top": F.coalesce("new_top", "top"),
        }
    )


def _decompose_locally(bundle: pa.Table, names: Sequence[str]) -> pa.Table:
    """Split complete components in memory until every node has been removed as a centroid."""
    node_ids = bundle["node"].combine_chunks()
    indices = np.arange(len(bundle))
    roots = pc.index_in(bundle["top"], value_set=node_ids).to_numpy()
    parents = np.where(
        roots == indices,
        indices,
        pc.index_in(bundle["parent"], value_set=node_ids).fill_null(0).to_numpy(),
    )
    weights = bundle["weight"].to_numpy().copy()
    values = np.column_stack([bundle[name].to_numpy() for name in names])
    sums = np.column_stack(
        [bundle[_partial_sum_name(name)].to_numpy() for name in names]
    )
    while weights.any():
        on_path = 2 * weights > weights[roots]
        is_centroid = on_path.copy()
        is_centroid[parents[on_path & (parents != indices)]] = False
        is_detached = is_centroid | is_centroid[parents]
        parents = np.where(is_detached, indices, parents)
        new_roots = _find_roots(parents)

        in_centroid_subtree = is_detached[new_roots]
        totals = np.zeros_like(values)
        removed_weights = np.zeros_like(weights)
        np.add.at(totals, roots[in_centroid_subtree], values[in_centroid_subtree])
        removed_weights[roots[is_centroid]] = weights[is_centroid]
        sums[on_path] += totals[roots[on_path]]
        weights[on_path] -= removed_weights[roots[on_path]]
        roots = new_roots
    return pa.table({"node": node_ids, **dict(zip(names, sums.T))})


def _find_roots(parents: np.ndarray) -> np.ndarray:
    """Find each node's root by pointer jumping."""
    while not np.array_equal(grandparents := parents[parents], parents):
        parents = grandparents
    return parents
