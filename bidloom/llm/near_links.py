"""Find the connected components of sketched texts (*nodes*) from their LSH band matches.

1. Nodes that match on a band of registers form a bucket, and buckets with the same smallest node form
   a *group*. Overlapping groups form a *cluster*. This step does not read any text.
2. Each task processes a *tile* of bounded size. It estimates the similarity of nodes that share a band,
   verifies the likely matches that aren't connected yet, and emits only a spanning forest. Candidate
   pairs are never materialized.
3. A small cluster is fully resolved in one tile. In a large cluster, each node is assigned to two random
   tiles of its largest group, both of which include that group's most representative text. A large set
   of near duplicates is thus connected with two replicas of each text, however many groups it forms.
4. The remaining components are resolved exactly by prefix filtering: matching texts must share one of
   their rarest shingles (Xiao et al., "Efficient similarity joins for near duplicate detection", 2008).
   This regroups the unresolved nodes with the few texts they could still match. These groups are
   compared exhaustively, either per group or per cluster, whichever needs less replication.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidloom.llm import hyperminhash
from bidloom.llm.batches import positions_within_groups
from bidloom.operators.components import connected_components
from bidloom.operators.joins import lookup_join
from bidloom.storage.scratch import materialize

# A text with more shingles than this occupies multiple slots in a block.
_SHINGLES_PER_TEXT = 4096


@dataclass(frozen=True)
class Likeness:
    """Shingle size and minimum Jaccard similarity for two texts' word shingle sets to match.

    Words are split on ASCII whitespace, and A-Z is lowercased. A text with fewer than `shingle_words`
    words has a single shingle containing all of them.
    """

    shingle_words: int = 5
    similarity: Fraction = Fraction(4, 5)

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.similarity <= 1:
            raise ValueError(
                "a shingle needs a word, and the similarity must lie in (0, 1]"
            )

    def reached_by(self, shared, union):
        """Return whether `shared / union` meets the threshold. Accepts integers or integer Columns."""
        return shared * self.similarity.denominator >= union * self.similarity.numerator


def find_candidate_groups(nodes: DataFrame) -> DataFrame:
    """Return (group, node, n_shingles, agreement) for nodes that share a band with another node.

    `agreement` is the total size of the node's buckets within the group.
    """
    bands = nodes.select("node", "n_shingles", F.explode("bands").alias("band"))
    buckets = bands.groupBy("band").agg(
        F.min("node").alias("group"), F.count("*").alias("count")
    )
    shared = materialize(buckets.filter("count > 1"), "buckets")
    members = lookup_join(bands, shared, "band", "inner", key_counts=shared).groupBy(
        "group", "node", "n_shingles"
    )
    return materialize(members.agg(F.sum("count").alias("agreement")), "members")


def find_group_components(
    members: DataFrame, texts: DataFrame, likeness: Likeness, block: int
) -> DataFrame:
    """Return (vertex, component) for the `members` that have a match, using tiles of about `block` texts.

    `texts` must contain (node, text, registers, bands) for each member.
    """
    primary_groups = _assign_primary_groups(members, block)
    edges = _verify(
        _build_initial_tiles(members, primary_groups, block), texts, likeness
    )
    components = connected_components(edges)
    large_cluster_nodes = primary_groups.filter("is_crowded").select("node")
    if large_cluster_nodes.isEmpty():
        return components
    candidates = materialize(
        with_component(
            members.join(large_cluster_nodes, "node", "left_semi"), components
        ),
        "crowd",
    )
    if (group_stats := _find_largest_components(candidates)).isEmpty():
        return components
    unresolved = _assign_similarity_blocks(
        lookup_join(candidates, group_stats, "group", "inner"), block
    )
    candidates = _regroup_by_rare_shingles(
        _prefix_filter_shingles(unresolved.join(texts, "node"), likeness), likeness
    )
    if (group_stats := _find_largest_components(candidates)).isEmpty():
        return components
    candidates = _merge_groups_if_cheaper(candidates, group_stats, block)
    new_edges = _verify(
        _build_covering_tiles(candidates, _find_largest_components(candidates), block),
        texts,
        likeness,
    )
    return connected_components(edges.union(new_edges))


def with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    """Add each `node`'s `component` from `find_group_components`. An isolated node is its own component."""
    joined = rows.join(components.withColumnRenamed("vertex", "node"), "node", "left")
    return joined.withColumn("component", F.coalesce("component", "node"))


def _total_text_slots() -> Column:
    return F.sum(F.ceil(F.col("n_shingles") / _SHINGLES_PER_TEXT))


def _find_clusters(members: DataFrame) -> DataFrame:
    """Return (node, cluster). Group ids are node ids, so this also maps groups to clusters."""
    return connected_components(members.selectExpr("group AS src", "node AS dst")).toDF(
        "node", "cluster"
    )


def _assign_primary_groups(members: DataFrame, block: int) -> DataFrame:
    """Assign each node a first-pass `group`: its cluster, or its largest group if the cluster `is_crowded`."""
    group_sizes = materialize(members.groupBy("group").count(), "sizes")
    nodes = (
        lookup_join(members, group_sizes, "group", key_counts=group_sizes)
        .groupBy("node", "n_shingles")
        .agg(
            F.max(F.struct("count", "group")).group.alias("largest"),
            F.sum("agreement").alias("agreement"),
        )
    )
    nodes = materialize(nodes.join(_find_clusters(members), "node"), "clustered")
    cluster_slots = nodes.groupBy("cluster").agg(_total_text_slots().alias("room"))
    flagged_nodes = lookup_join(
        nodes,
        materialize(cluster_slots.filter(F.col("room") > block), "crowds"),
        "cluster",
    )
    group_cols = {
        "is_crowded": F.expr("room IS NOT NULL"),
        "group": F.expr("IF(room IS NULL, cluster, largest)"),
    }
    return materialize(
        flagged_nodes.withColumns(group_cols).drop("room", "cluster", "largest"),
        "homes",
    )


def _build_initial_tiles(members: DataFrame, homes: DataFrame, block: int) -> DataFrame:
    """Return (group, tile, node, component) from the primary group assignments in `homes`.

    Every tile also includes its group's representative, the member with the most band matches.
    """
    scored = members.select("group", "node").join(
        homes.select("node", "agreement"), "node"
    )
    representatives = scored.groupBy("group").agg(
        F.max(F.struct("agreement", "node")).node.alias("centre")
    )
    group_sizes = homes.groupBy("group").agg(
        _total_text_slots().alias("room"), F.count("*").alias("count")
    )
    groups = materialize(group_sizes.join(representatives, "group"), "groups")
    n_tiles = F.when(F.col("room") <= block, 1).otherwise(
        F.ceil(2 * F.col("room") / block)
    )
    tile_ids = F.array(
        *[F.pmod(F.xxhash64(F.lit(salt), "group", "node"), n_tiles) for salt in (0, 1)]
    )
    return (
        lookup_join(homes, groups, "group", "inner", key_counts=groups)
        .withColumn("tile", F.explode(tile_ids))
        .select("group", "tile", F.explode(F.array("node", "centre")).alias("node"))
        .distinct()
        .withColumn("component", F.col("node"))
    )


def _find_largest_components(candidates: DataFrame) -> DataFrame:
    """Return (group, main, main_room, rest_room) for groups that span multiple components.

    `main` is the largest component, `main_room` its slot count, and `rest_room` that of all the others.
    """
    component_slots = candidates.groupBy("group", "component").agg(
        _total_text_slots().alias("room")
    )
    group_stats = component_slots.groupBy("group").agg(
        F.max_by("component", F.struct("room", "component")).alias("main"),
        F.max("room").alias("main_room"),
        (F.sum("room") - F.max("room")).alias("rest_room"),
    )
    return materialize(group_stats.filter("rest_room > 0"), "parts")


def _assign_similarity_blocks(candidates: DataFrame, block: int) -> DataFrame:
    """Return one (node, component, block) row per node. A block is a hash partition of its largest group."""
    largest = F.max(
        F.struct((F.col("main_room") + F.col("rest_room")).alias("room"), "group")
    ).alias("home")
    block_index = F.pmod(F.xxhash64("node"), F.ceil(F.col("home.room") / block))
    primary_groups = candidates.groupBy("node", "component").agg(largest)
    return primary_groups.select(
        "node", "component", F.xxhash64("home.group", block_index).alias("block")
    )


def _prefix_filter_shingles(candidates: DataFrame, likeness: Likeness) -> DataFrame:
    """Return (node, component, n_shingles, shingle, left) for shingles that could be the rarest a match shares.

    `left` counts this shingle plus the text's more frequent ones, and must be large enough to meet the
    threshold. Texts in a block are similar, so shingles are counted and looked up once per block rather
    than once per text.
    """

    def hash_shingles(texts: pa.Table) -> list[np.ndarray]:
        shingle_sets = hyperminhash.hashed_shingles(
            texts["text"].combine_chunks(), likeness.shingle_words
        )
        return [shingles.view(np.int64) for shingles in shingle_sets]

    def count_shingles(key: tuple[pa.Scalar, ...], texts: pa.Table) -> pa.Table:
        shingles, doc_freqs = np.unique(
            np.concatenate(hash_shingles(texts)), return_counts=True
        )
        return pa.table(
            {
                "block": pa.repeat(key[0], len(shingles)),
                "shingle": shingles,
                "holders": doc_freqs,
            }
        )

    def select_prefixes(texts: pa.Table, shared: pa.Table) -> pa.Table:
        by_frequency = shared.sort_by(
            [("holders", "descending"), ("shingle", "ascending")]
        )["shingle"]
        shingle_sets = hash_shingles(texts)
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        rank = (
            pc.index_in(np.concatenate(shingle_sets), value_set=by_frequency)
            .fill_null(-1)
            .to_numpy()
        )
        row_idx = np.repeat(np.arange(len(shingle_sets)), sizes)[rank >= 0]
        rank = rank[rank >= 0]
        rank = rank[np.lexsort((rank, row_idx))]
        max_overlap = positions_within_groups(np.bincount(row_idx)) + 1
        shingle_cols = {
            "n_shingles": sizes[row_idx],
            "shingle": by_frequency.take(rank),
            "left": max_overlap,
        }
        id_cols = {name: texts[name].take(row_idx) for name in ("node", "component")}
        return pa.table(id_cols | shingle_cols).filter(
            likeness.reached_by(max_overlap, sizes[row_idx])
        )

    blocks = materialize(
        candidates.select("block", "node", "component", "text"), "blocks"
    ).groupBy("block")
    block_freqs = materialize(
        blocks.applyInArrow(count_shingles, "block long, shingle long, holders long"),
        "shingles",
    )
    total_freqs = block_freqs.groupBy("shingle").agg(
        F.sum("holders").alias("holders"), F.count("*").alias("count")
    )
    total_freqs = materialize(total_freqs.filter("holders > 1"), "holders")
    shared = lookup_join(
        block_freqs.drop("holders"),
        total_freqs,
        "shingle",
        "inner",
        key_counts=total_freqs,
    )
    schema = "node long, component long, n_shingles long, shingle long, left long"
    return materialize(
        blocks.cogroup(shared.groupBy("block")).applyInArrow(select_prefixes, schema),
        "rarest",
    )


def _regroup_by_rare_shingles(prefixes: DataFrame, likeness: Likeness) -> DataFrame:
    """Return (group, node, n_shingles, component) such that any two matching texts share a group.

    A text is added to a rare shingle's bucket only if it could match the smallest text in that bucket.
    """
    size = F.col("n_shingles")
    max_overlap = F.col("left")
    buckets = prefixes.groupBy("shingle").agg(
        F.min("node").alias("group"),
        F.min(size).alias("smallest"),
        F.count("*").alias("count"),
        (F.min("component") < F.max("component")).alias("is_open"),
    )
    buckets = materialize(buckets.filter("is_open"), "buckets")
    members = lookup_join(prefixes, buckets, "shingle", "inner", key_counts=buckets)
    candidates = members.filter(
        likeness.reached_by(max_overlap, size + F.col("smallest") - max_overlap)
    )
    return materialize(
        candidates.select("group", "node", "n_shingles", "component").distinct(),
        "crowd",
    )


def _merge_groups_if_cheaper(
    candidates: DataFrame, group_stats: DataFrame, block: int
) -> DataFrame:
    """Keep the groups in `group_stats`, merging a cluster into one group where that reduces replication."""
    rest_blocks, main_blocks = (
        F.ceil(F.col(name) / block).cast("double")
        for name in ("rest_room", "main_room")
    )
    n_replicas = (
        F.col("rest_room") * (rest_blocks + main_blocks)
        + F.col("main_room") * rest_blocks
    )
    members = materialize(
        lookup_join(candidates, group_stats, "group", "left_semi"), "open"
    )
    clusters = _find_clusters(members)
    group_clusters = clusters.withColumnRenamed("node", "group")
    costs = (
        group_stats.join(group_clusters, "group")
        .groupBy("cluster")
        .agg(F.sum(n_replicas).alias("copies_apart"))
    )
    cluster_stats = _find_largest_components(
        members.drop("group").distinct().join(clusters.toDF("node", "group"), "node")
    )
    to_merge = cluster_stats.withColumnRenamed("group", "cluster").join(
        costs, "cluster"
    )
    to_merge = materialize(
        to_merge.filter(n_replicas < F.col("copies_apart")).select("cluster"), "cheaper"
    )
    merge_mapping = materialize(
        lookup_join(group_clusters, to_merge, "cluster", "left_semi"), "merges"
    )
    merged = lookup_join(members, merge_mapping, "group").withColumn(
        "group", F.coalesce("cluster", "group")
    )
    return materialize(merged.drop("cluster").distinct(), "crowd")


def _build_covering_tiles(
    candidates: DataFrame, group_stats: DataFrame, block: int
) -> DataFrame:
    """Build two-block tiles that cover every node pair in a group, except pairs within the main component."""
    rest_blocks, main_blocks = (
        F.ceil(F.col(name) / block) for name in ("rest_room", "main_room")
    )
    in_main = F.col("component") == F.col("main")
    node_hash = F.xxhash64("node")
    own_block = F.when(in_main, rest_blocks + F.pmod(node_hash, main_blocks)).otherwise(
        F.pmod(node_hash, rest_blocks)
    )
    paired_blocks = F.sequence(
        F.lit(0), F.when(in_main, rest_blocks).otherwise(rest_blocks + main_blocks) - 1
    )
    return (
        lookup_join(candidates, group_stats, "group", "inner")
        .select(
            "group",
            "node",
            "component",
            own_block.alias("own"),
            F.explode(paired_blocks).alias("partner"),
        )
        .select(
            "group",
            "node",
            "component",
            F.sort_array(F.array("own", "partner")).alias("tile"),
        )
    )


def _verify(dealt: DataFrame, texts: DataFrame, likeness: Likeness) -> DataFrame:
    tiles = lookup_join(dealt, texts, "node", costly_facts=True).groupBy(
        "group", "tile"
    )
    edges = tiles.applyInArrow(
        lambda tile: _link_tile(tile, likeness), "src long, dst long"
    )
    return materialize(edges, "links")


def _link_tile(tile: pa.Table, likeness: Likeness) -> pa.Table:
    """Return verified (src, dst) edges that form a spanning forest over the tile's components."""
    node_ids = tile["node"].to_numpy()
    components = tile["component"].to_numpy().copy()
    bands = tile["bands"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    sketches = np.frombuffer(b"".join(tile["registers"].to_pylist()), "<u2").reshape(
        len(tile), -1
    )
    shingle_sets = hyperminhash.encode_shingles(
        tile["text"].combine_chunks(), likeness.shingle_words
    )
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    shingle_mask = np.zeros(sizes.sum(), bool)
    edges = []
    for i in range(1, len(tile)):
        candidates = np.flatnonzero(
            (components[:i] != components[i]) & (bands[:i] == bands[i]).any(axis=1)
        )
        if not len(candidates):
            continue
        estimates = hyperminhash.estimate_jaccard(
            sketches[i], sizes[i], sketches[candidates], sizes[candidates]
        )
        shingle_mask[shingle_sets[i]] = True
        lower_bound = hyperminhash.jaccard_lower_bound(
            float(likeness.similarity), sketches[i]
        )
        for j in candidates[estimates >= lower_bound]:
            if components[j] != components[i]:
                overlap = np.count_nonzero(shingle_mask[shingle_sets[j]])
                if likeness.reached_by(overlap, sizes[i] + sizes[j] - overlap):
                    edges.append((i, j))
                    components[components == components[i]] = components[j]
        shingle_mask[shingle_sets[i]] = False
    src, dst = node_ids[np.array(edges, np.int64).reshape(-1, 2).T]
    return pa.table({"src": src, "dst": dst})
