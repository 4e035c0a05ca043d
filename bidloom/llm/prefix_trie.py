"""Build a trie of shared conversation prefixes and measure the savings from computing each only once.

Each node is identified by a 128-bit key of its turn sequence. The key is derived from running sums of
per-turn hashes, so keys for all depths are computed together and no task needs a whole conversation.
Text is never shuffled during the build. Subtree totals use a centroid decomposition of the parent edges.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidloom.llm.batches import Batches
from bidloom.llm.centroids import SMALL_COMPONENT_MAX_NODES, subtree_sums
from bidloom.llm.columns import content_key, text_bytes
from bidloom.operators.joins import lookup_join
from bidloom.operators.running import running_totals
from bidloom.storage.scratch import materialize

# Three 43-bit hashes, so that their sums over a conversation's turns stay well within 64 bits.
_HASH_LANE_COLUMNS = ("lane0", "lane1", "lane2")
_SPARE_BITS = 21
_IDS_PER_CHUNK = 2**12
_NODES_PER_BATCH = 10_000


class Trie(NamedTuple):
    """A trie's `nodes`, and `ends`, the (conv_id, node) rows mapping each conversation to its terminal node."""

    nodes: DataFrame
    ends: DataFrame


def build_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    small_component: int = SMALL_COMPONENT_MAX_NODES,
) -> Trie:
    """Build a trie from (conv_id, turn, role, text) rows. `conversations` may add `conv_id`s without turns.

    Each distinct prefix of (role, text) turns is a node, starting with the empty root at depth 0.
    A node's members are the conversations that start with its prefix. The node columns are:

    - node, parent, depth, and turn_key, the join key that `with_turns` uses to look up the last turn;
    - conv_id and parent_conv_id, the smallest member ids of the node and of its parent;
    - n_convs and n_children, the member and child counts;
    - n_leaves, the number of leaves in the subtree;
    - saved_tokens, the UTF-8 bytes of text saved by prefix sharing in the subtree.

    A null role or text is treated as empty, and texts and conversations are never truncated. Null turn
    numbers sort first, and ties are broken by `turn_key`. A duplicate row counts as an additional turn.
    Rows with a null conv_id are dropped. Other columns are ignored, and input without conversations
    produces no nodes. `small_component` limits task size and does not affect the result.
    """
    paths = _build_prefix_paths(turns, conversations)
    node_stats = paths.groupBy("node", "parent", "depth", "turn_key", "bytes").agg(
        F.min("conv_id").alias("conv_id"),
        F.count("*").alias("n_convs"),
        # Summing the members' remaining path lengths gives the total of n_convs over the subtree.
        F.sum(F.col("turns") - F.col("depth") + 1).alias("weight"),
    )
    nodes = materialize(node_stats.withColumn("top", _root_key()), "nodes")
    forest = nodes.withColumns(
        {
            "path": F.col("conv_id"),
            "n_leaves": (F.col("weight") == F.col("n_convs")).cast("long"),
            "saved_tokens": (F.col("n_convs") - 1) * F.col("bytes"),
        }
    )
    path_nodes = paths.withColumnRenamed("conv_id", "path")
    subtree_totals = subtree_sums(
        forest, path_nodes, ["n_leaves", "saved_tokens"], small_component
    )

    child_counts = nodes.groupBy(F.col("parent").alias("node")).count().dropna()
    parents = materialize(
        nodes.select("node", "conv_id").join(child_counts, "node"), "parents"
    )
    parent_lookup = parents.toDF("parent", "parent_conv_id", "count")
    enriched_nodes = (
        lookup_join(
            nodes, parent_lookup.drop("count"), "parent", key_counts=parent_lookup
        )
        .join(parents.drop("conv_id"), "node", "left")
        .join(subtree_totals, "node")
        .select(
            *(
                "node",
                "parent",
                "depth",
                "turn_key",
                "conv_id",
                "parent_conv_id",
                "n_convs",
            ),
            F.zeroifnull("count").alias("n_children"),
            *("n_leaves", "saved_tokens"),
        )
    )
    return Trie(
        materialize(enriched_nodes, "trie"),
        paths.filter("depth = turns").select("conv_id", "node"),
    )


def with_turns(nodes: DataFrame, turns: DataFrame) -> DataFrame:
    """Add the `role` and `text` of each node's last turn, looked up in the rows the trie was built from.

    Both are null for the root. A null role or text in a turn becomes an empty string.
    """
    turn_lookup = turns.select(
        _turn_key(), _role().alias("role"), text_bytes().cast("string").alias("text")
    )
    return lookup_join(nodes, turn_lookup.distinct(), "turn_key").select(
        *nodes.columns, "role", "text"
    )


def with_end_digests(trie: Trie) -> DataFrame:
    """Return the nodes with `ends_sha256`, a digest of the ids of the conversations ending at each node.

    The ids are hashed as comma-separated decimals in ascending order; a node with no ids gets the digest
    of the empty string. Ids are sorted and serialized in bounded chunks, which are hashed incrementally.
    """
    ids = F.sort_array(F.collect_list("conv_id")).cast("array<string>")
    chunk = F.expr(f"conv_id DIV {_IDS_PER_CHUNK} AS chunk")
    chunks = trie.ends.groupBy("node", chunk).agg(F.array_join(ids, ",").alias("ids"))
    sorted_chunks = chunks.repartition("node").sortWithinPartitions("node", "chunk")
    digests = sorted_chunks.mapInArrow(
        _digest_chunks, "node binary, ends_sha256 string"
    )
    return trie.nodes.join(digests, "node", "left").fillna(
        {"ends_sha256": hashlib.sha256().hexdigest()}
    )


def _build_prefix_paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Return (conv_id, turns, depth, node, parent, turn_key, bytes) for each prefix of each conversation."""
    conv_id = F.col("conv_id").cast("long")
    projected = turns.select(
        conv_id, "turn", _turn_key(), F.length(text_bytes()).cast("long").alias("bytes")
    )
    keyed = materialize(projected.filter("conv_id IS NOT NULL"), "turns")
    turn_counts = keyed.select("conv_id", F.lit(1).alias("count"))
    if conversations is not None:
        turn_counts = turn_counts.union(
            conversations.select(conv_id, F.lit(0)).dropna()
        )
    conv_lengths = materialize(
        turn_counts.groupBy("conv_id").agg(F.sum("count").alias("count")), "lengths"
    )

    numbered = running_totals(
        keyed, ["conv_id"], ["turn", "turn_key"], depth=F.lit(1)
    ).drop("turn")
    hashes = {
        lane: F.shiftright(F.xxhash64(F.lit(lane), "depth", "turn_key"), _SPARE_BITS)
        for lane in _HASH_LANE_COLUMNS
    }
    prefixes = running_totals(numbered, ["conv_id"], ["depth"], **hashes).select(
        *("conv_id", "depth", "turn_key", "bytes"),
        _node_key(*map(F.col, _HASH_LANE_COLUMNS)).alias("node"),
        _node_key(*[F.col(lane) - hashes[lane] for lane in _HASH_LANE_COLUMNS]).alias(
            "parent"
        ),
    )
    root_rows = conv_lengths.withColumns(
        {"depth": F.lit(0), "bytes": F.lit(0), "node": _root_key()}
    )
    prefix_rows = lookup_join(
        prefixes, conv_lengths, "conv_id", key_counts=conv_lengths
    )
    paths = prefix_rows.unionByName(root_rows, allowMissingColumns=True)
    return materialize(paths.withColumnRenamed("count", "turns"), "paths")


def _role() -> Column:
    return F.coalesce(F.col("role").cast("string"), F.lit(""))


def _turn_key() -> Column:
    """Hash a turn's role and text. The role is length-prefixed to keep the boundary between them unambiguous."""
    role_prefix = F.concat_ws(":", F.octet_length(_role()), _role()).cast("binary")
    return content_key(F.concat(role_prefix, text_bytes())).alias("turn_key")


def _node_key(*hash_sums: Column) -> Column:
    return content_key(F.concat_ws(",", *hash_sums))


def _root_key() -> Column:
    return _node_key(*[F.lit(0)] * len(_HASH_LANE_COLUMNS))


def _digest_chunks(batches: Batches) -> Batches:
    def iter_digests() -> Iterator[tuple[bytes, str]]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["node"].to_pylist(), batch["ids"].to_pylist())
        )
        for node, chunks in groupby(rows, itemgetter(0)):
            digest, separator = hashlib.sha256(), ""
            for _, ids in chunks:
                digest.update((separator + ids).encode())
                separator = ","
            yield node, digest.hexdigest()

    for digest_batch in batched(iter_digests(), _NODES_PER_BATCH):
        yield pa.record_batch(
            list(map(list, zip(*digest_batch))), ["node", "ends_sha256"]
        )
