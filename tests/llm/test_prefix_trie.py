"""Tests for the prefix trie against brute-force prefix enumeration. All chat turns are synthetic."""

from __future__ import annotations

import hashlib
import math
from collections import defaultdict
from random import Random
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from bidloom.llm import centroids
from bidloom.llm.prefix_trie import build_trie, with_end_digests, with_turns
from bidloom.llm.queries import describe_prefixes
from tests.builders import make_df
from tests.compare import assert_rows

REPORT_COLUMNS = "conv_id depth parent_conv_id n_convs n_children n_leaves saved_tokens ends_sha256".split()


def make_turns_df(spark, rows):
    df = make_df(
        spark, "conv_id long, turn long, role string, text string", rows
    ).repartition(3)
    return df.withColumns(
        dict.fromkeys(["node", "depth", "parent", "bytes", "count"], F.lit("extra"))
    )


def flatten_conversations(conversations):
    return [
        (conv_id, n, *turn)
        for conv_id, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]


def brute_force(conversations):
    node_ids = {}
    conv_ids = defaultdict(list)
    terminal_ids = defaultdict(list)
    parent = {}
    depth = {0: 0}
    size = {0: 0}
    for conv_id, turns in sorted(conversations.items()):
        node = 0
        conv_ids[node].append(conv_id)
        for role, text in turns:
            child = node_ids.setdefault(
                (node, role or "", text or ""), len(node_ids) + 1
            )
            parent[child], depth[child], size[child] = (
                node,
                depth[node] + 1,
                len((text or "").encode()),
            )
            node = child
            conv_ids[node].append(conv_id)
        terminal_ids[node].append(str(conv_id))
    n_children = defaultdict(int)
    n_leaves = defaultdict(int)
    saved_tokens = defaultdict(int)
    for node in sorted(conv_ids, reverse=True):
        n_leaves[node] += not n_children[node]
        saved_tokens[node] += (len(conv_ids[node]) - 1) * size[node]
        parent_node = parent.get(node)
        yield (
            *(
                conv_ids[node][0],
                depth[node],
                conv_ids[parent_node][0] if node else None,
                len(conv_ids[node]),
            ),
            *(n_children[node], n_leaves[node], saved_tokens[node]),
            hashlib.sha256(",".join(terminal_ids[node]).encode()).hexdigest(),
        )
        n_children[parent_node] += 1
        n_leaves[parent_node] += n_leaves[node]
        saved_tokens[parent_node] += saved_tokens[node]


def make_branching_conversations(seed, count):
    rng, conversations = Random(seed), [[]]
    while len(conversations) < count:
        base_turns = rng.choice(conversations)
        new_turns = [
            (rng.choice("ua"), rng.choice(["yes", "né"]))
            for _ in range(rng.randrange(6))
        ]
        conversations.append(
            base_turns[: rng.randint(len(base_turns) // 2, len(base_turns))] + new_turns
        )
    return dict(zip(rng.sample(range(-20_000, 20_000), count), conversations))


@pytest.mark.parametrize("small_component", [60, 10**6])
def test_branching_conversations(spark, no_broadcast, small_component):
    conversations = make_branching_conversations(0, 150)
    conv_ids = make_df(spark, "conv_id long", zip([*conversations, None]))
    trie = build_trie(
        make_turns_df(spark, flatten_conversations(conversations)),
        conv_ids,
        small_component,
    )
    assert_rows(
        with_end_digests(trie).select(REPORT_COLUMNS), brute_force(conversations)
    )


def test_split_count_is_logarithmic_with_long_and_duplicate_conversations(
    spark, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    long_conv = [("user", "again")] * 4000
    conversations = {
        -1: long_conv,
        -2: long_conv[:2500],
        **{7 * n: long_conv[:1] for n in range(2000)},
    }
    with mock.patch.object(centroids, "_split", wraps=centroids._split) as split_spy:
        trie = build_trie(
            make_turns_df(spark, flatten_conversations(conversations)),
            small_component=1000,
        )
    assert (
        1
        < split_spy.call_count
        <= math.ceil(math.log2(len(flatten_conversations(conversations)) / 1000))
    )
    assert_rows(
        with_end_digests(trie).select(REPORT_COLUMNS), brute_force(conversations)
    )


def test_handles_nulls_ties_duplicates_and_long_texts(spark):
    long_text = "é" * 500_000
    rows = [
        *[(1, 5, "user", long_text), (1, None, None, None)],
        *[(2, -9, "", ""), (2, 2**62, "user", long_text)],
        *[(3, 0, "a", "bc"), (3, 0, "a", "bc"), (4, 0, "ab", "c")],
        *[(5, 0, "x", "1"), (5, 0, "x", "2"), (6, 7, "x", "2"), (6, 7, "x", "1")],
        *[(7, 0, "p", ""), (7, 1, "q", ""), (8, 0, "q", ""), (8, 1, "p", "")],
        (None, 0, "user", "nobody's"),
    ]
    conversations = {
        **dict.fromkeys([1, 2], [("", ""), ("user", long_text)]),
        **{
            3: [("a", "bc")] * 2,
            4: [("ab", "c")],
            7: [("p", ""), ("q", "")],
            8: [("q", ""), ("p", "")],
        },
        **dict.fromkeys([5, 6], [("x", "1"), ("x", "2")]),
    }
    turns = make_turns_df(spark, rows)
    trie = build_trie(turns)
    assert_rows(
        with_end_digests(trie).select(REPORT_COLUMNS), brute_force(conversations)
    )
    node_turns = with_turns(trie.nodes.filter("conv_id = 1"), turns).select(
        "depth", "role", "text"
    )
    assert_rows(node_turns, [(0, None, None), (1, "", ""), (2, "user", long_text)])


def test_empty_input(spark):
    assert describe_prefixes(make_turns_df(spark, [])).isEmpty()


def test_sample_matches_brute_force(spark, data_dir):
    path = f"{data_dir}/conversations.parquet"
    conversations = defaultdict(list)
    for row in pq.read_table(path).sort_by("turn").to_pylist():
        conversations[row["conv_id"]].append((row["role"], row["text"]))
    assert_rows(describe_prefixes(spark.read.parquet(path)), brute_force(conversations))
