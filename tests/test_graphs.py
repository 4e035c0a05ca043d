"""Tests for connected components, identity resolution and the friend graph."""

from __future__ import annotations

import hashlib
import random
from itertools import combinations, pairwise

import pytest

from bidloom.operators import components, friends, identity
from tests.brute_force import component_labels, build_adjacency
from tests.builders import events, make_df
from tests.compare import assert_rows

EDGE_SCHEMA = "src long, dst long"


def build_mixed_graph_edges() -> list[tuple[int, int]]:
    """Return edges for an ordered path, a shuffled path, two stars, a clique and a sparse random subgraph."""
    rng = random.Random(7)
    return [
        *pairwise(range(1000)),
        *pairwise(rng.sample(range(1000, 2000), 1000)),
        *[(2000, spoke) for spoke in range(2001, 3000)],
        *[(3999, spoke) for spoke in range(3000, 3999)],
        *combinations(range(4000, 4030), 2),
        *[(-rng.randrange(1, 900), -rng.randrange(1, 900)) for _ in range(500)],
        *[(5000, 5000), (5002, 5001), (5001, 5002), (5001, 5002)],
    ]


@pytest.mark.parametrize(
    ("links_per_block", "most_tables"), [(1_000_000, 2), (200, 16)]
)
def test_components_match_graph_search(
    spark, configure, monkeypatch, links_per_block, most_tables
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    materialized_tables = []
    original_materialize = components.materialize

    def materialize_spy(df, label):
        materialized_tables.append(label)
        return original_materialize(df, label)

    monkeypatch.setattr(components, "materialize", materialize_spy)
    edges = build_mixed_graph_edges()
    edges_df = make_df(spark, EDGE_SCHEMA, edges).repartition(6)
    labels_df = components.connected_components(edges_df, links_per_block)
    assert_rows(labels_df, component_labels(edges).items())
    assert len(materialized_tables) <= most_tables


def test_string_vertices_are_ordered_by_code_point(spark):
    edges = [("😀", "￮"), ("b", "B"), ("B", "a"), ("", "z")]
    labels_df = components.connected_components(
        make_df(spark, "src string, dst string", edges)
    )
    assert_rows(labels_df, component_labels(edges).items())


def test_empty_graph_has_no_components(spark):
    assert_rows(components.connected_components(make_df(spark, EDGE_SCHEMA, [])), [])


def test_identity_map_links_through_secondary_identifiers(spark):
    events_df = events(
        spark,
        {"imei": "i1", "mac": "m1"},
        {"imei": "i2", "mac": "M1"},
        {"imei": "m1"},
        {},
    )
    linked = [(member, "IM:I1") for member in ("IM:I1", "IM:I2", "MC:M1")]
    assert_rows(identity.identity_map(events_df), [*linked, ("IM:M1", "IM:M1")])


def test_identity_changes_contain_only_new_identifiers_and_merged_labels(spark):
    labelled = [
        ("IM:A", "IM:A"),
        ("MC:A", "IM:A"),
        ("IM:B", "IM:B"),
        ("IM:C", "IM:C"),
        ("MC:C", "IM:C"),
    ]
    members_df = make_df(spark, "identifier string, label string", labelled)
    merges_df = make_df(spark, "label string, component string", [("IM:C", "IM:B")])
    events_df = events(spark, {"imei": "c", "mac": "a", "openudid": "new"})
    added_df, merged_df = identity.identity_changes(members_df, merges_df, events_df)
    assert_rows(added_df, [("OU:NEW", "IM:A")])
    assert_rows(merged_df, [("IM:B", "IM:A"), ("IM:C", "IM:A")])
    map_df = identity.relabel(
        members_df.union(added_df), identity.latest_merges(merges_df.union(merged_df))
    )
    assert_rows(map_df, [(member, "IM:A") for member in [*dict(labelled), "OU:NEW"]])
    for delta_df in identity.identity_changes(
        members_df, merges_df, events(spark, {"imei": "c", "mac": "c"})
    ):
        assert_rows(delta_df, [])


def test_high_fanout_identifier_is_reported_and_excluded_from_linking(spark):
    devices = [
        {"imei": "0", "mac": f"m{n}", "openudid": f"o{n // 2}"} for n in range(3)
    ]
    events_df = events(spark, *devices, devices[0], {"imei": "0"})

    assert_rows(
        identity.high_fanout_identifiers(events_df),
        [("IM:0", 3, 5, 5), ("OU:O0", 2, 3, 3)],
    )
    groups = {"MC:M0": ["MC:M0", "MC:M1", "OU:O0"], "MC:M2": ["MC:M2", "OU:O1"]}
    linked = [
        (member, False, label)
        for label, members in groups.items()
        for member in members
    ]
    assert_rows(
        identity.guarded_identity_map(events_df, 2), [("IM:0", True, "IM:0"), *linked]
    )
    assert_rows(
        identity.resolve_guarded(events_df, 2).events.groupBy("identity").count(),
        [("MC:M0", 3), ("MC:M2", 1), (None, 1)],
    )


def test_raw_identifiers_match_digests_of_either_case(spark):
    md5 = hashlib.md5(b"aa:bb").hexdigest()
    sha1 = hashlib.sha1(b"AA:BB").hexdigest()
    events_df = events(
        spark,
        {"mac": "Aa:bB", "macmd5": md5, "macsha1": "unrelated"},
        {"macsha1": sha1.upper()},
        {"imei": "other", "imeimd5": md5},
    )
    assert_rows(
        identity.hashed_links(events_df),
        [
            ("MC:AA:BB", f"MCM:{md5.upper()}", True),
            ("MC:AA:BB", f"MCS:{sha1.upper()}", False),
        ],
    )


def test_unknown_people_connect_friend_groups_but_are_not_members(spark):
    people_df = make_df(
        spark, "person_id long, age int", [(5, 20), (6, None), (7, 30), (8, 40)]
    )
    friendships_df = make_df(spark, EDGE_SCHEMA, [(5, 1), (1, 6), (7, 7)])
    assert_rows(
        friends.friend_groups(people_df, friendships_df),
        [(5, 1, 20, 2), (6, 1, None, 2), (7, 7, 30, 1), (8, 8, 40, 1)],
    )


def test_common_friend_counts_match_set_intersections(spark, no_broadcast):
    rng = random.Random(3)
    edges = [(rng.randrange(120), rng.randrange(120)) for _ in range(600)]
    edges += [(50, dst) for dst in range(300)]
    adjacency = build_adjacency(edge for edge in edges if edge[0] != edge[1])
    expected = [
        (a, b, len(adjacency[a]), len(adjacency[b]), len(adjacency[a] & adjacency[b]))
        for a in adjacency
        for b in adjacency[a]
        if a < b
    ]
    assert_rows(
        friends.common_friend_counts(make_df(spark, EDGE_SCHEMA, edges)), expected
    )


def test_identity_edges_link_primary_to_all_identifiers_without_duplicates(spark):
    events_df = events(
        spark,
        {"mac": "m", "imei": "i"},
        {"mac": "M", "imei": "I"},
        {"mac": "m", "idfamd5": "d"},
        {},
    )
    expected = [("IM:I", "IM:I"), ("IM:I", "MC:M"), ("MC:M", "MC:M"), ("MC:M", "DFM:D")]
    assert_rows(identity.identity_edges(events_df), expected)


def test_logged_digest_resolves_to_same_identity_as_raw_identifier(spark):
    digest = hashlib.md5(b"abc").hexdigest().upper()
    events_df = events(
        spark,
        {"imei": "ABC"},
        {"imeimd5": digest, "androidid": "x"},
        {"macmd5": digest},
    )
    linked = [(member, "AD:X") for member in ("AD:X", "IM:ABC", f"IMM:{digest}")]
    assert_rows(
        identity.identity_map_with_digests(events_df),
        [*linked, (f"MCM:{digest}", f"MCM:{digest}")],
    )
