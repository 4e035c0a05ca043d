"""Tests for audience sizes, segment rules, co-occurrence counts and rankings."""

from __future__ import annotations

import random
from collections import Counter
from datetime import date
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from bidloom.jobs.audiences import audience_segment_export
from bidloom.operators import activity, audiences
from bidloom.operators.audiences import SegmentRule
from bidloom.operators.cooccurrence import cooccurrence_counts
from bidloom.operators.ranking import row_at_fraction
from tests.builders import IMPRESSION, events, make_df, write_events, read_output_lines
from tests.compare import assert_rows
from tests.task_metrics import measure_query

PROFILES_SCHEMA = "user_id string, tag string, weight long"
OWNER_ITEMS_SCHEMA = "owner long, item string"


@pytest.fixture
def identities(spark):
    pairs = [("IM:A", "IM:A"), ("MC:A", "IM:A"), ("IM:B", "IM:B"), ("IM:C", "IM:C")]
    return make_df(spark, "identifier string, component string", pairs)


@pytest.fixture
def profiles(spark):
    rows = [
        ("IM:A", "x", 1),
        ("MC:A", "x", 1),
        ("MC:A", "y", 1),
        ("IM:B", "x", 1),
        ("IM:C", "z", 5),
    ]
    return make_df(spark, PROFILES_SCHEMA, rows)


@pytest.mark.parametrize(
    ("rule", "members"),
    [
        (SegmentRule(required={"x": 2}), ["IM:A", "MC:A"]),
        (SegmentRule(required={"x": 1}, excluded={"y": 1}), ["IM:B"]),
        (SegmentRule(alternatives={"y": 2, "z": 5}), ["IM:C"]),
        (SegmentRule(excluded={"x": 2}), ["IM:B", "IM:C"]),
    ],
)
def test_segment_rule_selects_all_identifiers_of_matching_persons(
    profiles, identities, rule, members
):
    members_df = audiences.segment_members(profiles, identities, rule)
    assert sorted(row.identifier for row in members_df.collect()) == members


def test_segment_export_overwrites_previous_output(spark, tmp_path):
    events_path = write_events(
        tmp_path / "e.parquet", {"imei": "a", "mac": "m", "client": 1}, {"imei": "b"}
    )
    for rule_type, expected in [("required", ["IM:A", "MC:M"]), ("excluded", ["IM:B"])]:
        audience_segment_export(
            spark, events_path, str(tmp_path / "out"), **{rule_type: {"D000100001": 1}}
        )
        assert read_output_lines(tmp_path / "out") == expected


def test_audience_sizes_count_users_and_persons(profiles, identities):
    sizes_df = audiences.tag_audience_sizes(profiles, identities)
    assert_rows(sizes_df, [("x", 3, 3, 2), ("y", 1, 1, 1), ("z", 5, 1, 1)])


def test_reach_counts_distinct_persons(spark, identities):
    viewers = [{"imei": "a"}, {"imei": "a"}, {"mac": "a"}, {"imei": "b"}, {}]
    impressions = [{**IMPRESSION, "adorderid": 1, **viewer} for viewer in viewers]
    events_df = events(
        spark, *impressions, {**IMPRESSION, "adorderid": 2}, {**IMPRESSION, "imei": "a"}
    )
    reach_df = audiences.reach_and_frequency(events_df, identities)
    assert_rows(reach_df, [(1, 5, 4, 2, 1, 2.0), (2, 1, 0, 0, 0, None)])


@pytest.mark.parametrize(
    ("min_shared", "items_per_band", "entries_per_shard"),
    [(2, 1000, 10**6), (1, 16, 10**6), (3, 30, 300)],
)
def test_cooccurrence_counts_match_brute_force(
    spark, min_shared, items_per_band, entries_per_shard
):
    rng = random.Random(5)
    items = [f"item{i}" for i in range(90)]
    baskets = [
        items,
        items[:60],
        *[rng.sample(items, rng.randint(1, 6)) for _ in range(200)],
    ]
    owner_items = [
        (owner, item) for owner, basket in enumerate(baskets) for item in basket
    ]
    item_counts = Counter(item for _, item in owner_items)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )

    owner_items_df = make_df(spark, OWNER_ITEMS_SCHEMA, owner_items)
    assert_rows(
        cooccurrence_counts(
            owner_items_df, min_shared, items_per_band, entries_per_shard
        ),
        [
            (a, b, item_counts[a], item_counts[b], n)
            for (a, b), n in pair_counts.items()
            if n >= min_shared
        ],
    )


def test_sharded_cooccurrence_avoids_pair_explosion_for_large_basket(spark):
    large_basket_df = spark.range(4000).selectExpr("-1L AS owner", "string(id) AS item")
    owner_items_df = large_basket_df.union(
        large_basket_df.selectExpr("bigint(item)", "item")
    )
    metrics = measure_query(
        spark, lambda: cooccurrence_counts(owner_items_df, 2, entries_per_shard=1000)
    )
    assert 4000 < metrics.rows_shuffled < 10 * 4000


@pytest.mark.parametrize("items_per_band", [1000, 15])
def test_tile_pruning_keeps_top_k_pairs_per_item(spark, items_per_band):
    rng = random.Random(6)
    baskets = [rng.sample([f"item{i}" for i in range(50)], 6) for _ in range(150)]
    owner_items_df = make_df(
        spark,
        OWNER_ITEMS_SCHEMA,
        [(owner, item) for owner, basket in enumerate(baskets) for item in basket],
    )
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    rows = cooccurrence_counts(
        owner_items_df, 1, items_per_band, 300, best_partners=2
    ).collect()
    actual = {(row.item_a, row.item_b): row.shared for row in rows}
    assert actual.items() < pair_counts.items()
    for item in set().union(*baskets):
        ranked = sorted(
            (-n, *set(pair) - {item}, pair)
            for pair, n in pair_counts.items()
            if item in pair
        )
        assert all(pair in actual for *_, pair in ranked[:2])


def test_cooccurrence_drops_pairs_below_min_support(spark):
    assert_rows(
        cooccurrence_counts(
            make_df(spark, OWNER_ITEMS_SCHEMA, [(1, "a"), (1, "b")]), 2
        ),
        [],
    )


def test_keyword_affinity_ranks_pairs_and_reports_lift(spark):
    interests = {"u": "abc", "v": "abc", "w": "ac", "x": "d"}
    rows = [(user, tag, 9) for user, tags in interests.items() for tag in tags]
    assert_rows(
        audiences.keyword_affinity(make_df(spark, PROFILES_SCHEMA, rows), k=1),
        [("a", "c", 1, 3, 4 / 3), ("b", "a", 1, 2, 4 / 3), ("c", "a", 1, 3, 4 / 3)],
    )


def test_top_keyword_share_includes_dropped_keywords_in_denominator(spark):
    profiles_df = make_df(
        spark, PROFILES_SCHEMA, [("u", "b", 1), ("u", "a", 1), ("u", "c", 2)]
    )
    assert_rows(
        audiences.top_keywords(profiles_df, 2),
        [("u", "c", 1, 2, 0.5), ("u", "a", 2, 1, 0.25)],
    )


@pytest.mark.parametrize(
    ("fraction", "place"), [("1/10", 101), ("2/3", 668), ("1", 1001)]
)
def test_row_at_fraction_is_exact_with_ties(spark, configure, fraction, place):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [(i % 3, i) for i in range(1001)]
    order_by = [F.desc("score"), F.col("id")]
    actual = row_at_fraction(
        make_df(spark, "score int, id int", rows), order_by, Fraction(fraction)
    )
    assert tuple(actual) == sorted(rows, key=lambda row: (-row[0], row[1]))[place - 1]


def test_visit_ends_only_when_inactivity_exceeds_session_gap(spark):
    times = ["10:00:00", "10:00:00", "10:29:59", "10:59:59", "11:30:00", "never"]
    events_df = events(
        spark, *[{"imei": "a", "requestdate": f"2026-03-02 {time}"} for time in times]
    )
    visits = [
        (f"{v.began:%X}", f"{v.ended:%X}", v.events)
        for v in activity.user_visits(events_df).collect()
    ]
    assert_rows(visits, [("10:00:00", "10:59:59", 4), ("11:30:00", "11:30:00", 1)])


def test_retention_counts_distinct_users_per_day(spark):
    user_days = [("a", 2), ("a", 4), ("a", 4), ("b", 2), ("c", 4), ("c", 99), (None, 2)]
    events_df = events(
        spark,
        *[{"imei": u, "requestdate": f"2026-3-{day} 10:00:00"} for u, day in user_days],
    )
    march_2 = date(2026, 3, 2)
    march_4 = date(2026, 3, 4)
    expected = [(march_2, 0, 2, 1.0), (march_2, 2, 1, 0.5), (march_4, 0, 1, 1.0)]
    assert_rows(activity.retention(events_df), expected)
