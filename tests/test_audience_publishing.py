"""Tests for partner-facing outputs: the audience change feed and the k-anonymous audience map."""

from __future__ import annotations

from collections import Counter
from datetime import date, timedelta
from random import Random
from unittest import mock

import pytest

from bidloom.jobs.audiences import anonymous_audience_map, audience_change_feed
from bidloom.operators import anonymity
from bidloom.tables import PROFILE_DAYS
from tests.builders import make_df, write_events, write_lines
from tests.compare import assert_rows
from tests.failures import Stopped, stop_after_rename, stop_before_rename


def day(offset):
    return date(2026, 3, 1) + timedelta(offset)


def write_profiles(spark, path, rows):
    dated_rows = [(user, day(offset), tags) for user, offset, tags in rows]
    make_df(spark, PROFILE_DAYS.schema, dated_rows).write.parquet(str(path))
    return str(path)


def test_incremental_feed_with_failures_matches_daily_recomputation(spark, tmp_path):
    rng, weights, rows = Random(0), Counter(), []
    for user, offset in [
        (user, n) for user in "abcdef" for n in (0, 1, 2, 3, 9, 10, 12)
    ]:
        tag_weights = [
            (rng.choice(["K", "k:1"]), rng.randrange(3))
            for _ in range(rng.randrange(3))
        ]
        rows.append(
            (
                user,
                offset,
                ",".join([*(f"{tag}:{n}" for tag, n in tag_weights), "broken"]),
            )
        )
        for tag, weight in tag_weights:
            weights[tag, user, offset] += weight
    expected = []
    for tag, user in {key[:2] for key in weights}:
        sums = [
            sum(weights[tag, user, n - lag] for lag in range(4)) for n in range(-1, 13)
        ]
        changes = [
            (n, curr)
            for n, (prev, curr) in enumerate(zip(sums, sums[1:]))
            if (prev < 3) != (curr < 3)
        ]
        expected += [
            (day(n), tag, user, "remove" if curr < 3 else "add", curr)
            for n, curr in changes
        ]

    def publish(profiles_path):
        return audience_change_feed(
            spark, profiles_path, str(tmp_path / "feed"), window_days=4, least_weight=3
        )

    initial_path = write_profiles(
        spark, tmp_path / "early", [row for row in rows if row[1] <= 2]
    )
    assert_rows(publish(initial_path), [row for row in expected if row[0] <= day(2)])
    initial_commits = set(tmp_path.glob("feed/audience_changes/*/*"))
    all_profiles_path = write_profiles(spark, tmp_path / "all", rows)
    for inject_failure in (stop_before_rename, stop_after_rename):
        with inject_failure(), pytest.raises(Stopped):
            publish(all_profiles_path)
    assert_rows(publish(all_profiles_path), expected)
    assert {
        path for commit in initial_commits for path in commit.parent.glob("commit=*")
    } == initial_commits


def test_user_with_deleted_profiles_is_removed_next_day(spark, tmp_path):
    feed_path = str(tmp_path / "feed")
    assert audience_change_feed(
        spark, write_profiles(spark, tmp_path / "none", []), feed_path
    ).isEmpty()
    audience_change_feed(
        spark, write_profiles(spark, tmp_path / "first", [("a", 0, "K:5")]), feed_path
    )
    feed_df = audience_change_feed(
        spark, write_profiles(spark, tmp_path / "later", [("b", 1, "K:1")]), feed_path
    )
    assert_rows(
        feed_df, [(day(0), "K", "a", "add", 5), (day(1), "K", "a", "remove", 0)]
    )


def test_coarsen_matches_iterative_geohash_truncation(spark):
    rng = Random(0)
    remaining = [
        (f"K{int(rng.expovariate(0.5))}", "".join(rng.choices("wwx", k=8)))
        for _ in range(600)
    ]
    counts = [(*group, persons) for group, persons in Counter(remaining).items()]
    expected = []
    for precision in range(8, -1, -1):
        groups = Counter((tag, cell[:precision]) for tag, cell in remaining)
        expected += [
            (*group, persons) for group, persons in groups.items() if persons >= 4
        ]
        remaining = [
            (tag, cell) for tag, cell in remaining if groups[tag, cell[:precision]] < 4
        ]
    assert remaining and {len(zone) for _, zone, _ in expected} == set(range(9))
    assert_rows(
        anonymity.coarsen(
            make_df(spark, "tag string, zone string, persons long", counts), 4
        ),
        expected,
    )


def test_audience_map_counts_distinct_persons_and_validates_before_writing(
    spark, tmp_path
):
    beijing = {"lat": "39.9", "long": "116.4"}
    shanghai = {"lat": "31.2", "long": "121.5"}
    events_path = write_events(
        tmp_path / "events.parquet",
        {"imei": "a", "mac": "a", **beijing},
        {"mac": "a", "keywords": "golf|wine"},
        *[{"imei": "b", "keywords": "golf", **shanghai}] * 3,
        {"imei": "nowhere", "keywords": "wine"},
    )
    inputs = spark, events_path, write_lines(tmp_path / "stop.txt", "the")
    assert_rows(
        anonymous_audience_map(*inputs, str(tmp_path / "map"), least_persons=2),
        [("Kgolf", "w", 2)],
    )
    with mock.patch.object(
        anonymity, "coarsen", lambda cells_df, _: cells_df
    ), pytest.raises(ValueError):
        anonymous_audience_map(*inputs, str(tmp_path / "unsafe"), least_persons=2)
    assert not (tmp_path / "unsafe").exists()
