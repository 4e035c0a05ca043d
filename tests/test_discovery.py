"""Tests comparing hotspots, segments, influence and recommendations with brute-force implementations."""

from __future__ import annotations

from collections import Counter
from datetime import date
from fractions import Fraction
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from bidloom.functions.geo import CELLS_PER_AXIS, geohash
from bidloom.models.recommendations import PRIOR_APPS, recommend_apps
from bidloom.operators.hotspots import cluster_cells, location_hotspots
from bidloom.operators.influence import friend_influence
from bidloom.operators.itemsets import closed_itemsets, interest_segments
from bidloom.plans import estimates
from bidloom.plans.dataset import Dataset
from bidloom.plans.sql_views import as_time, components, build_statement
from tests.brute_force import component_labels, build_adjacency
from tests.builders import events, make_df, texts
from tests.compare import assert_rows, connect


@pytest.mark.parametrize(
    ("first_row", "within_m", "least"), [(836_500, 500, 9), (545_000, 300, 4)]
)
def test_tiled_clustering_matches_brute_force_dbscan(spark, first_row, within_m, least):
    rng = Random(0)
    grid_cells = {(rng.randrange(800), rng.randrange(800)) for _ in range(1100)}
    grid_cells |= {(x, y) for x in range(240, 270) for y in range(20)} | {
        (8 * n, 400) for n in range(100)
    }
    x, y = (np.array(sorted(grid_cells)) + [850_000.5, first_row + 0.5]).T
    lat = y / CELLS_PER_AXIS * 180 - 90
    lon = x / CELLS_PER_AXIS * 360 - 180
    person_counts = np.array([rng.randint(1, 3) for _ in grid_cells])
    points_df = make_df(
        spark, "north double, east double, persons long", zip(lat, lon, person_counts)
    )
    cells_df = points_df.select(
        geohash(F.col("north"), F.col("east")).alias("geohash"), "persons"
    )
    geohashes = np.array([row.geohash for row in cells_df.collect()], object)

    lat = np.radians(lat)[:, None]
    lon = np.radians(lon)[:, None]
    cos_lat_product = np.cos(lat) * np.cos(lat.T)
    haversine = (
        np.sin((lat - lat.T) / 2) ** 2
        + cos_lat_product * np.sin((lon - lon.T) / 2) ** 2
    )
    is_neighbor = 2 * 6_371_000 * np.arcsin(np.sqrt(haversine)) <= within_m
    is_core = is_neighbor @ person_counts >= least
    labels = component_labels(
        geohashes[np.argwhere(is_neighbor & is_core & is_core[:, None])]
    )
    hotspots = [
        min(map(labels.get, geohashes[row & is_core]), default=None)
        for row in is_neighbor
    ]
    roles = [
        "core" if core else "edge" if hotspot else "none"
        for core, hotspot in zip(is_core, hotspots)
    ]
    assert len(set(roles)) == 3 and len(set(hotspots)) > 5
    assert_rows(
        cluster_cells(cells_df, within_m, least),
        zip(geohashes, person_counts.tolist(), roles, hotspots),
    )


def test_hotspots_count_linked_identifiers_as_one_person(spark):
    events_df = events(
        spark,
        *[
            {"imei": str(n), "mac": "m", "lat": "39.9", "long": "116.4"}
            for n in range(9)
        ],
    )
    assert_rows(location_hotspots(events_df).drop("geohash"), [(1, "none", None)])


def test_closed_itemsets_match_basket_intersections_of_any_length(spark, no_broadcast):
    rng = Random(0)
    long_itemset = {f"w{n}" for n in range(60)}
    baskets = [{"all", *rng.sample("abcdefg", rng.randint(0, 4))} for _ in range(60)]
    baskets += [{"all", *long_itemset, extra} for extra in "aaab"] + [
        {"all", *long_itemset, *"abcdefg", "rare"}
    ]
    closed = set()
    for basket in map(frozenset, baskets):
        closed |= {basket, *[basket & itemset for itemset in closed]}

    def count_support(items):
        return sum(set(items) <= basket for basket in baskets)

    expected = [
        (items, count_support(items), [count_support([item]) for item in items])
        for items in map(sorted, closed)
    ]
    owner_items = [
        (owner, item) for owner, basket in enumerate(baskets) for item in basket
    ]
    itemsets_df = closed_itemsets(
        make_df(spark, "owner int, item string", owner_items), 3
    )
    assert_rows(itemsets_df, [row for row in expected if row[1] >= 3])


def test_segment_min_support_is_relative_to_persons_with_keywords(spark):
    interests = ["golf|wine|the"] * 3 + ["golf|cars"] * 2 + ["news"] * 5 + [""] * 10
    events_df = events(
        spark,
        *[
            {"imei": str(n), "keywords": keywords}
            for n, keywords in enumerate(interests)
        ],
    )
    stop_words_df = texts(spark, ["the"]).toDF("word")
    assert_rows(
        interest_segments(events_df, stop_words_df, 2, Fraction(21, 100)),
        [("Kgolf|Kwine", 2, 3, 2.0)],
    )
    assert interest_segments(events(spark), stop_words_df).isEmpty()


def test_influence_matches_exact_pagerank_within_tolerance(spark):
    rng = Random(0)
    edges = [(rng.randrange(60), rng.randrange(60)) for _ in range(120)]
    edges += (
        [(100, leaf) for leaf in range(101, 400)]
        + [(n, n + 1) for n in range(400, 500)]
        + [(900, 900)]
    )
    graph = build_adjacency(edge for edge in edges if edge[0] != edge[1])
    ids = sorted({person for edge in edges for person in edge} | {901})
    transition_matrix = np.array(
        [
            [1 / len(graph[src]) if src in graph[dst] else 0 for src in ids]
            for dst in ids
        ]
    )
    exact_scores = np.linalg.solve(
        np.eye(len(ids)) - 0.85 * transition_matrix, np.full(len(ids), 0.15)
    )
    persons_df = make_df(spark, "person_id long", zip([100, 901]))
    friendships_df = make_df(spark, "src long, dst long", edges)
    actual = sorted(
        friend_influence(persons_df, friendships_df, friends_per_list=16).collect()
    )
    assert [row[:2] for row in actual] == [
        (person, len(graph[person])) for person in ids
    ]
    assert [row.influence for row in actual] == pytest.approx(exact_scores, rel=1e-3)
    assert_rows(
        friend_influence(persons_df, friendships_df.limit(0)),
        [(100, 0, 0.15), (901, 0, 0.15)],
    )


def test_recommendations_match_brute_force_and_ignore_holdout_events(spark):
    rng, apps = Random(0), range(30)
    histories = [
        set(rng.choices(apps, [1 / (1 + app) for app in apps], k=1 + n % 7))
        for n in range(80)
    ]
    histories.append(set(apps) - {3, 4})
    app_counts = Counter(app for history in histories for app in history)
    category_counts = Counter(app % 4 for app in app_counts.elements())
    expected = []
    for person, history in enumerate(histories):
        usage = Counter(app % 4 for app in history)
        affinity = {
            cat: usage[cat] + PRIOR_APPS * n / app_counts.total()
            for cat, n in category_counts.items()
        }
        raw_scores = {
            app: affinity[app % 4] * n / category_counts[app % 4]
            for app, n in app_counts.items()
        }
        top_apps = sorted(
            set(apps) - history, key=lambda app: (-round(raw_scores[app], 12), str(app))
        )[:5]
        scores = [
            (str(app), raw_scores[app] / sum(affinity.values())) for app in top_apps
        ]
        expected += [
            (f"IM:{person}", rank, *score) for rank, score in enumerate(scores, 1)
        ]
    rows = [
        {
            "imei": str(person),
            "appid": str(app),
            "apptype": app % 4,
            "requestdate": "2026-03-11 23:59:59",
        }
        for person, history in enumerate(histories)
        for app in history
    ]
    holdout = [
        row | {"mac": "joins all", "appid": "new", "requestdate": "2026-03-12 00:00:00"}
        for row in rows
    ]
    events_df = events(
        spark, *rows, *rows[:9], *holdout, rows[0] | {"imei": "appless", "appid": None}
    )
    assert_rows(recommend_apps(events_df, date(2026, 3, 12), 5), expected)


def test_recommendations_beat_popularity_baseline_on_holdout(spark, data_root):
    data = Dataset(spark, str(data_root / "sf0.1"))
    conn = connect(data.folder)
    conn.register(
        "recommended", estimates.app_recommendations(spark, data.folder).toArrow()
    )
    counts_sql = "SELECT count(*), count(adopted.appid) FROM {} LEFT JOIN adopted USING (component, appid)"
    query = build_statement(
        f"FROM ({counts_sql.format('recommended')}), ({counts_sql.format('popular')})",
        dated=f"SELECT *, {as_time('requestdate')} < '2026-03-12' AS is_earlier FROM identified_events",
        links="SELECT user_id AS src, unnest(ids) AS dst FROM dated WHERE is_earlier",
        linked=components("links"),
        seen="""SELECT DISTINCT component, appid, is_earlier
                FROM (SELECT *, unnest(ids) AS vertex FROM dated) JOIN linked USING (vertex)
                WHERE appid <> ''""",
        adopted="FROM seen WHERE NOT is_earlier",
        known="FROM seen WHERE is_earlier",
        popular="""
            FROM (FROM (SELECT DISTINCT component FROM known),
                       (SELECT appid, count(*) AS n FROM known GROUP BY 1))
            ANTI JOIN known USING (component, appid)
            QUALIFY row_number() OVER (PARTITION BY component ORDER BY n DESC, appid) <= 10""",
    )
    [(row_count, hits, baseline_row_count, baseline_hits)] = conn.sql(query).fetchall()
    assert row_count == baseline_row_count and hits >= 1.1 * baseline_hits
