"""Tests for models and scores against synthetic patterns and held-out data."""

from __future__ import annotations

import math
import random
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from bidloom.jobs import audiences, models
from bidloom.models import device_links, interests, invalid_traffic, outcomes
from bidloom.operators.identity import resolve_guarded
from bidloom.plans import estimates
from bidloom.plans.dataset import Dataset
from tests.builders import (
    BID,
    CLICK,
    IMPRESSION,
    WIN,
    events,
    make_df,
    write_events,
    read_output_lines,
)
from tests.compare import assert_rows, run_reference_query


@pytest.fixture(scope="module")
def data(spark, data_root):
    return Dataset(spark, str(data_root / "sf0.1"))


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def log_loss(labels: pd.Series, probabilities) -> float:
    return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()


@pytest.mark.parametrize(
    ("query", "outcome", "least_area"),
    [
        (estimates.click_probability_model, outcomes.OUTCOMES["click"], 0.64),
        (estimates.win_probability_model, outcomes.OUTCOMES["win"], 0.75),
    ],
)
def test_outcome_models_beat_base_rate_on_held_out_days(
    spark, data, query, outcome, least_area
):
    sessions = run_reference_query(
        data,
        f"""SELECT sessionid, min(event_time) FILTER ({outcome.example}) >= '2026-03-12' AS later,
                   bool_or({outcome.success})::INT AS label
            FROM timed_events WHERE sessionid <> '' GROUP BY 1 HAVING later IS NOT NULL""",
    )
    scored = query(spark, data.folder).toPandas()
    held_out = sessions[sessions.later]
    assert_rows(
        zip(scored.sessionid, scored[outcome.label]),
        zip(held_out.sessionid, held_out.label),
    )

    labels = scored[outcome.label] == 1
    base_rate = sessions[~sessions.later].label.mean()
    assert scored.probability.between(0, 1, inclusive="neither").all()
    assert area_under_curve(labels, scored.probability) >= least_area
    assert log_loss(labels, scored.probability) < log_loss(labels, base_rate)


def test_win_model_avoids_label_leakage_and_handles_invalid_prices(spark, tmp_path):
    def make_bid(session_id, day, price, **fields):
        bid_fields = {
            "requestdate": f"2026-03-{day} 10:00:00",
            "bidprice": price,
            "bidfloor": 1000.0,
        }
        return {**BID, "sessionid": session_id, **bid_fields, **fields}

    training = [
        make_bid(f"s{n}", "02", 500.0 + 20 * n, iswin=int(n > 100)) for n in range(200)
    ]
    invalid = [
        make_bid(str(price), "12", price) for price in (math.nan, math.inf, -1.0, None)
    ]
    held_out = [
        make_bid("won", "12", 4000.0, **WIN),
        *[make_bid("lost", "12", 4000.0)] * 2,
        make_bid("low", "12", 600.0),
    ]
    events_path = write_events(tmp_path / "e.parquet", *training, *invalid, *held_out)
    model_path = str(tmp_path / "model")
    scored_df = models.train_model(
        spark, events_path, model_path, "win", date(2026, 3, 12)
    )

    probabilities = {row.sessionid: row.probability for row in scored_df.collect()}
    assert len(probabilities) == scored_df.count() == 7
    assert all(0 < probability < 1 for probability in probabilities.values())
    assert probabilities["won"] == probabilities["lost"] > probabilities["low"]
    all_scored_df = models.score_sessions(spark, events_path, model_path, "win")
    assert_rows(
        all_scored_df.where(all_scored_df.sessionid.isin(*probabilities)), scored_df
    )


def test_click_model_learns_synthetic_pattern_without_label_leakage(spark, tmp_path):
    def make_session(session_id, day, slot_type, clicked):
        shared = {
            "sessionid": session_id,
            "requestdate": f"2026-03-{day} 10:00:00",
            "adspacetype": slot_type,
        }
        return [{**IMPRESSION, **shared}] * 2 + [
            {**CLICK, **shared, "client": 9}
        ] * clicked

    sessions = [(f"s{n}", "11", n % 2, n % 2) for n in range(100)]
    sessions += [("hit", "12", 1, 1), ("miss", "12", 1, 0), ("dull", "12", None, 0)]
    sessions += [
        ("", "12", 1, 1),
        (None, "12", 1, 1),
        ("undated", "99", 1, 1),
        ("s0", "12", 1, 0),
    ]
    events_path = write_events(
        tmp_path / "e.parquet", *[row for s in sessions for row in make_session(*s)]
    )
    scored_df = models.train_model(
        spark, events_path, str(tmp_path / "model"), "click", date(2026, 3, 12)
    )

    assert_rows(scored_df.drop("probability"), [("hit", 1), ("miss", 0), ("dull", 0)])
    probabilities = dict(scored_df.drop("clicked").collect())
    assert probabilities["hit"] == probabilities["miss"] > 0.5 > probabilities["dull"]


def test_segments_and_lookalikes_match_synthetic_interests(spark):
    # Once a SparkSession has observed a metric, it can no longer be serialized with a model.
    spark.range(1).observe(Observation(), F.count("*")).collect()
    rows = [
        (f"{topic}{n:02}", topic, 1 + n % 3)
        for topic in ("car", "食")
        for n in range(12)
    ]
    profiles_df = make_df(spark, "user_id string, tag string, weight long", rows)
    segment_counts_df = interests.cluster_users(profiles_df).groupBy("segment").count()
    assert_rows(segment_counts_df.select("count"), [(12,), (12,)])

    seed_df = make_df(
        spark, "user_id string", [("食00",), ("食00",), ("食05",), ("unseen",), (None,)]
    )
    selected_df = interests.lookalike_audience(profiles_df, seed_df).where("selected")
    assert_rows(selected_df.select("user_id"), [("食01",), ("食02",), ("食03",)])


def test_clusters_are_compact_and_centroids_are_saved(spark, data, tmp_path):
    input_paths = data.paths("ad_events", "stop_words")
    members = audiences.audience_clusters(spark, *input_paths, str(tmp_path)).toPandas()
    weights = run_reference_query(data, "FROM user_keyword_weights")
    weight_matrix = weights.pivot(
        index="user_id", columns="tag", values="weight"
    ).fillna(0)
    vectors = weight_matrix.div(np.sqrt((weight_matrix**2).sum(axis=1)), axis=0)
    assert_rows(
        zip(members.user_id, members.keywords), (weight_matrix > 0).sum(axis=1).items()
    )

    segments = members.set_index("user_id").segment[vectors.index]
    centroids = vectors.groupby(segments).mean()
    sq_dists = 1 - 2 * vectors @ centroids.T + (centroids**2).sum(axis=1)
    assigned_sq_dists = sq_dists.to_numpy()[
        np.arange(len(segments)), centroids.index.get_indexer(segments)
    ]
    assert set(segments) <= set(range(12))
    assert (assigned_sq_dists <= sq_dists.min(axis=1) + 1e-9).mean() >= 0.95
    assert assigned_sq_dists.mean() <= 0.95 * (1 - (vectors.mean() ** 2).sum())

    sizes = segments.value_counts().to_dict()
    expected = [
        (s, sizes[s], tag, mean) for (s, tag), mean in centroids.stack().items() if mean
    ]
    assert_rows(spark.read.parquet(str(tmp_path / "centres")), expected)


def test_large_vocabulary_has_no_feature_index_collisions(spark):
    profiles_df = spark.range(200_000).selectExpr(
        "string(id) AS user_id", "concat('K', id) AS tag", "3L AS weight"
    )
    vectors_df = interests.interest_vectors(profiles_df).select(
        F.unwrap_udt("features").alias("vector")
    )
    assert vectors_df.where("vector.values = array(1D)").distinct().count() == 200_000


def test_lookalikes_are_top_decile_of_non_seed_users(spark, data, tmp_path):
    input_paths = data.paths("ad_events", "stop_words")
    result_df = audiences.lookalike_audience(
        spark, *input_paths, str(tmp_path / "out"), "apptype = 2"
    )
    reference = run_reference_query(
        data,
        """SELECT user_id, string_agg(tag || ':' || weight ORDER BY tag) AS profile,
                  user_id IN (SELECT user_id FROM identified_events WHERE apptype = 2) AS known
           FROM user_keyword_weights GROUP BY user_id""",
    )
    users = result_df.toPandas().merge(reference, on=["user_id", "known"])
    assert len(users) == len(reference) == result_df.count()
    assert (users.groupby("profile").score.nunique() == 1).all()
    assert area_under_curve(users.known, users.score) >= 0.75

    candidates = users[~users.known].sort_values(
        ["score", "user_id"], ascending=[False, True]
    )
    top_decile = sorted(candidates.user_id[: math.ceil(len(candidates) / 10)])
    assert (
        sorted(users[users.selected].user_id)
        == top_decile
        == read_output_lines(tmp_path / "out")
    )


def test_flags_synthetic_bots_but_not_legitimate_users(spark):
    # Synthetic traffic: 40 legitimate users and one bot per invalid traffic signal.
    rng = random.Random(1)

    def make_session(imei, index, hour, click_delay, app="news", **fields):
        shared = {"imei": imei, "sessionid": f"{imei}-{index}", "appid": app, **fields}
        time_prefix = f"2026-03-02 {hour:02}:{index:02}:"
        yield {**IMPRESSION, **shared, "requestdate": time_prefix + "00"}
        if click_delay is not None:
            yield {**CLICK, **shared, "requestdate": f"{time_prefix}{click_delay:02}"}

    rows = [{}, {**CLICK, "appid": "news", "requestdate": "never"}]
    for n in range(24):
        for user in range(40):
            rows += make_session(
                f"user{user}",
                n,
                rng.randrange(9, 21),
                9 if rng.random() < 0.1 else None,
            )
        rows += make_session("clicker", n, 12, 9, app="farm")
        rows += make_session("hasty", n, 12, 0 if n < 7 else None)
        rows += make_session("sleepless", n, n, None)
        rows += make_session(f"churner{n // 2:02}", n, 12, None, mac=f"m{(n + 1) // 2}")
    scores = invalid_traffic.invalid_traffic_scores(events(spark, *rows)).toPandas()

    assert scores.score.between(0, 1).all()
    assert scores.entity_type.value_counts().to_dict() == {"device": 44, "app": 2}
    expected_flagged = {
        "IM:CLICKER",
        "IM:HASTY",
        "IM:SLEEPLESS",
        "IM:CHURNER00",
        "farm",
    }
    assert set(scores[scores.flagged].entity) == expected_flagged


def test_score_increases_with_identifier_churn_and_placeholders_are_not_flagged(spark):
    # Synthetic traffic: three devices that rotate IMEIs, plus unrelated devices sharing two placeholder IMEIs.
    def make_farm(size):
        shared = {
            "mac": f"m{size}",
            "androidid": f"farm{size}",
            "ip": f"10.0.0.{size}",
            "appid": f"app{size}",
        }
        return [
            {**shared, "imei": f"{size}-{i}", "device": f"spoofed{i}"}
            for i in range(size)
        ]

    zero_imei = [{"imei": "0" * 15, "mac": f"z{n}", "appid": "news"} for n in range(30)]
    cloned = [
        {
            "imei": "35",
            "mac": f"c{n}",
            "appid": "news",
            "ip": str(n),
            "device": str(n % 4),
        }
        for n in range(30)
    ]
    anonymous = [
        {"imei": "0" * 15, "requestdate": f"20260302{hour:02}0000"}
        for hour in range(24)
    ]
    events_df = events(
        spark,
        *make_farm(5),
        *make_farm(6),
        *make_farm(200),
        *zero_imei,
        *cloned,
        *cloned[:1] * 99,
        *anonymous,
    )
    scores = (
        invalid_traffic.invalid_traffic_scores(events_df).toPandas().set_index("entity")
    )

    assert scores.score[
        ["AD:FARM5", "AD:FARM6", "AD:FARM200"]
    ].tolist() == pytest.approx([0.4, 0.5, 0.985])
    assert set(scores.index[scores.flagged]) == {"AD:FARM6", "AD:FARM200", "app200"}
    assert scores.events[scores.entity_type == "device"].sum() == events_df.count()


@pytest.mark.parametrize("min_score", [0.2, 0.5])
def test_device_links_match_brute_force_pairwise_scores(spark, min_score):
    rng = random.Random(2)
    rows = [
        {
            "imei": f"D{rng.randrange(60):02}",
            "ip": rng.choice(
                ["gateway", "", "null", None, *[f"home{rng.randrange(50)}"] * 3]
            ),
            "appid": f"app{rng.randrange(8)}",
        }
        for _ in range(400)
    ]
    valid = pd.DataFrame(rows).query("ip.notna() and ip not in ('', 'null')")
    ips = valid.groupby("imei").ip.agg(set)
    devices_per_ip = valid.groupby("ip").imei.nunique()
    apps = pd.DataFrame(rows).groupby("imei").appid.agg(set)

    def score_pair(a, b):
        ip_score = max(
            (0.8 / (devices_per_ip[ip] - 1) for ip in ips[a] & ips[b]), default=0
        )
        app_similarity = len(apps[a] & apps[b]) / min(len(apps[a]), len(apps[b])) / 3
        return float(ip_score * (1 + app_similarity) / 2)

    pairs = [
        (f"IM:{a}", f"IM:{b}", score_pair(a, b))
        for a in ips.index
        for b in ips.index
        if a < b
    ]
    links_df = device_links.find_probable_links(events(spark, *rows), min_score + 1e-9)
    expected = [pair for pair in pairs if pair[2] >= min_score + 1e-9]
    assert expected
    assert_rows(links_df.select("identity_a", "identity_b", "score"), expected)


def test_most_device_links_match_held_out_account_ids(spark, data):
    logged_in_df = resolve_guarded(data.events()).events.where(
        "lower(trim(userid)) NOT IN ('', 'null')"
    )
    accounts = (
        logged_in_df.select("identity", "userid")
        .toPandas()
        .groupby("identity")
        .userid.agg(set)
    )
    account_matches = [
        bool(accounts[link.identity_a] & accounts[link.identity_b])
        for link in estimates.probable_device_links(spark, data.folder).collect()
        if link.identity_a in accounts and link.identity_b in accounts
    ]
    assert len(account_matches) >= 100
    assert np.mean(account_matches) >= 0.8
