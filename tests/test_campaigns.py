"""Tests for campaign planning, campaign reporting and ad market analytics."""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta
from random import Random

import pytest
from pyspark.sql import functions as F

from bidloom.models.inventory import SERIES_KEYS, forecast_inventory
from bidloom.operators import campaigns, market
from bidloom.plans import estimates
from bidloom.plans.dataset import Dataset
from bidloom.storage.scratch import materialize
from tests.builders import (
    BID,
    CLICK,
    IMPRESSION,
    WIN,
    make_tag_dictionaries,
    events,
    make_df,
)
from tests.compare import assert_rows, run_reference_query
from tests.task_metrics import measure_query

AD_REQUEST = {"requestmode": 1, "processnode": 3}


def test_insights_count_distinct_persons_and_rank_by_clicker_share(spark):
    click = {**CLICK, "advertisersid": 4}
    events_df = events(
        spark,
        *[{**click, "imei": "a", "keywords": "golf"}] * 2,
        {"imei": "b", "mac": "b", "keywords": "golf|wine"},
        {**click, "mac": "b"},
        {**CLICK, "imei": "c"},
        {"imei": "d"},
        click,
    )
    expected = [(4, "Kgolf", 1, 2, 2, 2, 200.0), (4, "D000100004", 2, 2, 2, 4, 100.0)]
    assert_rows(
        campaigns.audience_insights(events_df, make_tag_dictionaries(spark), k=2),
        expected,
    )


@pytest.mark.parametrize("limit", ["10MB", "2KB"], ids=["small map", "large map"])
def test_insights_scan_events_twice_including_identity_resolution(
    spark, configure, limit
):
    configure("spark.sql.autoBroadcastJoinThreshold", limit)
    num_rows = 100_000
    exprs = [
        "md5(string(id % 500)) AS imei",
        "3 AS requestmode",
        "1 AS iseffective",
        "4 AS advertisersid",
    ]
    events_df = (
        spark.range(num_rows)
        .selectExpr(*exprs)
        .unionByName(events(spark), allowMissingColumns=True)
    )
    materialized_df = materialize(events_df, "events")
    metrics = measure_query(
        spark,
        lambda: campaigns.audience_insights(
            materialized_df, make_tag_dictionaries(spark)
        ),
    )
    assert metrics.rows_read // num_rows == 2


@pytest.mark.parametrize("limit", ["10MB", "-1"], ids=["broadcast", "shuffled"])
def test_insights_distinguish_clicks_from_tags_with_edge_cases_and_duplicates(
    spark, configure, limit
):
    configure("spark.sql.autoBroadcastJoinThreshold", limit)
    min_int = -(2**31)
    persons = [{"imei": imei, "keywords": "@404"} for imei in ("a", "a", "b", "", None)]
    clicks = [
        {**person, **CLICK, "advertisersid": n}
        for person in persons
        for n in (min_int, 0, None)
    ]
    non_clicks = [
        {**IMPRESSION, "imei": "c", "advertisersid": min_int},
        {"imei": "d"},
        {},
    ]

    def get_insights(*rows):
        return campaigns.audience_insights(
            events(spark, *rows), make_tag_dictionaries(spark)
        )

    common_tags = enumerate(["D000100004", "D000300005", "D000400004"], start=2)
    expected = [
        (min_int, "K@404", 1, 2, 2, 2, 200.0),
        *[(min_int, tag, n, 2, 2, 4, 100.0) for n, tag in common_tags],
    ]
    assert_rows(get_insights(*clicks, *non_clicks), expected)
    assert_rows(get_insights(*non_clicks), [])
    assert_rows(get_insights(), [])


def test_frequency_cap_splits_session_spend_and_counts_costlier_tie_as_excess(spark):
    def make_impression(day_hour, ad_id=7, **fields):
        return {
            **IMPRESSION,
            "adorderid": ad_id,
            "imei": "a",
            "requestdate": f"202603{day_hour}0000",
            **fields,
        }

    events_df = events(
        spark,
        {
            **WIN,
            "adorderid": 7,
            "sessionid": "s",
            "winprice": 6000.0,
            "imei": "a",
            "mac": "m",
        },
        make_impression("0210", sessionid="s"),
        make_impression("0211", sessionid="s", imei=None, mac="m"),
        make_impression("0299", sessionid="s"),
        make_impression("0210", **{**WIN, "winprice": 500.0}),
        make_impression("0310"),
        make_impression("0210", ad_id=8, **{**WIN, "winprice": math.nan}),
        make_impression("0211", ad_id=8),
        make_impression("0210", ad_id=0),
    )
    assert_rows(
        campaigns.frequency_cap_excess(events_df, [1, 3]),
        [
            (7, 1, 4, 4.5, 2, 4.0, 1),
            (7, 3, 4, 4.5, 0, 0.0, 0),
            (8, 1, 2, math.nan, 1, 0.0, 1),
            (8, 3, 2, math.nan, 0, 0.0, 0),
        ],
    )


def test_ad_fatigue_numbers_exposures_per_person_and_buckets_overflow(spark):
    def make_event(event_fields, session_id, hour=0, user="a"):
        return {
            **event_fields,
            "adorderid": 7,
            "imei": user,
            "sessionid": session_id,
            "requestdate": f"20260302{hour:02}0000",
        }

    impressions = [
        make_event(IMPRESSION, session_id, hour)
        for hour, session_id in enumerate("dcbaa")
    ]
    clicks = [
        make_event(CLICK, session_id) for session_id in ("d", "d", "a", "unshown")
    ]
    events_df = events(
        spark, *impressions, *clicks, make_event(IMPRESSION, "e", user="b")
    )
    expected = [(7, 1, 2, 1, 0.5), (7, 2, 1, 0, 0.0), (7, 3, 2, 1, 0.5)]
    assert_rows(campaigns.ad_fatigue(events_df, exposures=2), expected)


def test_bid_landscape_censors_lost_bids_at_bid_price(spark):
    def make_auction(session_id, bid_price, win_price=None):
        wins = (
            []
            if win_price is None
            else [{**WIN, "sessionid": session_id, "winprice": win_price}] * 2
        )
        return [{**BID, "sessionid": session_id, "bidprice": bid_price}, *wins]

    cases = [
        ("a", 90.0, 8.0),
        ("b", 15.0),
        ("c", 90.0, 20.0),
        ("d", 29.0),
        ("e", math.nan),
    ]
    events_df = events(
        spark,
        *[row for case in cases for row in make_auction(*case)],
        {**WIN, "sessionid": "no bid"},
    )
    assert_rows(
        market.bid_landscape(events_df, price_step=10),
        [(0, 10.0, 4, 1, 0.25), (0, 20.0, 2, 1, 0.625)],
    )


def test_traffic_alerts_flag_outage_but_not_global_dip_or_late_start(spark):
    volumes = {
        1: [200, 20, 200, 200, 200, 200],
        2: [20, 2, 20, 20, 20, 0],
        3: [0, 0, 20, 20, 20, 20],
    }
    rows = [
        {"adplatformproviderid": channel, "requestdate": f"20260302{hour:02}3000"}
        for channel, counts in volumes.items()
        for hour, count in enumerate(counts)
        for _ in range(count)
    ]
    alerts_df = market.channel_traffic_alerts(events(spark, *rows, {})).where(
        "alert IS NOT NULL"
    )
    assert_rows(
        alerts_df.drop("expected", "deviation"),
        [(2, datetime(2026, 3, 2, 5), 0, "drop")],
    )
    assert market.channel_traffic_alerts(events(spark)).isEmpty()


def get_traffic_alerts(spark, counts):
    """Return sorted (channel, hour, alert) tuples for event counts keyed by (channel, hour)."""
    start = datetime(2026, 3, 2)
    rows = [
        (channel, str(start + timedelta(hours=hour)), n)
        for (channel, hour), n in counts.items()
        if n
    ]
    hourly_df = make_df(
        spark, "adplatformproviderid int, hour_start string, count long", rows
    )
    hourly_df = hourly_df.withColumn(
        "hour_start", F.col("hour_start").cast("timestamp_ntz")
    )
    alerts = market.hourly_alerts(hourly_df).where("alert IS NOT NULL").collect()
    return sorted(
        (row[0], (row.hour_start - start) // timedelta(hours=1), row.alert)
        for row in alerts
    )


def test_traffic_alerts_flag_only_anomalous_channel_among_equal_sized_channels(spark):
    outage = {(2, hour): 0 for hour in range(30, 45)}
    counts = (
        {(channel, hour): 200 for channel in range(3) for hour in range(48)}
        | {(0, 7): 200_000}
        | outage
    )
    assert get_traffic_alerts(spark, counts) == [
        (0, 7, "surge"),
        *[(*key, "drop") for key in outage],
    ]


def test_traffic_alerts_use_per_channel_variability_at_high_volume(spark):
    rng, sigmas = Random(0), [0.05, 0.05, 0.05, 0.25]
    counts = {
        (channel, hour): round(
            10**6 * (1.5 + math.sin(hour / 4)) * rng.lognormvariate(0, sigma)
        )
        for channel, sigma in enumerate(sigmas)
        for hour in range(336)
    }
    assert get_traffic_alerts(spark, counts | {(1, 99): counts[1, 99] // 3}) == [
        (1, 99, "drop")
    ]


def test_media_plan_maximizes_incremental_reach_and_stops_early(spark):
    audiences = {"big": "abcd", "overlap": "abc", "niche": "ef", "twin": "ef"}
    rows = [
        {**AD_REQUEST, "appid": app, "imei": user}
        for app, users in audiences.items()
        for user in users
    ]
    events_df = events(
        spark,
        *rows,
        *rows,
        {**AD_REQUEST, "appid": "twin", "imei": "a", "provincename": "East"},
    )
    assert_rows(
        campaigns.media_plan(events_df, steps=3),
        [
            ("", 1, "big", 4, 4, 4, 4 / 6),
            ("", 2, "niche", 2, 2, 6, 1.0),
            ("East", 1, "twin", 1, 1, 1, 1.0),
        ],
    )


def test_forecast_repeats_stable_pattern_without_leaking_future_data(spark):
    def make_requests(count, timestamp, **fields):
        return [{**AD_REQUEST, "requestdate": timestamp, **fields}] * count

    history = [
        row
        for day in range(2, 9)
        for row in make_requests(20, f"2026-3-{day} 02:30:00")
    ]
    holdout = [
        *make_requests(99, "2026-3-9 02:00:00"),
        *make_requests(5, "2026-3-9 03:00:00", adspacetype=2),
    ]
    events_df = events(
        spark,
        *history,
        *holdout,
        *make_requests(1, "1970-1-1 00:00:00"),
        *make_requests(1, "never"),
    )
    hours = [(0, 0, 0.0), (1, 0, 0.0), (2, 99, 20.0), (3, 0, 0.0)]
    expected = [
        (0, 0, datetime(2026, 3, 9, hour), actual, forecast)
        for hour, actual, forecast in hours
    ]
    assert_rows(forecast_inventory(events_df, date(2026, 3, 9), 4), expected)
    assert forecast_inventory(events(spark), date(2026, 3, 9), 4).isEmpty()


def get_daily_forecasts(spark, hourly_count_expr: str):
    """Return the mean forecast per (channel, day) from 22 March, given three weeks of synthetic requests."""
    hours_expr = "explode(sequence(timestamp_ntz'2026-03-01', timestamp_ntz'2026-03-21 23:00', interval 1 hour))"
    events_df = (
        events(
            spark,
            {**AD_REQUEST, "adplatformproviderid": 1},
            {**AD_REQUEST, "adplatformproviderid": 2},
        )
        .withColumn("time", F.expr(hours_expr))
        .withColumns(
            {
                "requestdate": F.expr("string(time)"),
                "channel": F.col("adplatformproviderid"),
            }
        )
        .withColumn("copy", F.expr(f"explode(sequence(1, {hourly_count_expr}))"))
    )
    forecast_df = forecast_inventory(events_df.drop("time"), date(2026, 3, 22), 168)
    means = (
        forecast_df.groupBy("adplatformproviderid", F.day("hour_start"))
        .avg("forecast")
        .collect()
    )
    return {(channel, day): mean for channel, day, mean in means}


@pytest.mark.parametrize(
    "requests",
    ["IF(day(time) = 21, 110, 10)", "IF(day(time) = 18 AND channel = 1, 1000, 10)"],
)
def test_forecast_is_robust_to_single_day_spike(spark, requests):
    assert all(
        mean == pytest.approx(10, rel=0.05)
        for mean in get_daily_forecasts(spark, requests).values()
    )


def test_forecast_captures_weekly_seasonality(spark):
    means = get_daily_forecasts(spark, "IF(day(time) % 7 = 0, 120, 10)")
    assert means[1, 28] > 80 and means[1, 27] == pytest.approx(10)


def test_forecast_beats_seasonal_naive_baseline(spark, data_root):
    data = Dataset(spark, str(data_root / "sf0.1"))
    counts = run_reference_query(
        data,
        """SELECT adplatformproviderid, adspacetype, date_trunc('hour', event_time) AS hour_start,
                  count(*) AS n
           FROM timed_events WHERE requestmode = 1 AND processnode = 3 GROUP BY ALL""",
    )
    lagged_counts = counts.assign(hour_start=counts.hour_start + timedelta(weeks=1))
    forecast_pdf = estimates.ad_inventory_forecast(spark, data.folder).toPandas()
    actual, naive = (
        forecast_pdf.merge(pdf, "left", [*SERIES_KEYS, "hour_start"]).n.fillna(0)
        for pdf in (counts, lagged_counts)
    )
    assert (forecast_pdf.actual == actual).all()
    assert len(forecast_pdf) == 96 * len(
        counts[counts.hour_start < "2026-03-12"].groupby(SERIES_KEYS)
    )
    assert ((forecast_pdf.forecast - actual) ** 2).sum() <= 0.7 * (
        (naive - actual) ** 2
    ).sum()
