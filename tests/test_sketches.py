"""Tests comparing sketch-based estimates with exact results."""

from __future__ import annotations

import math
from datetime import date

import numpy as np
import pandas as pd
import pytest

from bidloom.jobs import audiences
from bidloom.operators import sketches
from bidloom.plans import estimates
from bidloom.plans.dataset import Dataset
from tests.builders import WIN, events, write_events
from tests.compare import assert_rows, run_reference_query


@pytest.fixture(scope="module")
def data(spark, data_root):
    return Dataset(spark, str(data_root / "sf0.1"))


def assert_close_counts(estimated: pd.DataFrame, exact: pd.DataFrame) -> None:
    """Assert that keys and event counts match and user counts (the last column) are within tolerance."""
    matched = estimated.merge(exact, on=list(estimated.columns[:-1]))
    assert len(matched) == len(exact) == len(estimated)
    error = (matched[estimated.columns[-1]] - matched.truth).abs()
    assert (error <= np.maximum(0.05 * matched.truth, 2)).mean() >= 0.95
    assert (error <= np.maximum(0.15 * matched.truth, 3)).all()


def test_region_reach_is_within_tolerance(spark, data):
    query = """
        SELECT provincename, cityname, count(*) AS events, count(DISTINCT user_id) AS truth
        FROM identified_events GROUP BY ROLLUP (provincename, cityname)"""
    reach_df = estimates.approx_region_reach(spark, data.folder).drop("level")
    assert_close_counts(reach_df.toPandas(), run_reference_query(data, query))


def test_rolling_app_reach_is_within_tolerance(spark, data):
    exact = run_reference_query(
        data,
        """SELECT d.appid, d.day::VARCHAR AS event_day, d.events, count(DISTINCT user_id) AS truth
           FROM (SELECT appid, day, count(*) AS events FROM visits GROUP BY ALL) d
           JOIN visits v ON v.appid = d.appid AND d.day - v.day BETWEEN 0 AND 6 GROUP BY ALL""",
        visits="""SELECT t.appid, user_id, event_time::DATE AS day
                  FROM timed_events t JOIN identified_events USING (event_number)
                  WHERE t.appid <> ''""",
    )
    estimated = estimates.approx_rolling_app_reach(spark, data.folder).toPandas()
    assert_close_counts(estimated.astype({"event_day": str}), exact)


def test_reach_is_exact_at_low_cardinality_and_handles_invalid_rows(spark, tmp_path):
    visits = [
        ("a", "x", 1),
        ("A", "y", 1),
        ("b", None, 7),
        ("b", "", 7),
        ("c", "x", 8),
        (None, "x", 8),
    ]
    rows = [
        {
            "imei": user,
            "cityname": city,
            "appid": "app",
            "requestdate": f"2026-3-{day} 10:00:00",
        }
        for user, city, day in visits
    ]
    rows += [{"imei": "d", "appid": "app", "requestdate": "never"}, {}]
    cities = [("city", "", "x", 2, 2), ("city", "", "y", 1, 1), ("city", "", "", 3, 2)]
    totals = [("province", "", None, 6, 4), ("total", None, None, 6, 4)]
    assert_rows(sketches.region_reach(events(spark, *rows)), cities + totals)

    store_path = str(tmp_path / "store")
    for batch_id, batch in enumerate([rows[:2], rows[2:], rows[2:]]):
        audiences.save_app_summaries(
            spark, write_events(tmp_path / str(batch_id), *batch), store_path
        )
    expected = [
        ("app", date(2026, 3, day), n, users)
        for day, n, users in [(1, 2, 1), (7, 2, 2), (8, 1, 2)]
    ]
    assert_rows(audiences.rolling_app_reach(spark, store_path), expected)


def test_price_quantile_rank_error_is_within_tolerance(spark, data):
    query = """SELECT adplatformproviderid, adspacetype, list(winprice) AS prices FROM stored_events
               WHERE iseffective = 1 AND isbilling = 1 AND iswin = 1 GROUP BY ALL"""
    quantiles = estimates.approx_win_price_quantiles(spark, data.folder).toPandas()
    for group in quantiles.merge(
        run_reference_query(data, query), how="outer"
    ).itertuples():
        prices = np.array(group.prices)
        assert group.wins == len(prices)
        for probability, price in [
            (0.5, group.p50),
            (0.9, group.p90),
            (0.99, group.p99),
        ]:
            assert price in prices
            assert (
                (prices < price).mean() - 0.005
                <= probability
                <= (prices <= price).mean() + 0.005
            )


def test_quantiles_skip_nan_and_treat_null_as_zero(spark):
    events_df = events(
        spark, *[{**WIN, "winprice": price} for price in (None, None, 5.0, math.nan)]
    )
    assert_rows(sketches.win_price_quantiles(events_df), [(0, 0, 3, 0.0, 5.0, 5.0)])


def test_frequent_identifiers_are_exact(spark, data):
    query = """
        SELECT identifier, count(*) AS n, (SELECT count(*) FROM identified_events) AS total
        FROM (SELECT unnest(ids) AS identifier FROM identified_events)
        GROUP BY identifier HAVING n * 200 >= (SELECT count(*) FROM identified_events)"""
    expected = run_reference_query(data, query).values.tolist()
    assert expected
    assert_rows(estimates.approx_frequent_identifiers(spark, data.folder), expected)


def test_frequent_identifiers_ignore_position_and_case(spark):
    rows = [
        {"imei": f"i{n}", "mac": ["m", "M", "", None][n % 4], "idfa": "d" * (n < 3)}
        for n in range(8)
    ]
    assert_rows(
        sketches.frequent_identifiers(events(spark, *rows, {}), one_in=2),
        [("MC:M", 4, 8)],
    )
