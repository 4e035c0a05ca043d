"""Tests for multi-touch attribution, checked against a brute-force join of clicks and impressions."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime, timedelta
from random import Random

import pytest
from pyspark.sql import functions as F

from bidloom.operators.touches import compute_attribution_credits
from tests.builders import CLICK, IMPRESSION, events
from tests.compare import assert_rows
from tests.task_metrics import measure_query


@pytest.mark.parametrize("hours", [0, 5])
def test_attribution_handles_ties_duplicates_and_inclusive_lookback_bounds(
    spark, hours
):
    # The timestamps span the start of daylight saving time in the session time zone.
    rng, start = Random(0), datetime(2026, 3, 7, 12)
    samples = [
        (rng.choice("abc"), 1 + n % 2, rng.randrange(40), f"app{n % 25}")
        for n in range(240)
    ]
    clicks, impressions = samples[:90], samples[90:]
    expected = defaultdict(lambda: [0.0, 0.0, 0.0])
    for user, advertiser, time, _ in clicks:
        candidates = [
            (ts, app)
            for *join_key, ts, app in impressions
            if join_key == [user, advertiser]
        ]
        touches = [(ts, app) for ts, app in candidates if 0 <= time - ts <= hours] or [
            (time, None)
        ]
        first_and_last = [
            [touch for touch in touches if touch[0] == agg(touches)[0]]
            for agg in (min, max)
        ]
        for model_index, credited_touches in enumerate([*first_and_last, touches]):
            for _, app in credited_touches:
                expected[advertiser, 0 if app else None, app][model_index] += 1 / len(
                    credited_touches
                )
    rows = [
        {**event_fields, id_column: user, "advertisersid": advertiser, "appid": app}
        | {"requestdate": str(start + timedelta(hours=time))}
        for event_fields, id_column, records in (
            (CLICK, "imei", clicks),
            (IMPRESSION, "mac", impressions),
        )
        for user, advertiser, time, app in records
    ]
    invalid = [
        rows[0] | fields
        for fields in ({"imei": ""}, {"advertisersid": None}, {"requestdate": "never"})
    ]
    df = events(
        spark, *rows, *invalid, *[{"imei": user, "mac": user} for user in "abc"]
    )
    assert_rows(
        compute_attribution_credits(df, timedelta(hours=hours)),
        [(*key, *sums) for key, sums in expected.items()],
    )


def test_shuffle_is_linear_for_user_with_a_billion_click_impression_pairs(spark):
    rows = [
        {**fields, "imei": "000", "advertisersid": 1, "appid": "a"}
        for fields in (CLICK, IMPRESSION)
    ]
    times_sql = "sequence(timestamp_ntz'2026-03-02', timestamp_ntz'2026-03-02 11:59:59', interval 1 second)"
    df = events(spark, *rows).withColumn(
        "requestdate", F.explode(F.expr(times_sql).cast("array<string>"))
    )
    credits_df = compute_attribution_credits(df)
    assert measure_query(spark, lambda: credits_df).rows_shuffled < 3 * 43_200
    assert_rows(credits_df, [(1, 0, "a", 43_200.0, 43_200.0, 43_200.0)])


def test_empty_input_returns_no_credits(spark):
    assert compute_attribution_credits(events(spark)).isEmpty()
