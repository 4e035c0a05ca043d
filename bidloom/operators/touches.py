"""Multi-touch attribution: distribute credit for each click across the impressions that preceded it.

Placeholder identifiers cause skew (one person with millions of clicks and impressions), so clicks are
never joined to impressions. Instead, events are counted per person, advertiser and second. Cumulative sums
over each timeline give the touch count of each click and the credit each impression gets from later clicks.
Timelines are partitioned into periods that overlap by the lookback window, bounding the sort size per task.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidloom.functions.kpis import CLICK, IMPRESSION
from bidloom.functions.times import elapsed_seconds, request_time
from bidloom.operators.execution import compute_once
from bidloom.operators.profiles import with_person
from bidloom.schema import filled
from bidloom.storage.scratch import materialize

PLACEMENT_COLUMNS = ["adplatformproviderid", "appid"]
CREDIT_COLUMNS = ["first_credit", "last_credit", "linear_credit"]

_TIMELINE_KEYS = ["component", "advertisersid"]
_LOOKBACKS_PER_PERIOD = 2


def compute_attribution_credits(
    events: DataFrame, lookback: timedelta = timedelta(weeks=1)
) -> DataFrame:
    """Return (advertisersid, channel, appid, first_credit, last_credit, linear_credit) per credited placement.

    A click's touches are the impressions for the same person and advertiser from `lookback` before the
    click up to the click time, inclusive. Each click splits one first-touch credit among its earliest
    touches, one last-touch credit among its latest, and one linear credit among all of them. Unattributed
    clicks go to a row with a null channel and app, so each credit column sums to the advertiser's clicks.
    """
    if lookback < timedelta(0):
        raise ValueError("the look-back time can't be negative")
    person_events, _ = with_person(
        events.filter(f"advertisersid != 0 AND ({IMPRESSION} OR {CLICK})"), events
    )
    timed_events = compute_once(
        person_events, second=elapsed_seconds(request_time())
    ).filter("second IS NOT NULL")
    aggregated = timed_events.groupBy(
        *_TIMELINE_KEYS, "second", *map(filled, PLACEMENT_COLUMNS)
    ).agg(
        F.expr(f"count_if({IMPRESSION}) AS impressions"),
        F.expr(f"count_if({CLICK}) AS clicks"),
    )
    event_counts = materialize(aggregated, "sightings")
    timelines = materialize(
        _build_timelines(event_counts, int(lookback.total_seconds())), "timelines"
    )

    touches = event_counts.filter("impressions > 0").join(
        _compute_credit_per_impression(timelines), [*_TIMELINE_KEYS, "second"]
    )
    attributed = touches.withColumns(
        {name: F.col(name) * F.col("impressions") for name in CREDIT_COLUMNS}
    )
    unattributed = timelines.filter("touches = 0").withColumns(
        dict.fromkeys(CREDIT_COLUMNS, F.col("clicks"))
    )
    return (
        attributed.unionByName(unattributed, allowMissingColumns=True)
        .groupBy("advertisersid", *PLACEMENT_COLUMNS)
        .agg(*[F.sum(name).alias(name) for name in CREDIT_COLUMNS])
    )


def _build_timelines(event_counts: DataFrame, lookback_seconds: int) -> DataFrame:
    """Build per-second timelines with the `touches` per click and the total credit of each second's impressions.

    An impression is replicated into the next period if its attribution window extends into that period.
    """
    timeline_window = Window.partitionBy(*_TIMELINE_KEYS, "period").orderBy("second")

    def cumsum(offset: int, amount: Column | str) -> Column:
        return F.zeroifnull(
            F.sum(amount).over(
                timeline_window.rangeBetween(Window.unboundedPreceding, offset)
            )
        )

    event_period, end_period = (
        F.floor((F.col("second") + n) / (_LOOKBACKS_PER_PERIOD * lookback_seconds + 1))
        for n in (0, lookback_seconds)
    )
    timelines = (
        event_counts.withColumn(
            "period", F.explode(F.sequence(event_period, end_period))
        )
        .withColumn(
            "clicks",
            F.when(F.col("period") == event_period, F.col("clicks")).otherwise(0),
        )
        .filter("impressions > 0 OR clicks > 0")
        .groupBy(*_TIMELINE_KEYS, "period", "second")
        .agg(F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"))
        .withColumn(
            "touches",
            cumsum(0, "impressions") - cumsum(-lookback_seconds - 1, "impressions"),
        )
    )
    attributed_clicks = F.expr("IF(touches > 0, clicks, 0)")
    credit_per_touch = F.try_divide("clicks", "touches")
    running_totals = timelines.withColumns(
        {
            "before": cumsum(-1, attributed_clicks),
            "reached": cumsum(lookback_seconds, attributed_clicks),
            "matched": cumsum(Window.unboundedFollowing, attributed_clicks),
            "linear_credit": (
                cumsum(lookback_seconds, credit_per_touch)
                - cumsum(-1, credit_per_touch)
            )
            * F.col("impressions"),
        }
    )
    # An impression is the first touch for clicks past the previous impression's attribution window,
    # and the last touch for clicks that occur before the next impression.
    impression_window = Window.partitionBy(
        *_TIMELINE_KEYS, "period", F.col("impressions") > 0
    ).orderBy("second")
    return running_totals.withColumns(
        {
            "first_credit": F.col("reached")
            - F.lag("reached", default=0).over(impression_window),
            "last_credit": F.coalesce(
                F.lead("before").over(impression_window), "matched"
            )
            - F.col("before"),
        }
    )


def _compute_credit_per_impression(timelines: DataFrame) -> DataFrame:
    credited = timelines.filter("impressions > 0 AND reached > before")
    return credited.selectExpr(
        *_TIMELINE_KEYS,
        "second",
        *[f"{name} / impressions AS {name}" for name in CREDIT_COLUMNS],
    )
