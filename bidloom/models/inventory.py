"""Hourly ad request inventory forecasts per channel and slot type.

Most series are too sparse to model on their own, so the forecast is a product of three factors:
the market volume for that weekday, the series' market share, and the series' hourly distribution,
which is shrunk towards the market's.

Every historical day is weighted by recency and reliability. Days distorted by a traffic spike, an outage
or a few bad timestamps resemble neither the median day nor the same weekday of an adjacent week, so they
are downweighted as outliers.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidloom.functions.kpis import condition_sql
from bidloom.functions.times import hour_start, request_time
from bidloom.operators.execution import compute_once
from bidloom.operators.ranking import with_weighted_median
from bidloom.schema import filled
from bidloom.storage.scratch import materialize

SERIES_KEYS = ["adplatformproviderid", "adspacetype"]
# A day's weight in shares and hourly patterns halves over this many days.
HALF_LIFE_DAYS = 14
# A series needs about this many requests before its own hourly pattern outweighs the market's.
MARKET_PRIOR_REQUESTS = 500
# A day within this factor of any baseline has full reliability weight. Beyond it, the weight decays quickly.
OUTLIER_FACTOR = 2
# Additive smoothing for both sides of that comparison, so that noise in small counts is ignored.
NOISE_TOLERANCE_REQUESTS = 10


def forecast_inventory(
    events: DataFrame, start_date: date, horizon_hours: int
) -> DataFrame:
    """Return (series, hour_start, actual, forecast) for `horizon_hours` from the start of `start_date`.

    The set of series and their forecasts depend only on earlier events. `actual` is the number of
    requests in `events` for that hour.
    """
    if horizon_hours < 1:
        raise ValueError("a forecast needs at least one hour")
    requests = compute_once(
        events.filter(condition_sql("ad_requests")), time=request_time()
    )
    hour = hour_start(F.col("time")).alias("hour_start")
    request_counts = (
        requests.filter("time IS NOT NULL")
        .groupBy(*map(filled, SERIES_KEYS), hour)
        .count()
    )
    hourly = materialize(request_counts, "hourly-requests")
    history = hourly.withColumn("day", F.to_date("hour_start")).filter(
        F.col("day") < start_date
    )
    daily = materialize(_daily_series_volumes(history), "series-days")
    history = history.join(daily, [*SERIES_KEYS, "day"])
    weight = F.expr("count * recency * trust")
    hour_of_day = F.hour("hour_start")
    pattern = F.array(
        *[F.zeroifnull(F.sum(F.when(hour_of_day == h, weight))) for h in range(24)]
    )
    size = F.expr("sum(count / volume * repaired * recency) AS size")
    market_pattern, market_size = history.agg(pattern, size).first()
    series = history.groupBy(SERIES_KEYS).agg(
        F.sum(weight).alias("weight"), pattern.alias("pattern"), size
    )

    start = F.lit(start_date).cast("timestamp_ntz")
    grid = series.withColumn(
        "step", F.explode(F.sequence(F.lit(0), F.lit(horizon_hours - 1)))
    )
    grid = grid.withColumn(
        "hour_start", start + F.make_dt_interval(hours=F.col("step"))
    )
    volume = (
        F.lit(_weekday_volumes(daily))[F.weekday("hour_start")]
        * F.col("size")
        / (market_size or 1.0)
    )
    hour_weight = F.col("pattern")[hour_of_day] + MARKET_PRIOR_REQUESTS * F.lit(
        market_pattern
    )[hour_of_day] / (sum(market_pattern) or 1)
    forecast = volume * hour_weight / (F.col("weight") + MARKET_PRIOR_REQUESTS)
    return grid.join(hourly, [*SERIES_KEYS, "hour_start"], "left").select(
        *SERIES_KEYS,
        "hour_start",
        F.zeroifnull("count").alias("actual"),
        forecast.alias("forecast"),
    )


def _daily_series_volumes(history: DataFrame) -> DataFrame:
    """Return daily volumes per series, with a `repaired` volume shrunk to the median where `trust` is low."""
    age = F.datediff(history.select(F.max("day")).scalar(), "day")
    daily = history.groupBy(*SERIES_KEYS, "day").agg(F.sum("count").alias("volume"))
    weighted = _with_reliability_weight(
        daily.withColumn("recency", F.pow(0.5, age / HALF_LIFE_DAYS)), SERIES_KEYS
    )
    return weighted.withColumn(
        "repaired", F.expr("typical + trust * (volume - typical)")
    )


def _with_reliability_weight(daily: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add `typical`, the recency-weighted median volume, and `trust`, each day's reliability from 0 to 1."""

    def deviation_ratio(baseline: Column) -> Column:
        return F.exp(
            F.abs(
                F.log(
                    (F.col("volume") + NOISE_TOLERANCE_REQUESTS)
                    / (baseline + NOISE_TOLERANCE_REQUESTS)
                )
            )
        )

    weekday_window = Window.partitionBy(*keys, F.weekday("day")).orderBy("day")
    baselines = (
        F.col("typical"),
        F.lag("volume").over(weekday_window),
        F.lead("volume").over(weekday_window),
    )
    reliability = F.least(
        F.lit(1.0), F.pow(OUTLIER_FACTOR / F.least(*map(deviation_ratio, baselines)), 3)
    )
    with_median = with_weighted_median(
        daily, keys, F.col("volume"), F.col("recency"), "typical"
    )
    return with_median.withColumn("trust", reliability)


def _weekday_volumes(series_volumes: DataFrame) -> list[float]:
    """Return the weighted mean market volume per weekday, with the median day as one extra sample."""
    daily = series_volumes.groupBy("day", "recency").agg(
        F.sum("repaired").alias("volume")
    )
    by_weekday = _with_reliability_weight(daily, []).groupBy(
        F.weekday("day"), "typical"
    )
    mean = F.expr(
        "(typical + sum(volume * recency * trust)) / (1 + sum(recency * trust))"
    )
    rows = by_weekday.agg(mean).collect()
    means = {weekday: volume for weekday, _, volume in rows}
    return [
        means.get(weekday, rows[0].typical if rows else 0.0) for weekday in range(7)
    ]
