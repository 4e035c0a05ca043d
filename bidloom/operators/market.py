"""Per-channel market analytics: bid landscapes and hourly traffic anomaly detection."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bidloom.functions.kpis import BID, WIN
from bidloom.functions.times import hour_start, request_time
from bidloom.operators.execution import compute_once
from bidloom.operators.ranking import with_weighted_median
from bidloom.schema import filled
from bidloom.storage.scratch import materialize

CHANNEL = "adplatformproviderid"

# Even the largest feed varies by 10%, the relative standard deviation of a Poisson count of this size.
_WEIGHT_SATURATION_COUNT = 100
# Hourly counts are capped at this multiple of the channel's median when computing its baseline.
_PEAK_HOUR_FACTOR = 3
# Converts the median absolute deviation to a standard deviation, assuming a normal distribution.
_MAD_SCALE_FACTOR = 1.4826


def bid_landscape(events: DataFrame, price_step: int = 500) -> DataFrame:
    """Estimate the win probability at each bid price as (channel, price, auctions, wins, win_chance).

    Clearing prices are logged only for won auctions, so using them alone underestimates the market price.
    The Kaplan-Meier estimator corrects for this by treating lost bids as right-censored observations.
    `auctions` is the number at risk in each price bucket, and `wins` is the number that cleared in it.
    """
    sessions = (
        events.filter(f"sessionid != '' AND ({BID} OR {WIN})")
        .groupBy(filled(CHANNEL), "sessionid")
        .agg(
            F.expr(f"max(coalesce(bidprice, 0)) FILTER (WHERE {BID}) AS bid"),
            F.expr(f"max(coalesce(winprice, 0)) FILTER (WHERE {WIN}) AS paid"),
        )
    )
    is_win = F.col("paid").isNotNull()
    observed_price = F.coalesce("paid", "bid")
    price_bucket = F.when(is_win, F.ceil(observed_price / price_step)).otherwise(
        F.floor(observed_price / price_step)
    )
    bucket_counts = (
        sessions.filter(
            F.col("bid").isNotNull()
            & (observed_price >= 0)
            & (observed_price < math.inf)
        )
        .groupBy(CHANNEL, (price_bucket * float(price_step)).alias("price"))
        .agg(F.count("*").alias("ended"), F.count_if(is_win).alias("wins"))
    )
    channel_window = Window.partitionBy(CHANNEL)
    num_at_risk = F.sum("ended").over(channel_window.orderBy(F.desc("price")))
    survival = F.product(1 - F.col("wins") / F.col("auctions")).over(
        channel_window.orderBy("price")
    )
    risk_table = bucket_counts.select(
        CHANNEL, "price", num_at_risk.alias("auctions"), "wins"
    )
    return risk_table.withColumn("win_chance", 1 - survival)


def channel_traffic_alerts(events: DataFrame, min_deviation: float = 4.0) -> DataFrame:
    """Count events with a valid timestamp by channel and hour, then apply `hourly_alerts`."""
    valid_events = compute_once(events, time=request_time()).filter("time IS NOT NULL")
    hourly_counts = valid_events.groupBy(
        filled(CHANNEL), hour_start(F.col("time")).alias("hour_start")
    ).count()
    return hourly_alerts(materialize(hourly_counts, "channel-hours"), min_deviation)


def hourly_alerts(hourly_counts: DataFrame, min_deviation: float = 4.0) -> DataFrame:
    """Detect traffic anomalies in (channel, hour_start, count) rows.

    Returns (channel, hour_start, events, expected, deviation, alert).

    From its first hour on, a channel's expected count is its baseline times the hour's traffic level,
    the weighted median of all channels' count-to-baseline ratios. Nights and holidays therefore raise no
    alerts, and a broken feed causes no false positives on healthy feeds as long as those are the majority.

    `deviation` is scaled by the channel's own dispersion, floored at Poisson noise combined with 10% of
    the count. If its magnitude reaches `min_deviation`, `alert` is "drop" or "surge"; otherwise it is null.
    """
    last_day = hourly_counts.agg(F.to_date(F.max("hour_start"))).first()[0]
    days = F.explode(F.sequence(F.to_date("first_hour"), F.lit(last_day).cast("date")))
    hours = hourly_counts.select(
        "hour_start", F.to_date("hour_start").alias("day")
    ).distinct()
    grid = (
        _baseline_counts(hourly_counts)
        .withColumn("day", days)
        .join(hours, "day")
        .filter("hour_start >= first_hour")
    )
    observed = grid.join(hourly_counts, [CHANNEL, "hour_start"], "left").withColumn(
        "events", F.zeroifnull("count")
    )

    # The Anscombe transform stabilizes the variance of a Poisson count at about 1, even for small counts.
    residual = 2 * (F.sqrt(F.col("events") + 3 / 8) - F.sqrt(F.col("expected") + 3 / 8))
    scaled_residual = residual / F.sqrt(
        1 + F.col("expected") / _WEIGHT_SATURATION_COUNT
    )
    robust_std = _MAD_SCALE_FACTOR * F.median(F.abs(scaled_residual)).over(
        Window.partitionBy(CHANNEL)
    )
    scored = _with_expected(observed).withColumn(
        "deviation", scaled_residual / F.greatest(robust_std, F.lit(1))
    )
    deviation = F.col("deviation")
    alert = F.when(deviation <= -min_deviation, "drop").when(
        deviation >= min_deviation, "surge"
    )
    return scored.select(
        CHANNEL, "hour_start", "events", "expected", "deviation", alert.alias("alert")
    )


def _baseline_counts(hourly_counts: DataFrame) -> DataFrame:
    """Compute (channel, first_hour, usual) baselines from non-empty hours only, so outages are excluded.

    Treating counts of 1 as 0 corrects for zero truncation in sparse channels (Plackett, 1953).
    """
    count_cap = _PEAK_HOUR_FACTOR * F.median("count").over(Window.partitionBy(CHANNEL))
    baseline = F.expr("avg(IF(count > 1, least(count, most), 0)) AS usual")
    by_channel = hourly_counts.withColumn("most", count_cap).groupBy(CHANNEL)
    return by_channel.agg(F.min("hour_start").alias("first_hour"), baseline)


def _with_expected(observed: DataFrame) -> DataFrame:
    """Add `expected`: the channel's baseline times the hour's weighted median count-to-baseline ratio.

    Each channel is weighted by the precision of its ratio, which saturates at high volume.
    """
    weight = F.ceil(
        _WEIGHT_SATURATION_COUNT
        * F.col("usual")
        / (_WEIGHT_SATURATION_COUNT + F.col("usual"))
    )
    levels = with_weighted_median(
        observed, ["hour_start"], F.try_divide("events", "usual"), weight, "level"
    )
    return levels.withColumn("expected", F.col("usual") * F.zeroifnull("level"))
