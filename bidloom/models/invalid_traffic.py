"""Scores for bot and device-farm traffic.

A device is a connected component of the guarded identity map, so a device that rotates identifiers is
scored as one entity, and placeholder ids don't merge unrelated devices. An over-shared identifier with
a stable IP address, model or app is treated as a farm's fixed identifier rather than a placeholder, and
still links its device. Events with only a placeholder are scored under it. Three signals range from 0 to 1:

* `click_signal`: the click rate is far above the market rate;
* `timing_signal`: clicks come too fast or without an impression, or the device is active all day;
* `churn_signal`: the device uses many identifiers of the same kind.

Rates use their lower confidence bound, so small samples are discounted. An app is scored on its own
clicks and on the behavior of its devices, weighted by event count. The `score` combines the signals
as independent probabilities.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidloom.functions.identifiers import (
    has_identifier,
    identifier_kind,
    identifiers,
    user_id,
)
from bidloom.functions.kpis import CLICK, IMPRESSION, kpi
from bidloom.functions.text import null_if_empty
from bidloom.functions.times import request_time, seconds_between
from bidloom.operators.execution import compute_once
from bidloom.operators.identity import resolve_guarded
from bidloom.operators.joins import lookup_join
from bidloom.storage.scratch import materialize

HUMAN_REACTION_SECONDS = 1
WAKING_HOURS = 16
EXPECTED_IDENTIFIERS = 3
TOLERATED_MULTIPLE = 2
CONFIDENCE_Z = 2.0
PRIOR_CLEAN_EVENTS = 20
FLAG_THRESHOLD = 0.5

_COUNT_COLUMNS = (
    "events",
    "impressions",
    "clicks",
    "clicked_sessions",
    "hasty_sessions",
)
_BEHAVIOR_SIGNALS = ("restless", "churn")
_FARM_FEATURES = ("ip", "device", "appid")
# Placeholder values: a null-like word, one repeated character, or zeros after two characters.
_PLACEHOLDER_ID_PATTERN = r"^\w+:(?:NULL|NONE|UNKNOWN|(.)\1*+|..[0:-]++)$"


def invalid_traffic_scores(events: DataFrame) -> DataFrame:
    """Return one row per device and per app (`entity_type`, `entity`) with its signals and score."""
    resolved, members = resolve_guarded(
        events, exempt=lambda shared: _find_device_farm_identifiers(events, shared)
    )
    resolved = resolved.withColumn("identity", F.coalesce("identity", user_id()))
    activity = materialize(_daily_activity(resolved), "activity")
    count_aggs = [F.sum(name).alias(name) for name in _COUNT_COLUMNS]
    market_rates = activity.selectExpr(
        "try_divide(sum(clicks), sum(impressions)) AS click_rate",
        "try_divide(sum(hasty_sessions), sum(clicked_sessions)) AS haste_rate",
    ).first()

    max_active_hours = F.max(F.bit_count("hours"))
    excess_hours_ratio = F.greatest(max_active_hours - WAKING_HOURS, F.lit(0)) / (
        24 - WAKING_HOURS
    )
    identified = activity.filter("identity IS NOT NULL")
    per_device = identified.groupBy("identity").agg(
        *count_aggs, excess_hours_ratio.alias("restless")
    )
    # A placeholder has no component. Many people share it, so activity at all hours is expected.
    behavior_cols = {
        name: F.when(F.col("churn").isNull(), 0.0).otherwise(F.col(name))
        for name in _BEHAVIOR_SIGNALS
    }
    devices = per_device.join(
        _identifier_churn(members), "identity", "left"
    ).withColumns(behavior_cols)
    devices = materialize(devices, "devices")

    def event_weighted_mean(name: str) -> Column:
        weighted_sum = F.sum(F.coalesce(name, F.lit(0)) * F.col("events"))
        return (weighted_sum / (F.sum("events") + PRIOR_CLEAN_EVENTS)).alias(name)

    device_behavior = devices.select("identity", *_BEHAVIOR_SIGNALS)
    apps = (
        lookup_join(activity.filter("appid != ''"), device_behavior, "identity")
        .groupBy("appid")
        .agg(*count_aggs, *map(event_weighted_mean, _BEHAVIOR_SIGNALS))
    )
    entities = devices.selectExpr(
        "'device' AS entity_type", "identity AS entity", "*"
    ).unionByName(
        apps.selectExpr("'app' AS entity_type", "appid AS entity", "*"),
        allowMissingColumns=True,
    )
    fast_click_signal = _excess_rate(
        F.col("hasty_sessions"), F.col("clicked_sessions"), market_rates.haste_rate
    )
    signals = entities.select(
        "entity_type",
        "entity",
        "events",
        "impressions",
        "clicks",
        _excess_rate(
            F.col("clicks"), F.col("impressions"), market_rates.click_rate
        ).alias("click_signal"),
        F.greatest(fast_click_signal, "restless").alias("timing_signal"),
        F.col("churn").alias("churn_signal"),
    )
    return signals.selectExpr(
        "*",
        "1 - (1 - click_signal) * (1 - timing_signal) * (1 - churn_signal) AS score",
    ).withColumn("flagged", F.col("score") >= FLAG_THRESHOLD)


def _find_device_farm_identifiers(
    events: DataFrame, over_shared: DataFrame
) -> DataFrame:
    """Return over-shared identifiers with a majority value for at least two of IP, device model and app.

    Each combination of identifiers counts once, so one high-volume user can't make a placeholder look like a farm.
    """
    stack_args = ", ".join(f"'{name}', {name}" for name in _FARM_FEATURES)
    identified = compute_once(
        events.filter(has_identifier()), identifiers=identifiers()
    )
    occurrences = identified.select(
        *_FARM_FEATURES,
        F.xxhash64("identifiers").alias("guise"),
        F.explode_outer("identifiers").alias("identifier"),
    )
    return (
        lookup_join(
            occurrences,
            over_shared.filter(~F.col("identifier").rlike(_PLACEHOLDER_ID_PATTERN)),
            "identifier",
            "left_semi",
        )
        .selectExpr(
            "identifier",
            "guise",
            f"stack({len(_FARM_FEATURES)}, {stack_args}) AS (trait, value)",
        )
        .groupBy("identifier", "trait", "value")
        .agg(F.count_distinct("guise").alias("guises"))
        .groupBy("identifier", "trait")
        .agg(F.expr("2 * max(guises) > sum(guises) AS settled"))
        .groupBy("identifier")
        .agg(F.count_if("settled").alias("settled"))
        .filter("settled >= 2")
    )


def _daily_activity(resolved: DataFrame) -> DataFrame:
    """Aggregate counts per identity, app and day. `hours` is a bitmask of session start hours."""
    session = null_if_empty(F.col("sessionid"))
    time = F.col("time")
    sessions = (
        compute_once(resolved, time=request_time())
        .groupBy(
            "identity",
            "appid",
            session.alias("session"),
            F.when(session.isNull(), time),
        )
        .agg(
            F.count("*").alias("events"),
            kpi("impressions"),
            kpi("clicks"),
            F.min(time).alias("began"),
            F.min(F.when(F.expr(IMPRESSION), time)).alias("shown"),
            F.min(F.when(F.expr(CLICK) & session.isNotNull(), time)).alias("clicked"),
        )
    )
    click_delay = seconds_between(F.col("shown"), F.col("clicked"))
    is_orphan_click = F.col("clicked").isNotNull() & (F.col("impressions") == 0)
    return sessions.groupBy("identity", "appid", F.to_date("began").alias("day")).agg(
        *[F.sum(name).alias(name) for name in ("events", "impressions", "clicks")],
        F.count("clicked").alias("clicked_sessions"),
        F.count_if(is_orphan_click | (click_delay < HUMAN_REACTION_SECONDS)).alias(
            "hasty_sessions"
        ),
        F.expr("bit_or(shiftleft(1, hour(began))) AS hours"),
    )


def _identifier_churn(members: DataFrame) -> DataFrame:
    counts_by_kind = members.groupBy(
        "identity", identifier_kind(F.col("identifier"))
    ).count()
    churn = F.greatest(1 - EXPECTED_IDENTIFIERS / F.max("count"), F.lit(0))
    return counts_by_kind.groupBy("identity").agg(churn.alias("churn"))


def _excess_rate(hits: Column, trials: Column, market_rate: float | None) -> Column:
    """Return the fraction of a rate's Wilson lower bound above the tolerated multiple of the market rate."""
    n = F.greatest(trials, hits, F.lit(1))
    z = CONFIDENCE_Z
    lower_bound = (
        hits + z**2 / 2 - z * F.sqrt(hits * (1 - hits / n) + z**2 / 4)
    ) / (n + z**2)
    threshold = TOLERATED_MULTIPLE * (market_rate or 0.0)
    return F.when(
        (hits > 0) & (lower_bound > threshold), 1 - threshold / lower_bound
    ).otherwise(0.0)
