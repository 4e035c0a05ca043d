"""Person-level campaign planning and analysis: audience insights, media plans and wasted spend."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bidloom.functions.kpis import (
    CLICK,
    IMPRESSION,
    PRICE_UNIT,
    WIN,
    condition_sql,
    kpi,
)
from bidloom.functions.times import request_time
from bidloom.operators.execution import compute_once, repartition_for_parallelism
from bidloom.operators.joins import lookup_join
from bidloom.operators.profiles import person_tags, with_person
from bidloom.operators.tagging import TagDictionaries
from bidloom.schema import filled
from bidloom.storage.scratch import materialize

# Prefix that marks a clicked advertiser's id among a person's tags. No real tag starts with it.
_CLICK_MARKER = "@"


def audience_insights(
    events: DataFrame, dictionaries: TagDictionaries, k: int = 20
) -> DataFrame:
    """Return each advertiser's top `k` tags by the share of tagged people who clicked (at least two people).

    `affinity_index` is 100 for a tag that is as common in the advertiser's audience as among all people.
    """
    click_tag = F.expr(
        f"CASE WHEN {CLICK} AND advertisersid != 0 THEN concat('{_CLICK_MARKER}', advertisersid) END"
    )
    resolved, identities = with_person(
        repartition_for_parallelism(events).withColumn("clicked", click_tag), events
    )
    population = identities.filter("user_id = component").count()
    # Extract both the tags and the clicked advertisers in a single pass over the resolved events.
    tags_and_clicks = person_tags(resolved, dictionaries, marks=[F.col("clicked")])
    entries = tags_and_clicks.select(
        "component", "tag", F.col("tag").startswith(_CLICK_MARKER).alias("is_click")
    )
    materialized = materialize(entries, "person-tags", split_by="is_click")
    tags = materialized.filter("NOT is_click").drop("is_click")
    clicks = materialized.filter("is_click").selectExpr(
        "int(substr(tag, 2)) AS advertisersid", "component"
    )
    # The join strategy depends on file sizes, so write the clickers to their own compact table.
    clickers = materialize(clicks.hint("rebalance", "component"), "clickers")
    matched = (
        lookup_join(tags, clickers, "component", "inner")
        .groupBy("advertisersid", "tag")
        .agg(F.count("*").alias("matched_persons"))
        .filter("matched_persons >= 2")
    )
    tag_counts = tags.groupBy("tag").agg(F.count("*").alias("tag_persons"))
    audiences = clickers.groupBy("advertisersid").agg(F.count("*").alias("audience"))
    # With 24 decimal places, different fractions of counts below 10^12 never round to the same value.
    clicker_share = F.col("matched_persons").cast("decimal(24, 11)") / F.col(
        "tag_persons"
    ).cast("decimal(12, 0)")
    rank_window = Window.partitionBy("advertisersid").orderBy(
        clicker_share.desc(), F.desc("matched_persons"), "tag"
    )
    top = (
        matched.join(tag_counts, "tag")
        .withColumn("place", F.row_number().over(rank_window))
        .filter(f"place <= {k}")
    )
    return top.join(audiences, "advertisersid").selectExpr(
        "advertisersid",
        "tag",
        "place",
        "audience",
        "matched_persons",
        "tag_persons",
        f"100 * (matched_persons / audience) * ({population} / tag_persons) AS affinity_index",
    )


def frequency_cap_excess(
    events: DataFrame, caps: Sequence[int] = (1, 2, 3)
) -> DataFrame:
    """Compute each ad's impressions and spend in excess of each daily per-person frequency cap.

    Only a person's first few impressions of a day are ranked, and Spark applies that limit before the
    shuffle, so a skewed placeholder id is never fully sorted in one task.
    """
    if not caps or min(caps) < 0:
        raise ValueError("give at least one cap, and none below 0")
    with_row_id = _priced_impressions(events).withColumn(
        "row", F.monotonically_increasing_id()
    )
    impressions = materialize(with_row_id, "shown")
    daily_window = Window.partitionBy("adorderid", "component", "day").orderBy(
        "time", "spend", "row"
    )
    ranked = impressions.select(
        "row", F.row_number().over(daily_window).alias("place")
    ).filter(f"place <= {max(caps)}")
    is_excess = F.col("place").isNull() | (F.col("place") > F.col("cap"))
    per_person = (
        impressions.join(ranked, "row", "left")
        .withColumn("cap", F.explode(F.lit(sorted(set(caps)))))
        .groupBy("adorderid", "cap", "component")
        .agg(
            F.count("*").alias("impressions"),
            F.sum("spend").alias("spend"),
            F.count_if(is_excess).alias("excess_impressions"),
            F.sum(F.when(is_excess, F.col("spend")).otherwise(0)).alias("excess_spend"),
        )
    )
    return per_person.groupBy("adorderid", "cap").agg(
        *[F.sum(name).alias(name) for name in per_person.columns[3:]],
        F.count_if(F.col("excess_impressions") > 0).alias("persons_over"),
    )


def ad_fatigue(events: DataFrame, exposures: int = 5) -> DataFrame:
    """Return (adorderid, exposure, sessions, clicked, ctr), showing CTR decay over repeated exposures.

    An exposure is a session with a timestamped impression, and it is clicked if the session has a click
    by the same person. Those after the first `exposures` go into an overflow bucket, `exposures + 1`.
    """
    ad_events = events.filter(
        f"adorderid != 0 AND sessionid != '' AND ({IMPRESSION} OR {CLICK})"
    )
    resolved, _ = with_person(ad_events, events)
    per_session = resolved.groupBy("adorderid", "component", "sessionid").agg(
        F.min(F.when(F.expr(IMPRESSION), request_time())).alias("time"),
        F.expr(f"max(int({CLICK})) AS clicked"),
    )
    sessions = materialize(per_session.filter("time IS NOT NULL"), "exposures")
    exposure_rank = F.row_number().over(
        Window.partitionBy("adorderid", "component").orderBy("time", "sessionid")
    )
    ranked = sessions.withColumn("place", exposure_rank).filter(f"place <= {exposures}")
    # Count every session in the overflow bucket, then move the ranked ones out. This avoids sorting the rest.
    overflow = sessions.selectExpr(
        "adorderid", f"{exposures + 1} AS exposure", "1 AS sessions", "clicked"
    )
    adjustments = ranked.selectExpr(
        "adorderid", f"stack(2, place, 1, clicked, {exposures + 1}, -1, -clicked)"
    )
    return (
        overflow.union(adjustments)
        .groupBy("adorderid", "exposure")
        .agg(F.sum("sessions").alias("sessions"), F.sum("clicked").alias("clicked"))
        .filter("sessions > 0")
        .withColumn("ctr", F.col("clicked") / F.col("sessions"))
    )


def media_plan(events: DataFrame, steps: int = 10) -> DataFrame:
    """Select the apps to buy in each province, maximizing incremental reach at each step.

    This is greedy maximum coverage, for all provinces at once. Each step removes the people it
    reaches, so the next one reads less data.
    """
    if steps < 1:
        raise ValueError("a plan needs at least one step")
    requests, _ = with_person(
        events.filter(f"{condition_sql('ad_requests')} AND appid != ''"), events
    )
    app_keys = ["provincename", "appid"]
    person_keys = ["provincename", "component"]
    person_apps = materialize(
        requests.select(filled("provincename"), "appid", "component").distinct(),
        "visits",
    )
    unreached, selections = person_apps, []
    for step in range(1, steps + 1):
        if selections:
            reached = lookup_join(unreached, selections[-1], app_keys, "left_semi")
            unreached = materialize(
                unreached.join(reached, person_keys, "left_anti"), "unreached"
            )
        best_apps = (
            unreached.groupBy(app_keys)
            .count()
            .groupBy("provincename")
            .agg(
                F.lit(step).alias("step"),
                F.min(F.struct(-F.col("count"), "appid")).appid.alias("appid"),
                F.max("count").alias("new_persons"),
            )
        )
        selections.append(materialize(best_apps, "choices"))
    audiences = person_apps.groupBy(app_keys).agg(F.count("*").alias("audience"))
    populations = person_apps.groupBy("provincename").agg(
        F.count_distinct("component").alias("people")
    )
    cumulative_reach = F.sum("new_persons").over(
        Window.partitionBy("provincename").orderBy("step")
    )
    plan = (
        reduce(DataFrame.union, selections)
        .join(audiences, app_keys)
        .join(populations, "provincename")
    )
    return plan.withColumn("reached", cumulative_reach).selectExpr(
        "provincename",
        "step",
        "appid",
        "audience",
        "new_persons",
        "reached",
        "reached / people AS share",
    )


def _priced_impressions(events: DataFrame) -> DataFrame:
    """Return (adorderid, component, day, time, spend) for impressions with a person and a valid time.

    A win may be logged on the bid's row, so a session's spend on an ad is split evenly across its impressions.
    """
    ad_events = events.filter("adorderid != 0")
    sessions = ad_events.filter(f"sessionid != '' AND ({WIN} OR {IMPRESSION})").groupBy(
        "sessionid", "adorderid"
    )
    totals = sessions.agg(kpi("ad_spend"), kpi("impressions")).filter("impressions > 0")
    spend_shares = totals.selectExpr(
        "sessionid", "adorderid", "ad_spend / impressions AS share"
    )
    priced = lookup_join(
        ad_events.filter(IMPRESSION),
        materialize(spend_shares, "shares"),
        ["sessionid", "adorderid"],
    )
    impressions, _ = with_person(priced, events)
    fallback_spend = f"CASE WHEN {WIN} THEN winprice / {PRICE_UNIT} END"
    return (
        compute_once(impressions, time=request_time())
        .filter("time IS NOT NULL")
        .withColumn("spend", F.expr(f"coalesce(share, {fallback_spend}, 0)"))
        .selectExpr("adorderid", "component", "date(time) AS day", "time", "spend")
    )
