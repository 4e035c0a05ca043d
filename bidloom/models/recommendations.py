"""Recommendations of apps that a person is likely to start using.

Most people have too few apps for item-to-item prediction, so adopting an app is modelled as two
choices: a category, by the person's preference, and then an app, by its popularity in that category.
Preferences are the person's own category distribution, shrunk towards the global distribution.

Under this model the best apps rank highest either in one of the person's categories or overall.
Only those candidates are scored, which gives the same result as scoring every app for every person.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bidloom.functions.times import event_day
from bidloom.operators.execution import compute_once
from bidloom.operators.joins import lookup_join
from bidloom.operators.profiles import with_person
from bidloom.operators.ranking import top_per_group
from bidloom.operators.running import running_totals
from bidloom.schema import filled
from bidloom.storage.scratch import materialize

# The global prior has the same weight as this many apps in a person's history.
PRIOR_APPS = 3

_OVERALL = "overall"


def recommend_apps(events: DataFrame, cutoff_date: date, k: int = 10) -> DataFrame:
    """Return (component, place, appid, score): the top `k` unused apps for each person with app history.

    Only events before `cutoff_date` are used, including for identity resolution. `score` is the
    probability of being the person's next app, with ties broken by the smaller id. An app's category
    is its most frequently logged `apptype`.
    """
    if k < 1:
        raise ValueError("a list needs at least one app")
    past_events = compute_once(events, day=event_day()).filter(
        F.col("day") < cutoff_date
    )
    resolved, _ = with_person(past_events.filter("appid != ''"), past_events)
    usage = materialize(
        resolved.groupBy("component", "appid", filled("apptype")).count(), "uses"
    )
    person_apps = materialize(
        usage.select("component", "appid").distinct(), "histories"
    )
    rankings = _rank_apps_by_popularity(usage, person_apps)

    categorized = lookup_join(person_apps, rankings.select("appid", "chart"), "appid")
    preferences = categorized.groupBy("component", "chart").agg(
        F.count("*").alias("used")
    )
    preferences = preferences.withColumn(
        "all_used", F.max("used").over(Window.partitionBy("component"))
    )
    # Taking `used + k` ranks leaves enough candidates even if the person's own apps rank highest.
    candidate_ranks = materialize(preferences, "tastes").selectExpr(
        "*", f"explode(sequence(1, used + {k})) AS rank"
    )
    preference_weight = F.when(
        F.col("chart") != _OVERALL, F.col("used") * F.col("share")
    ).otherwise(0)
    score = (preference_weight + PRIOR_APPS * F.col("overall_share")) / (
        F.col("all_used") + PRIOR_APPS
    )
    scored = (
        lookup_join(candidate_ranks, rankings, ["chart", "rank"], "inner")
        .groupBy("component", "appid")
        .agg(F.max(score).alias("score"))
        .join(person_apps, ["component", "appid"], "left_anti")
    )
    top_apps = top_per_group(scored, "component", "score", "appid", k)
    return top_apps.select("component", "place", "appid", "score")


def _rank_apps_by_popularity(usage: DataFrame, person_apps: DataFrame) -> DataFrame:
    """Return (chart, rank, appid, share, overall_share), ranking each app within its category and overall."""
    type_counts = usage.groupBy("appid", "apptype").agg(F.sum("count").alias("events"))
    most_common_type = F.min(F.struct(-F.col("events"), "apptype")).apptype
    categories = type_counts.groupBy("appid").agg(
        most_common_type.cast("string").alias("category")
    )
    apps = person_apps.groupBy("appid").count().join(categories, "appid")
    ranking_key = F.explode(F.array("category", F.lit(_OVERALL)))
    entries = materialize(
        apps.withColumns({"chart": ranking_key, "rarity": -F.col("count")}), "entries"
    )
    totals = entries.groupBy("chart").agg(F.sum("count").alias("total"))
    ranked = lookup_join(
        running_totals(entries, ["chart"], ["rarity", "appid"], rank=F.lit(1)),
        totals,
        "chart",
    )
    share_exprs = [
        "count / total AS share",
        f"count / {max(1, person_apps.count())} AS overall_share",
    ]
    return materialize(
        ranked.selectExpr("chart", "rank", "appid", *share_exprs), "charts"
    )
