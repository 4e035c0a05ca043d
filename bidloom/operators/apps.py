"""Resolution of app names, which the log often leaves empty, and per-app reports.

`apps` is a lookup table of (appid, appname) with unique ids. Reports aggregate by logged id and name
before the lookup, so a very popular app enters the join as a single row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidloom.functions.kpis import IMPRESSION, KPIS
from bidloom.functions.text import is_blank
from bidloom.operators.joins import lookup_join
from bidloom.operators.ranking import top_shares
from bidloom.operators.reports import sum_kpis, kpi_report
from bidloom.schema import filled

# Fallback report names for apps missing from the lookup table: "unknown" and "nameless".
UNKNOWN_APP = "未知"
NAMELESS_APP = "无名氏"


def filter_events_with_app(events: DataFrame) -> DataFrame:
    """Return the events that have an app id or an app name."""
    return events.filter("appid != '' OR appname != ''")


def with_app_name(
    df: DataFrame,
    apps: DataFrame,
    unlisted: str | None = None,
    blank_is_missing: bool = False,
) -> DataFrame:
    """Add `app`: the logged name, falling back to the lookup name (even ''), then to `unlisted`."""
    app_lookup = apps.selectExpr("appid AS listed_id", "appname AS listed_name")
    logged_name = filled("appname")
    is_missing = is_blank(logged_name) if blank_is_missing else logged_name == ""
    resolved_name = F.when(
        is_missing, F.coalesce("listed_name", F.lit(unlisted))
    ).otherwise(logged_name)
    joined = lookup_join(
        df.withColumn("listed_id", filled("appid")), app_lookup, "listed_id"
    )
    return joined.withColumn("app", resolved_name).drop("listed_id", "listed_name")


def app_kpis(
    events: DataFrame,
    apps: DataFrame,
    *,
    rules: str = "independent",
    unlisted: str | None = UNKNOWN_APP,
    blank_is_missing: bool = False,
    within: Sequence[str] = (),
    kpis: Sequence[str] = KPIS,
) -> DataFrame:
    """Aggregate KPIs by resolved `appname` and any `within` dimensions. Ids that share a name are merged."""
    logged_kpis = kpi_report(events, [*within, "appid", "appname"], rules, kpis)
    resolved = with_app_name(logged_kpis, apps, unlisted, blank_is_missing)
    return sum_kpis(resolved.withColumn("appname", F.col("app")), [*within, "appname"])


def stored_dictionary_kpis(events: DataFrame, apps: DataFrame) -> DataFrame:
    """Compute exclusive KPIs for events that have an app, grouping unmapped ids under a null name."""
    return app_kpis(
        filter_events_with_app(events), apps, rules="exclusive", unlisted=None
    )


def top_apps_per_province(events: DataFrame, apps: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` apps by impressions in each province, with their share of the province total."""
    impressions = filter_events_with_app(events.filter(IMPRESSION))
    totals = app_kpis(impressions, apps, within=["provincename"], kpis=["impressions"])
    return top_shares(totals, "provincename", "appname", "impressions", k)


def logged_app_names(events: DataFrame) -> DataFrame:
    """Return the distinct app names as logged, including ''."""
    return events.select(filled("appname")).distinct()


def find_unmapped_apps(events: DataFrame, apps: DataFrame) -> DataFrame:
    """Return app ids with events whose app name can't be resolved, and their most common logged name."""
    name_counts = (
        events.filter("appid != ''").groupBy("appid", filled("appname")).count()
    )
    is_missing = F.col("appname") == ""
    most_common = F.min(F.when(~is_missing, F.struct(-F.col("count"), "appname")))
    per_app = name_counts.groupBy("appid").agg(
        F.sum(F.when(is_missing, F.col("count"))).alias("nameless_events"),
        F.sum("count").alias("events"),
        most_common.appname.alias("suggested_name"),
    )
    mapped_apps = apps.filter("appname != ''")
    return per_app.filter("nameless_events > 0").join(mapped_apps, "appid", "left_anti")
