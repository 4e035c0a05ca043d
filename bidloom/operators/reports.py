"""Delivery reports. Each reads the events once and aggregates them before the first shuffle."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import accumulate, pairwise
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidloom.functions.kpis import (
    AMOUNT_PRICE_COLUMNS,
    BID,
    CLICK,
    IMPRESSION,
    KPIS,
    WIN,
    amount,
    condition_sql,
    kpi,
)
from bidloom.functions.times import event_day
from bidloom.operators.execution import compute_once
from bidloom.schema import REGION_COLUMNS, filled

BREAKDOWN_DIMENSIONS = (
    "adplatformproviderid",
    "client",
    "networkmannername",
    "ispname",
    "devicetype",
)
DETAIL_DIMENSIONS = (
    *REGION_COLUMNS,
    "appid",
    "adplatformproviderid",
    "client",
    "networkmannername",
)


def region_counts(events: DataFrame) -> DataFrame:
    """Count events per province and city as `ct`."""
    return events.groupBy(*map(filled, REGION_COLUMNS)).agg(F.count("*").alias("ct"))


def kpi_report(
    events: DataFrame,
    dimensions: Sequence[str] = REGION_COLUMNS,
    rules: str = "independent",
    kpis: Sequence[str] = KPIS,
) -> DataFrame:
    """Aggregate KPIs by the given dimensions. Also supports streaming DataFrames."""
    return events.groupBy(*map(filled, dimensions)).agg(
        *[kpi(name, rules) for name in kpis]
    )


def sum_kpis(report: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Sum the KPIs of a report, or a union of reports, by a subset of its dimensions."""
    return report.groupBy(*dimensions).agg(*_sums(report))


def with_rates(report: DataFrame) -> DataFrame:
    """Add `win_rate` and the click-through rate `ctr`; each is null if its denominator is zero or null."""
    return report.selectExpr(
        "*",
        "try_divide(coalesce(wins, 0), bids) AS win_rate",
        "try_divide(coalesce(clicks, 0), impressions) AS ctr",
    )


def kpi_breakdowns(
    events: DataFrame, dimensions: Sequence[str] = BREAKDOWN_DIMENSIONS
) -> DataFrame:
    """Compute KPIs and rates for each dimension, unpivoted into (dimension, member) rows."""
    string_dimensions = [F.col(name).cast("string") for name in dimensions]
    unpivoted = kpi_report(events, dimensions).unpivot(
        KPIS, string_dimensions, "dimension", "member"
    )
    return with_rates(sum_kpis(unpivoted, ["dimension", "member"]))


def region_subtotals(events: DataFrame) -> DataFrame:
    """Compute KPIs per city, with province subtotals and a grand total."""
    city_report = kpi_report(events)
    return roll_up_regions(city_report, *_sums(city_report))


def roll_up_regions(city_report: DataFrame, *aggregates: Column) -> DataFrame:
    """Roll up per-city rows to each `level`: city, province and total. The total is included even if 0."""
    level = F.expr(
        "CASE grouping_id() WHEN 0 THEN 'city' WHEN 1 THEN 'province' ELSE 'total' END"
    )
    # A rollup of empty input has no grand total, so add an all-null row. Real regions are never null.
    padded = city_report.unionByName(
        city_report.sparkSession.range(1).select(), allowMissingColumns=True
    )
    rolled_up = padded.rollup(*REGION_COLUMNS).agg(level.alias("level"), *aggregates)
    metrics = [
        F.zeroifnull(name).alias(name)
        for name in rolled_up.columns[len(REGION_COLUMNS) + 1 :]
    ]
    return rolled_up.filter("provincename IS NOT NULL OR level = 'total'").select(
        "level", *REGION_COLUMNS, *metrics
    )


def single_metric(
    events: DataFrame, kpi_name: str, dimensions: Sequence[str] = REGION_COLUMNS
) -> DataFrame:
    """Compute one KPI, only for groups with at least one contributing event."""
    return kpi_report(
        events.filter(condition_sql(kpi_name)), dimensions, kpis=[kpi_name]
    )


def join_metrics(
    metrics: Sequence[DataFrame], on: Sequence[str] = REGION_COLUMNS, how: str = "left"
) -> DataFrame:
    """Join separately computed metric tables. "left" keeps the first table's groups; "full" keeps all."""
    return reduce(lambda report, metric: report.join(metric, list(on), how), metrics)


def fill_missing_metrics(report: DataFrame) -> DataFrame:
    """Replace null KPIs with 0, leaving the dimensions unchanged."""
    kpi_cols = [name for name in KPIS if name in report.columns]
    return report.withColumns({name: F.coalesce(name, F.lit(0)) for name in kpi_cols})


def sparse_region_report(
    events: DataFrame, keep_unrequested: bool = False
) -> DataFrame:
    """Compute regional KPIs and rates, with null for KPIs that have no contributing events.

    Equivalent to joining the nine `single_metric` results, but takes one scan instead of nine.
    Regions without raw requests are excluded unless `keep_unrequested` is set.
    """
    report = kpi_report(events)
    if not keep_unrequested:
        report = report.filter("raw_requests > 0")
    count_col_by_kpi = {
        name: "wins" if name in AMOUNT_PRICE_COLUMNS else name for name in KPIS
    }
    sparse_exprs = [
        f"CASE WHEN {count_col} > 0 THEN {name} END AS {name}"
        for name, count_col in count_col_by_kpi.items()
    ]
    return with_rates(report.selectExpr(*REGION_COLUMNS, *sparse_exprs))


def city_request_funnel(events: DataFrame) -> DataFrame:
    """Count raw and valid requests per city name, keeping only names that have both."""
    return _request_counts(events, ["cityname"]).filter("valid_requests > 0")


def city_name_pairs(events: DataFrame) -> DataFrame:
    """Pair each region's raw requests with the valid requests of every region with the same city name.

    This exposes the false matches caused by using city name alone as the join key. Both sides are
    already aggregated, so the join size depends on the number of regions, not on event volume.
    """
    request_counts = _request_counts(events, REGION_COLUMNS)
    valid_counts = request_counts.filter("valid_requests > 0").selectExpr(
        "cityname", "provincename AS matched_province", "valid_requests"
    )
    joined = request_counts.drop("valid_requests").join(
        valid_counts, "cityname", "left"
    )
    return fill_missing_metrics(
        joined.select(*REGION_COLUMNS, "raw_requests", *valid_counts.columns[1:])
    )


def compare_kpi_rules(events: DataFrame) -> DataFrame:
    """Report, per channel, what the independent KPI rules count but the exclusive rules omit."""
    lost_win_condition = f"{WIN} AND {BID}"
    return events.groupBy(filled("adplatformproviderid")).agg(
        kpi("wins"),
        F.count_if(F.expr(lost_win_condition)).alias("lost_wins"),
        amount(AMOUNT_PRICE_COLUMNS["ad_spend"], lost_win_condition).alias(
            "lost_spend"
        ),
        amount(AMOUNT_PRICE_COLUMNS["ad_cost"], lost_win_condition).alias("lost_cost"),
        (kpi("raw_requests") - kpi("raw_requests", "exclusive")).alias("lost_requests"),
    )


def session_funnel(
    events: DataFrame, dimension: str = "adplatformproviderid"
) -> DataFrame:
    """Count the sessions that reach each funnel stage from bid to click, and those that skip a stage.

    The KPIs count rows, so duplicate or missing rows distort their rates. Here a session counts once
    per stage, and only if it has all earlier stages; `broken` shows where logging drops events.
    """
    stages = {"bid": BID, "won": WIN, "shown": IMPRESSION, "clicked": CLICK}
    sessions = (
        events.filter("sessionid != ''")
        .groupBy(filled(dimension), "sessionid")
        .agg(
            *[
                F.expr(f"count_if({condition}) > 0").alias(stage)
                for stage, condition in stages.items()
            ]
        )
    )
    reached_flags = accumulate(map(F.col, stages), and_)
    skipped_flags = [
        F.col(stage) & ~F.col(prev_stage) for prev_stage, stage in pairwise(stages)
    ]
    return sessions.groupBy(dimension).agg(
        F.count("*").alias("sessions"),
        *[
            F.count_if(has_reached).alias(stage)
            for stage, has_reached in zip(stages, reached_flags)
        ],
        F.count_if(reduce(or_, skipped_flags)).alias("broken"),
    )


def advertiser_daily_spend(events: DataFrame) -> DataFrame:
    """Compute wins, clicks, spend and cost per advertiser and day, with cumulative spend."""
    dated_events = compute_once(
        events.filter("advertisersid != 0"), event_day=event_day()
    )
    daily_report = kpi_report(
        dated_events.filter("event_day IS NOT NULL"),
        ["advertisersid", "event_day"],
        kpis=["wins", "clicks", "ad_spend", "ad_cost"],
    )
    cumulative_window = Window.partitionBy("advertisersid").orderBy("event_day")
    return daily_report.select(
        "*",
        F.try_divide("ad_spend", "clicks").alias("spend_per_click"),
        F.sum("ad_spend").over(cumulative_window).alias("spend_to_date"),
    )


def _request_counts(events: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    raw_requests = events.filter(condition_sql("raw_requests"))
    return kpi_report(raw_requests, dimensions, kpis=["raw_requests", "valid_requests"])


def _sums(report: DataFrame) -> list[Column]:
    return [F.sum(name).alias(name) for name in report.columns if name in KPIS]
