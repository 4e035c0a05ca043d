"""Delivery reports by region, channel, advertiser and other dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bidloom.jobs import incremental
from bidloom.jobs import reports as jobs
from bidloom.operators import reports
from bidloom.plans.dataset import Dataset
from bidloom.plans.ingest import FEED_EVENTS_VIEW
from bidloom.plans.sql_views import as_time, kpis, build_statement
from bidloom.sources.events import read_log

_KPIS_BY_REGION_SQL = (
    f"SELECT provincename, cityname, {kpis()} FROM stored_events GROUP BY ALL"
)


def region_counts_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored events by province and city and write the result to a single JSON file."""
    dataset = Dataset(spark, data_dir)
    return jobs.region_counts_json(spark, dataset.path("ad_events"), dataset.output())


REGION_COUNTS_JSON_SQL = build_statement(
    "SELECT provincename, cityname, count(*) AS ct FROM stored_events GROUP BY ALL"
)


def region_counts_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored events by province and city and write the result to a new database table."""
    dataset = Dataset(spark, data_dir)
    return jobs.region_counts_database(
        spark, dataset.path("ad_events"), *dataset.new_table()
    )


REGION_COUNTS_DATABASE_SQL = REGION_COUNTS_JSON_SQL


def region_counts_raw_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw log lines by province and city and write the result as delimited text."""
    dataset = Dataset(spark, data_dir)
    return jobs.region_counts_raw_text(
        spark, dataset.path("ad_log_lines"), dataset.output()
    )


REGION_COUNTS_RAW_TEXT_SQL = build_statement(
    "SELECT f[25] AS provincename, f[26] AS cityname, count(*) AS ct FROM split_lines GROUP BY ALL"
)


def region_counts_raw_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw log lines by province and city and overwrite the target database table."""
    dataset = Dataset(spark, data_dir)
    return jobs.region_counts_raw_database(
        spark, dataset.path("ad_log_lines"), *dataset.new_table()
    )


REGION_COUNTS_RAW_DATABASE_SQL = REGION_COUNTS_RAW_TEXT_SQL


def region_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the nine delivery KPIs by province and city and overwrite the target database table."""
    dataset = Dataset(spark, data_dir)
    return jobs.region_kpis(spark, dataset.path("ad_events"), *dataset.new_table())


REGION_KPIS_SQL = build_statement(_KPIS_BY_REGION_SQL)


def region_kpis_new_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write regional KPIs, excluding `raw_requests`, to a new database table."""
    dataset = Dataset(spark, data_dir)
    return jobs.region_kpis_new_table(
        spark, dataset.path("ad_events"), *dataset.new_table()
    )


REGION_KPIS_NEW_TABLE_SQL = build_statement(
    f"SELECT * EXCLUDE (raw_requests) FROM ({_KPIS_BY_REGION_SQL})"
)


def region_kpis_three_sinks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write regional KPIs to Parquet, JSON and a database table."""
    dataset = Dataset(spark, data_dir)
    return jobs.region_kpis_three_sinks(
        spark,
        dataset.path("ad_events"),
        dataset.output(),
        dataset.output(),
        *dataset.new_table(),
    )


REGION_KPIS_THREE_SINKS_SQL = REGION_KPIS_SQL


def region_kpis_sql_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute regional KPIs in Spark SQL, calling the KPI rules as SQL functions."""
    return jobs.sql_report(spark, Dataset(spark, data_dir).path("ad_events"))


REGION_KPIS_SQL_FUNCTIONS_SQL = REGION_KPIS_SQL


def region_kpis_exclusive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute regional KPIs from raw logs, treating bids and wins as mutually exclusive."""
    dataset = Dataset(spark, data_dir)
    return jobs.region_kpis_exclusive(
        spark, dataset.path("ad_log_lines"), dataset.output()
    )


REGION_KPIS_EXCLUSIVE_SQL = build_statement(
    f"SELECT provincename, cityname, {kpis(exclusive=True)} FROM logged_events GROUP BY ALL"
)


def region_metrics_stitched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute regional KPIs, win rate and click-through rate, with nulls for missing metrics."""
    return reports.sparse_region_report(Dataset(spark, data_dir).events())


REGION_METRICS_STITCHED_SQL = build_statement(f"""
    SELECT provincename, cityname, raw_requests, nullif(valid_requests, 0) AS valid_requests,
           nullif(ad_requests, 0) AS ad_requests, nullif(bids, 0) AS bids, nullif(wins, 0) AS wins,
           nullif(impressions, 0) AS impressions, nullif(clicks, 0) AS clicks,
           IF(wins > 0, ad_spend, NULL) AS ad_spend, IF(wins > 0, ad_cost, NULL) AS ad_cost,
           wins / nullif(bids, 0) AS win_rate, clicks / nullif(impressions, 0) AS ctr
    FROM ({_KPIS_BY_REGION_SQL}) WHERE raw_requests > 0""")


def region_metrics_from_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute regional KPIs from the JSON feed and write them to a new database table."""
    dataset = Dataset(spark, data_dir)
    return jobs.region_metrics_from_json(
        spark, dataset.path("ad_json_lines"), *dataset.new_table()
    )


REGION_METRICS_FROM_JSON_SQL = build_statement(
    f"SELECT provincename, cityname, {kpis()} FROM feed_events GROUP BY ALL HAVING raw_requests > 0",
    feed_events=FEED_EVENTS_VIEW,
)


def region_kpi_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute KPIs by city, with province subtotals and a grand total."""
    return reports.region_subtotals(Dataset(spark, data_dir).events())


REGION_KPI_SUBTOTALS_SQL = build_statement(f"""
    SELECT 'city' AS level, * FROM ({_KPIS_BY_REGION_SQL})
    UNION ALL SELECT 'province', provincename, NULL, {kpis()} FROM stored_events GROUP BY 2
    UNION ALL SELECT 'total', NULL, NULL, {kpis()} FROM stored_events""")


def city_request_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw and valid requests by city name from raw logs."""
    logs_path = Dataset(spark, data_dir).path("ad_log_lines")
    return reports.city_request_funnel(read_log(spark, logs_path))


CITY_REQUEST_FUNNEL_SQL = build_statement(f"""
    SELECT cityname, raw_requests, valid_requests
    FROM (SELECT cityname, {kpis()} FROM logged_events GROUP BY ALL)
    WHERE raw_requests > 0 AND valid_requests > 0""")


def city_name_metric_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Self-join regional request counts on city name alone to show matches across provinces."""
    return reports.city_name_pairs(Dataset(spark, data_dir).events())


CITY_NAME_METRIC_PAIRS_SQL = build_statement(
    """SELECT a.provincename, a.cityname, a.raw_requests, b.provincename AS matched_province,
              coalesce(b.valid_requests, 0) AS valid_requests
       FROM regions a LEFT JOIN regions b ON a.cityname = b.cityname AND b.valid_requests > 0
       WHERE a.raw_requests > 0""",
    regions=_KPIS_BY_REGION_SQL,
)


def kpis_by_six_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute KPIs by province, city, app, channel, operating system and network."""
    return reports.kpi_report(
        Dataset(spark, data_dir).events(), reports.DETAIL_DIMENSIONS
    )


KPIS_BY_SIX_DIMENSIONS_SQL = build_statement(f"""
    SELECT provincename, cityname, appid, adplatformproviderid, client, networkmannername, {kpis()}
    FROM stored_events GROUP BY ALL""")


def kpi_rates_per_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute KPIs and rates separately by channel, OS, network, carrier and device type."""
    return reports.kpi_breakdowns(Dataset(spark, data_dir).events())


KPI_RATES_PER_DIMENSION_SQL = build_statement(
    """SELECT *, wins / nullif(bids, 0) AS win_rate, clicks / nullif(impressions, 0) AS ctr
       FROM breakdowns""",
    breakdowns=" UNION ALL ".join(
        f"SELECT '{name}' AS dimension, {name}::VARCHAR AS member, {kpis()} "
        "FROM stored_events GROUP BY 2"
        for name in (
            "adplatformproviderid",
            "client",
            "networkmannername",
            "ispname",
            "devicetype",
        )
    ),
)


def kpi_definition_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the requests, wins, spend and cost that the exclusive KPI rules omit, per channel."""
    return reports.compare_kpi_rules(Dataset(spark, data_dir).events())


KPI_DEFINITION_GAP_SQL = build_statement("""
    SELECT adplatformproviderid, count(*) FILTER (won) AS wins, count(*) FILTER (lost) AS lost_wins,
           sum(IF(lost, winprice, 0)) / 1000 AS lost_spend,
           sum(IF(lost, adpayment, 0)) / 1000 AS lost_cost,
           count(*) FILTER (requestmode = 1 AND processnode > 3) AS lost_requests
    FROM (SELECT *, iseffective = 1 AND isbilling = 1 AND iswin = 1 AS won,
                 won AND isbid = 1 AND adorderid <> 0 AS lost
          FROM stored_events)
    GROUP BY adplatformproviderid""")


def channel_session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions per channel that reach each stage (bid, win, impression, click) or skip one."""
    return reports.session_funnel(Dataset(spark, data_dir).events())


CHANNEL_SESSION_FUNNEL_SQL = build_statement(f"""
    SELECT adplatformproviderid, count(*) AS sessions, count(*) FILTER (bids > 0) AS bid,
           count(*) FILTER (least(bids, wins) > 0) AS won,
           count(*) FILTER (least(bids, wins, impressions) > 0) AS shown,
           count(*) FILTER (least(bids, wins, impressions, clicks) > 0) AS clicked,
           count(*) FILTER (wins > 0 AND bids = 0 OR impressions > 0 AND wins = 0
                            OR clicks > 0 AND impressions = 0) AS broken
    FROM (SELECT adplatformproviderid, sessionid, {kpis()} FROM stored_events GROUP BY ALL)
    WHERE sessionid <> '' GROUP BY adplatformproviderid""")


def advertiser_daily_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily wins, clicks, spend, cost and cumulative spend for each advertiser."""
    return reports.advertiser_daily_spend(Dataset(spark, data_dir).events())


ADVERTISER_DAILY_SPEND_SQL = build_statement(f"""
    SELECT advertisersid, event_day, wins, clicks, ad_spend, ad_cost,
           ad_spend / nullif(clicks, 0) AS spend_per_click,
           sum(ad_spend) OVER (PARTITION BY advertisersid ORDER BY event_day) AS spend_to_date
    FROM (SELECT advertisersid, event_time::DATE AS event_day, {kpis()} FROM timed_events
          WHERE advertisersid <> 0 AND event_time IS NOT NULL GROUP BY ALL)""")


def daily_kpi_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally merge new log files into the daily regional KPIs of the stored events."""
    dataset = Dataset(spark, data_dir)
    return incremental.daily_kpi_merge(
        spark,
        dataset.path("ad_log_lines"),
        dataset.output(),
        initial_events=dataset.path("ad_events"),
    )


DAILY_KPI_MERGE_SQL = build_statement(f"""
    SELECT ({as_time("requestdate")})::DATE AS event_day, provincename, cityname, {kpis()}
    FROM (FROM stored_events UNION ALL BY NAME FROM logged_events) GROUP BY ALL""")
