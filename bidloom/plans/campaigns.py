"""Queries for campaign planning and performance analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bidloom.jobs import campaigns as jobs
from bidloom.plans.dataset import Dataset
from bidloom.plans.sql_views import as_time, build_statement


def advertiser_audience_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 tags by affinity index among the people who clicked each advertiser's ads."""
    input_paths = Dataset(spark, data_dir).paths(
        "ad_events", "app_dict_lines", "stop_words"
    )
    return jobs.advertiser_audience_insights(spark, *input_paths)


ADVERTISER_AUDIENCE_INSIGHTS_SQL = build_statement(
    """SELECT advertisersid, tag,
              (row_number() OVER (PARTITION BY advertisersid
                                  ORDER BY count(*) / tag_persons DESC, count(*) DESC, tag))::INT AS place,
              audience, count(*) AS matched_persons, tag_persons,
              100 * count(*) / audience / tag_persons * (SELECT count(DISTINCT component) FROM identity_map)
                  AS affinity_index
       FROM clickers JOIN holders USING (component)
       GROUP BY advertisersid, tag, audience, tag_persons HAVING count(*) >= 2 QUALIFY place <= 20""",
    clickers="""
        SELECT advertisersid, component, count(*) OVER (PARTITION BY advertisersid) AS audience
        FROM people_events WHERE requestmode = 3 AND iseffective = 1 AND advertisersid <> 0 GROUP BY 1, 2""",
    holders="""
        SELECT tag, component, count(*) OVER (PARTITION BY tag) AS tag_persons
        FROM user_tag_weights JOIN identity_map ON vertex = user_id WHERE tag NOT LIKE 'BS%' GROUP BY 1, 2""",
)


def frequency_cap_excess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ad's impressions and spend in excess of daily per-person frequency caps of 1, 2 and 3."""
    return jobs.frequency_cap_excess(
        spark, Dataset(spark, data_dir).path("ad_events"), caps=(1, 2, 3)
    )


FREQUENCY_CAP_EXCESS_SQL = build_statement(
    """SELECT adorderid, cap, count(*) AS impressions, sum(price) AS spend,
              count(*) FILTER (place > cap) AS excess_impressions,
              coalesce(sum(price) FILTER (place > cap), 0) AS excess_spend,
              count(DISTINCT component) FILTER (place > cap) AS persons_over
       FROM (SELECT *, unnest([1, 2, 3]) AS cap FROM placed) GROUP BY ALL""",
    priced="""
        SELECT event_number, event_time, shown,
               IF(sessionid = '', own, sum(own) OVER session / count_if(shown) OVER session) AS price
        FROM (SELECT *, requestmode = 2 AND iseffective = 1 AS shown,
                     IF(iseffective = 1 AND isbilling = 1 AND iswin = 1, winprice / 1000, 0) AS own
              FROM timed_events WHERE adorderid <> 0)
        WINDOW session AS (PARTITION BY sessionid, adorderid)""",
    placed="""
        SELECT adorderid, component, price, row_number() OVER (
            PARTITION BY adorderid, component, event_time::DATE ORDER BY event_time, price) AS place
        FROM priced JOIN people_events USING (event_number) WHERE shown AND event_time IS NOT NULL""",
)


def media_plan_by_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily select up to ten apps per province, maximizing incremental reach at each step."""
    return jobs.media_plan_by_reach(spark, Dataset(spark, data_dir).path("ad_events"))


def _build_greedy_step_views(num_steps: int) -> dict[str, str]:
    views = {}
    for step in range(1, num_steps + 1):
        views[
            f"choice{step}"
        ] = f"""
            SELECT provincename, {step} AS step, appid, count(*) AS new_persons FROM unreached{step - 1}
            GROUP BY provincename, appid
            QUALIFY row_number() OVER (PARTITION BY provincename ORDER BY count(*) DESC, appid) = 1"""
        views[f"unreached{step}"] = f"""
            FROM unreached{step - 1}
            ANTI JOIN (FROM unreached{step - 1} SEMI JOIN choice{step} USING (provincename, appid))
            USING (provincename, component)"""
    return {
        **views,
        "choices": " UNION ALL ".join(
            f"FROM choice{step + 1}" for step in range(num_steps)
        ),
    }


MEDIA_PLAN_BY_REACH_SQL = build_statement(
    """SELECT provincename, step, appid, audience, new_persons,
              (sum(new_persons) OVER (PARTITION BY provincename ORDER BY step))::BIGINT AS reached,
              reached / everyone AS share
       FROM choices
       NATURAL JOIN (SELECT provincename, appid, count(*) AS audience FROM unreached0 GROUP BY ALL)
       NATURAL JOIN (SELECT provincename, count(DISTINCT component) AS everyone
                     FROM unreached0 GROUP BY ALL)""",
    unreached0="""SELECT DISTINCT provincename, appid, component FROM people_events
                  WHERE requestmode = 1 AND processnode = 3 AND appid <> ''""",
    **_build_greedy_step_views(10),
)


def ad_fatigue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ad's click-through rate by per-person exposure number (1 to 5, then 6+)."""
    return jobs.ad_fatigue(spark, Dataset(spark, data_dir).path("ad_events"))


AD_FATIGUE_SQL = build_statement(
    """SELECT adorderid, least(place, 6)::INT AS exposure, count(*) AS sessions,
              count(*) FILTER (has_click) AS clicked, avg(has_click::INT) AS ctr
       FROM (SELECT *, row_number() OVER (
                 PARTITION BY adorderid, component ORDER BY shown, sessionid) AS place
             FROM exposures WHERE shown IS NOT NULL)
       GROUP BY 1, 2""",
    exposures=f"""
        SELECT adorderid, component, sessionid, bool_or(requestmode = 3) AS has_click,
               min({as_time("requestdate")}) FILTER (requestmode = 2) AS shown
        FROM people_events WHERE iseffective = 1 AND adorderid <> 0 AND sessionid <> '' GROUP BY ALL""",
)


def multi_touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute first-touch, last-touch and linear click credit per channel and app, with a one-week lookback."""
    return jobs.multi_touch_attribution(
        spark, Dataset(spark, data_dir).path("ad_events")
    )


MULTI_TOUCH_ATTRIBUTION_SQL = build_statement(
    """SELECT advertisersid, adplatformproviderid, appid, sum(first_share) AS first_credit,
              sum(last_share) AS last_credit, sum(linear_share) AS linear_credit
       FROM (SELECT *, is_first::INT / count_if(is_first) OVER own AS first_share,
                    is_last::INT / count_if(is_last) OVER own AS last_share,
                    1 / count(*) OVER own AS linear_share
             FROM touches WINDOW own AS (PARTITION BY click))
       GROUP BY ALL""",
    used=f"""FROM (SELECT *, {as_time("requestdate")} AS moment FROM people_events)
             WHERE iseffective = 1 AND advertisersid <> 0 AND moment IS NOT NULL""",
    touches="""
        SELECT c.event_number AS click, c.advertisersid, i.adplatformproviderid, i.appid,
               i.moment IS NOT DISTINCT FROM min(i.moment) OVER own AS is_first,
               i.moment IS NOT DISTINCT FROM max(i.moment) OVER own AS is_last
        FROM (FROM used WHERE requestmode = 3) c LEFT JOIN (FROM used WHERE requestmode = 2) i
            ON c.component = i.component AND c.advertisersid = i.advertisersid
            AND i.moment BETWEEN c.moment - INTERVAL 168 HOUR AND c.moment
        WINDOW own AS (PARTITION BY c.event_number)""",
)


def bid_landscape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the win probability per channel and price bucket."""
    return jobs.bid_landscape(spark, Dataset(spark, data_dir).path("ad_events"))


BID_LANDSCAPE_SQL = build_statement(
    """SELECT *, 1 - product(1 - wins / auctions) OVER (PARTITION BY adplatformproviderid ORDER BY price)
                  AS win_chance
       FROM (SELECT adplatformproviderid, a.price, count(*) AS auctions,
                    count(paid) FILTER (b.price = a.price) AS wins
             FROM (SELECT DISTINCT adplatformproviderid, price FROM outcomes) a
             JOIN outcomes b USING (adplatformproviderid) WHERE b.price >= a.price GROUP BY ALL)""",
    outcomes="""
        SELECT *, 500 * coalesce(ceil(paid / 500), floor(bid / 500)) AS price
        FROM (SELECT adplatformproviderid, max(bidprice) FILTER (isbid = 1 AND adorderid <> 0) AS bid,
                     max(winprice) FILTER (iswin = 1) AS paid
              FROM stored_events WHERE sessionid <> '' AND iseffective = 1 AND isbilling = 1
              GROUP BY adplatformproviderid, sessionid)
        WHERE bid IS NOT NULL AND coalesce(paid, bid) >= 0 AND isfinite(coalesce(paid, bid))""",
)


def channel_traffic_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each channel's hourly traffic with a cross-channel baseline and flag drops and surges."""
    return jobs.channel_traffic_alerts(
        spark, Dataset(spark, data_dir).path("ad_events")
    )


CHANNEL_TRAFFIC_ALERTS_SQL = build_statement(
    """SELECT channel AS adplatformproviderid, hour_start, events, expected,
              gap / greatest(1, 1.4826 * median(abs(gap)) OVER (PARTITION BY channel)) AS deviation,
              CASE WHEN deviation <= -4 THEN 'drop' WHEN deviation >= 4 THEN 'surge' END AS alert
       FROM (SELECT *, usual * coalesce(level, 0) AS expected,
                    2 * (sqrt(events + 0.375) - sqrt(expected + 0.375)) / sqrt(1 + expected / 100) AS gap
             FROM ratios LEFT JOIN levels USING (hour_start))""",
    hours="""
        SELECT channel, date_trunc('hour', event_time) AS hour_start, count(*) AS everyone,
               count(*) FILTER (adplatformproviderid = channel) AS events
        FROM (SELECT adplatformproviderid AS channel, date_trunc('hour', min(event_time)) AS since
              FROM timed_events GROUP BY 1)
        JOIN timed_events ON event_time >= since GROUP BY 1, 2""",
    habits="""
        SELECT channel, avg(IF(events > 1, least(events, most), 0)) AS usual
        FROM (SELECT *, 3 * median(events) OVER (PARTITION BY channel) AS most FROM hours WHERE events > 0)
        GROUP BY 1""",
    ratios="""SELECT *, events / nullif(usual, 0) AS ratio, ceil(100 * usual / (100 + usual)) AS votes
              FROM hours JOIN habits USING (channel)""",
    levels="""SELECT hour_start, quantile_disc(ratio, 0.5) AS level
              FROM (SELECT *, unnest(range(votes::INT)) FROM ratios) GROUP BY 1""",
)
