"""Queries for audience sizes, interests, overlaps and exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bidloom.functions.tags import NETWORK_TAGS, OS_TAGS
from bidloom.jobs import audiences as jobs
from bidloom.operators import activity, audiences
from bidloom.operators.identity import identity_map
from bidloom.operators.profiles import user_keywords, user_tags
from bidloom.plans.dataset import Dataset
from bidloom.plans.sql_views import build_statement


def tag_audience_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events, users and resolved people per tag."""
    dataset = Dataset(spark, data_dir)
    events = dataset.events()
    profiles = user_tags(events, dataset.tag_dictionaries())
    return audiences.tag_audience_sizes(profiles, identity_map(events))


TAG_AUDIENCE_SIZES_SQL = build_statement("""
    SELECT tag, sum(weight)::BIGINT AS events, count(*) AS users,
           count(DISTINCT component) AS persons
    FROM user_tag_weights JOIN identity_map ON vertex = user_id GROUP BY tag""")


def ad_reach_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reach (in resolved people) and frequency per ad."""
    events = Dataset(spark, data_dir).events()
    return audiences.reach_and_frequency(events, identity_map(events))


AD_REACH_FREQUENCY_SQL = build_statement(
    """SELECT adorderid, count(*) AS impressions, count(component) AS identified,
              count(DISTINCT component) AS persons,
              count(DISTINCT component) FILTER (times >= 3) AS persons_3_plus,
              identified / nullif(persons, 0) AS frequency
       FROM showings GROUP BY adorderid""",
    showings="""
        SELECT e.adorderid, component, count(*) OVER (PARTITION BY e.adorderid, component) AS times
        FROM stored_events e LEFT JOIN identified_events USING (event_number)
        LEFT JOIN identity_map ON vertex = user_id
        WHERE e.requestmode = 2 AND e.iseffective = 1 AND e.adorderid <> 0""",
)


def audience_segment_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export Android users seen at least twice on WiFi, never on 2G, and in an interstitial or full-screen slot."""
    dataset = Dataset(spark, data_dir)
    return jobs.audience_segment_export(
        spark,
        dataset.path("ad_events"),
        dataset.output(),
        required={OS_TAGS[1]: 1, NETWORK_TAGS["WIFI"]: 2},
        alternatives={"LC02": 1, "LC03": 1},
        excluded={NETWORK_TAGS["2G"]: 1},
    )


AUDIENCE_SEGMENT_EXPORT_SQL = build_statement(
    "SELECT vertex AS identifier, component FROM identity_map SEMI JOIN chosen USING (component)",
    chosen="""
        SELECT component FROM (FROM slot_tag_rows UNION ALL FROM device_tag_rows)
        JOIN identified_events USING (event_number) JOIN identity_map ON vertex = user_id
        GROUP BY component
        HAVING count(*) FILTER (tag = 'D000100001') >= 1 AND count(*) FILTER (tag = 'D000300001') >= 2
           AND count(*) FILTER (tag IN ('LC02', 'LC03')) >= 1
           AND count(*) FILTER (tag = 'D000300004') = 0""",
)


def top_user_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top five interest keywords by weight."""
    dataset = Dataset(spark, data_dir)
    return audiences.top_keywords(user_keywords(dataset.events(), dataset.stop_words()))


TOP_USER_KEYWORDS_SQL = build_statement("""
    SELECT user_id, tag,
           (row_number() OVER (PARTITION BY user_id ORDER BY weight DESC, tag))::INT AS place,
           weight, weight / sum(weight) OVER (PARTITION BY user_id) AS share
    FROM user_keyword_weights QUALIFY place <= 5""")


def keyword_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten co-occurring keywords for each interest keyword, ranked by shared users."""
    dataset = Dataset(spark, data_dir)
    return audiences.keyword_affinity(
        user_keywords(dataset.events(), dataset.stop_words())
    )


KEYWORD_AFFINITY_SQL = build_statement(
    """SELECT a.tag, b.tag AS partner,
              (row_number() OVER (PARTITION BY a.tag ORDER BY count(*) DESC, b.tag))::INT AS place,
              count(*) AS shared_users,
              count(*) * (SELECT count(DISTINCT user_id) FROM holders) / (a.size * b.size) AS lift
       FROM holders a JOIN holders b ON a.user_id = b.user_id AND a.tag <> b.tag
       GROUP BY a.tag, b.tag, a.size, b.size HAVING count(*) >= 2 QUALIFY place <= 10""",
    holders="SELECT *, count(*) OVER (PARTITION BY tag) AS size FROM user_keyword_weights",
)


def app_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise audience overlap between apps."""
    return audiences.app_overlap(Dataset(spark, data_dir).events())


APP_AUDIENCE_OVERLAP_SQL = build_statement(
    """SELECT a.appid AS app_a, b.appid AS app_b, a.size AS users_a, b.size AS users_b,
              count(*) AS shared_users, count(*) / (a.size + b.size - count(*)) AS jaccard
       FROM holders a JOIN holders b ON a.user_id = b.user_id AND a.appid < b.appid
       GROUP BY a.appid, b.appid, a.size, b.size HAVING count(*) >= 2""",
    holders="""SELECT *, count(*) OVER (PARTITION BY appid) AS size
               FROM (SELECT DISTINCT user_id, appid FROM identified_events WHERE appid <> '')""",
)


def user_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's events into visits, splitting on gaps longer than 30 minutes."""
    return activity.user_visits(Dataset(spark, data_dir).events())


_USER_EVENT_TIMES_SQL = """
    SELECT user_id, event_time FROM identified_events JOIN timed_events USING (event_number)
    WHERE event_time IS NOT NULL"""

USER_VISITS_SQL = build_statement(
    """SELECT t.user_id, began, max(event_time) AS ended, count(*) AS events
       FROM user_times t ASOF JOIN starts s ON t.user_id = s.user_id AND event_time >= began
       GROUP BY ALL""",
    user_times=_USER_EVENT_TIMES_SQL,
    starts="""
        SELECT user_id, event_time AS began FROM user_times
        QUALIFY coalesce(lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time)
                         < event_time - INTERVAL 30 MINUTE, true)""",
)


def user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for each daily cohort of new users to measure audience decay."""
    return activity.retention(Dataset(spark, data_dir).events())


USER_RETENTION_SQL = build_statement(
    """SELECT first_day, (event_time::DATE - first_day)::INT AS days_later,
              count(DISTINCT user_id) AS users, users / any_value(size) AS share
       FROM user_times JOIN cohorts USING (user_id) GROUP BY 1, 2""",
    user_times=_USER_EVENT_TIMES_SQL,
    cohorts="""
        SELECT *, count(*) OVER (PARTITION BY first_day) AS size
        FROM (SELECT user_id, min(event_time)::DATE AS first_day FROM user_times GROUP BY 1)""",
)


def anonymous_audience_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each interest's audience by zone, generalizing geohashes until zones are k-anonymous (k=5)."""
    dataset = Dataset(spark, data_dir)
    return jobs.anonymous_audience_map(
        spark, *dataset.paths("ad_events", "stop_words"), dataset.output()
    )


ANONYMOUS_AUDIENCE_MAP_SQL = build_statement(
    " UNION ".join(
        f"SELECT tag, zone, persons FROM length{n} WHERE persons >= 5" for n in range(9)
    ),
    homes="""
        SELECT component, first(geohash ORDER BY n DESC, geohash) AS cell
        FROM (SELECT component, geohash, count(*) AS n
              FROM located_events JOIN people_events USING (event_number) GROUP BY ALL)
        GROUP BY 1""",
    length9="SELECT tag, cell, 0 AS persons FROM person_keywords JOIN homes USING (component)",
    **{
        f"length{n}": f"""
            SELECT *, count(*) OVER (PARTITION BY tag, zone) AS persons
            FROM (SELECT tag, cell, left(cell, {n}) AS zone FROM length{n + 1} WHERE persons < 5)"""
        for n in reversed(range(9))
    },
)


def frequent_interest_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find closed frequent itemsets of keywords, with a minimum support of both five people and 0.2%."""
    return jobs.frequent_interest_segments(
        spark, *Dataset(spark, data_dir).paths("ad_events", "stop_words")
    )


FREQUENT_INTEREST_SEGMENTS_SQL = build_statement(
    """SELECT array_to_string(tags, '|') AS segment, len(tags)::INT AS tag_count, len(audience) AS persons,
              len(audience) / everyone / chance AS lift
       FROM combinations
       WHERE len(tags) > 1
         AND len(tags) = (SELECT count(*) FROM tag_holders WHERE list_has_all(holders, audience))""",
    tag_holders="""
        SELECT tag, list(component) AS holders,
               (SELECT count(DISTINCT component) FROM person_keywords) AS everyone
        FROM person_keywords GROUP BY tag HAVING count(*) >= 5""",
    combinations="""
        WITH RECURSIVE grown(tags, audience, everyone, chance) AS (
            SELECT [tag], holders, everyone, len(holders) / everyone FROM tag_holders
            UNION ALL
            SELECT list_append(tags, tag), list_intersect(audience, holders), grown.everyone,
                   chance * len(holders) / grown.everyone
            FROM grown JOIN tag_holders ON tag > tags[-1]
            WHERE len(list_intersect(audience, holders)) >= greatest(5, grown.everyone / 500)
        )
        FROM grown""",
)
