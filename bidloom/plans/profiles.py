"""Queries that build user profiles from events, store them by day and merge them across identifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bidloom.jobs import audiences, nightly
from bidloom.jobs import profiles as jobs
from bidloom.operators import history
from bidloom.plans.dataset import Dataset
from bidloom.plans.sql_views import as_int, components, build_statement

_PROFILE_INPUTS = ("ad_events", "app_dict_lines", "stop_words")

_TAG_CONTRIBUTIONS_SQL = """
    SELECT event_number, user_id, tag, 1 AS weight
    FROM all_tag_rows JOIN identified_events USING (event_number)
    UNION ALL SELECT event_number, user_id, unnest(ids[2:]), 0 FROM identified_events"""

_STORED_TAG_ENTRIES_SQL = """
    SELECT user_id, profile_day, regexp_extract(piece, '(?s)(.*):', 1) AS tag,
           try_cast(regexp_extract(piece, '[0-9]+$') AS BIGINT) AS weight
    FROM (SELECT *, unnest(string_split(tags, ',')) AS piece FROM profile_days)
    WHERE regexp_matches(piece, ':[0-9]{1,9}$')"""


def _merged_profiles_sql(member_kind: str, **views: str) -> str:
    return build_statement(
        f"""SELECT component, '{member_kind}' AS kind, vertex AS item, 0::BIGINT AS weight
            FROM linked
            UNION ALL
            SELECT component, 'tag', tag, sum(weight)::BIGINT
            FROM member_tags JOIN linked USING (vertex) GROUP BY component, tag""",
        **views,
    )


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a weighted tag profile for each primary identifier."""
    dataset = Dataset(spark, data_dir)
    return jobs.user_profiles(
        spark,
        *dataset.paths(*_PROFILE_INPUTS),
        dataset.output(),
        dataset.path("business_areas"),
    )


USER_PROFILES_SQL = build_statement(
    "SELECT user_id, tag, sum(weight)::BIGINT AS weight FROM contributions GROUP BY ALL",
    contributions=_TAG_CONTRIBUTIONS_SQL,
)


def daily_profile_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert profiles for every day of the stored events and return the updated profile store."""
    dataset = Dataset(spark, data_dir)
    return jobs.daily_profile_store(
        spark,
        *dataset.paths(*_PROFILE_INPUTS),
        store=dataset.output(),
        area_store=dataset.path("business_areas"),
        initial=dataset.path("profile_days"),
    )


DAILY_PROFILE_STORE_SQL = build_statement(
    """FROM rendered
       UNION ALL SELECT * FROM profile_days ANTI JOIN rendered USING (user_id, profile_day)""",
    contributions=_TAG_CONTRIBUTIONS_SQL,
    rendered="""
        SELECT user_id, profile_day, string_agg(tag || ':' || weight, ',' ORDER BY tag) AS tags
        FROM (SELECT user_id, event_time::DATE AS profile_day, tag, sum(weight) AS weight
              FROM contributions JOIN timed_events USING (event_number)
              WHERE event_time IS NOT NULL GROUP BY ALL)
        GROUP BY ALL""",
)


def unified_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one profile per person, merged across all linked identifiers."""
    dataset = Dataset(spark, data_dir)
    return jobs.unified_profiles(
        spark, *dataset.paths(*_PROFILE_INPUTS), dataset.output()
    )


UNIFIED_PROFILES_SQL = _merged_profiles_sql(
    "id",
    linked="FROM identity_map",
    member_tags="SELECT user_id AS vertex, * FROM user_tag_weights WHERE tag NOT LIKE 'BS%'",
)


def merge_name_tag_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge records that share an account name, combining their names and summing tag weights."""
    return jobs.merge_name_tag_records(
        spark, Dataset(spark, data_dir).path("name_tag_lines")
    )


MERGE_NAME_TAG_RECORDS_SQL = _merged_profiles_sql(
    "name",
    tokens="SELECT line_id, unnest(string_split(line, chr(9))) AS token FROM name_tag_lines",
    name_links="""SELECT line_id, min(token) OVER (PARTITION BY line_id) AS src, token AS dst
                  FROM tokens WHERE token <> '' AND NOT contains(token, ':')""",
    linked=components("name_links"),
    member_tags=f"""
        SELECT src AS vertex, split_part(token, ':', 1) AS tag,
               {as_int("split_part(token, ':', 2)")} AS weight
        FROM tokens JOIN (SELECT DISTINCT line_id, src FROM name_links) USING (line_id)
        WHERE weight IS NOT NULL""",
)


def profile_history_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the profile store as one row per user, with an array entry for each stored day."""
    return history.wide_history(Dataset(spark, data_dir).profile_days())


PROFILE_HISTORY_WIDE_SQL = build_statement("""
    SELECT user_id, min(profile_day) AS first_day, max(profile_day) AS last_day,
           list({'label': strftime(profile_day, 'day%Y%m%d'), 'tags': tags} ORDER BY profile_day)
               AS cells
    FROM profile_days GROUP BY user_id""")


def profile_history_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up daily profiles into one long-term profile per user with exponential time decay."""
    return history.decayed_profiles(Dataset(spark, data_dir).profile_days())


PROFILE_HISTORY_ROLLUP_SQL = build_statement(
    """SELECT user_id, tag, sum(weight)::BIGINT AS weight, count(DISTINCT profile_day) AS days,
              max(profile_day) AS last_day,
              sum(weight * pow(0.5, ((SELECT max(profile_day) FROM profile_days) - profile_day) / 7))
                  AS faded_weight
       FROM pieces GROUP BY user_id, tag""",
    pieces=_STORED_TAG_ENTRIES_SQL,
)


def audience_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily audience changes per tag. Membership requires weight >= 2 in a three-day window."""
    dataset = Dataset(spark, data_dir)
    return audiences.audience_change_feed(
        spark, dataset.path("profile_days"), dataset.output()
    )


AUDIENCE_CHANGE_FEED_SQL = build_statement(
    """SELECT change_day, tag, user_id, IF(window_weight >= 2, 'add', 'remove') AS action, window_weight
       FROM (SELECT change_day, tag, user_id,
                    sum(IF(change_day - profile_day <= 2, weight, 0))::BIGINT AS window_weight,
                    sum(IF(change_day - profile_day >= 1, weight, 0)) AS day_before
             FROM calendar JOIN pieces ON change_day - profile_day BETWEEN 0 AND 3 GROUP BY ALL)
       WHERE (window_weight >= 2) <> (day_before >= 2)""",
    pieces=_STORED_TAG_ENTRIES_SQL,
    calendar="""
        SELECT unnest(generate_series(min(profile_day), max(profile_day), INTERVAL 1 DAY))::DATE AS change_day
        FROM profile_days""",
)


def unified_profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge stored daily profiles across days and linked identifiers."""
    return history.unified_history(Dataset(spark, data_dir).profile_days())


UNIFIED_PROFILE_HISTORY_SQL = _merged_profiles_sql(
    "id",
    pieces=_STORED_TAG_ENTRIES_SQL,
    alias_links="""SELECT user_id AS src, tag AS dst FROM pieces WHERE weight = 0
                   UNION SELECT user_id, user_id FROM profile_days""",
    linked=components("alias_links"),
    member_tags="SELECT user_id AS vertex, tag, weight FROM pieces WHERE weight > 0",
)


def nightly_batch_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly batch and return the number of rows written by each stage."""
    dataset = Dataset(spark, data_dir)
    input_paths = dataset.paths(
        "ad_log_lines",
        "app_dict_lines",
        "app_names",
        "stop_words",
        "geo_replies",
        "business_areas",
    )
    return nightly.nightly_batch_run(spark, *input_paths, dataset.output())
