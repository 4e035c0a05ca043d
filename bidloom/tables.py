"""Persistent tables that jobs maintain in a `Store`. Read one with `Store(spark, path).read(table)`."""

from __future__ import annotations

from bidloom.functions.kpis import kpi_schema
from bidloom.operators.attribution import best_attribution
from bidloom.operators.identity import latest_merges
from bidloom.operators.profiles import sum_weights
from bidloom.schema import EVENT_SCHEMA_DDL
from bidloom.storage.store import Table

HOURLY_KPIS = ("raw_requests", "wins", "impressions", "clicks", "ad_spend")
BILLING_KPIS = ("wins", "ad_spend", "ad_cost")

# Lookup tables
APP_NAMES = Table("app_names", "appid string, appname string")
BUSINESS_AREAS = Table("business_areas", "geohash string, business string")

# Events partitioned by day, and their source log files
EVENTS = Table(
    "events",
    f"{EVENT_SCHEMA_DDL}, log_file string, event_day date",
    day_column="event_day",
    in_time_order=True,
)
EVENT_FILES = Table("event_files", "log_file string")

# Reports, and the deduplication state that prevents double counting
REGION_KPIS = Table(
    "region_kpis", f"provincename string, cityname string, {kpi_schema()}"
)
DAILY_KPIS = Table(
    "daily_kpis", f"event_day date, {REGION_KPIS.schema}", day_column="event_day"
)
DAILY_KPI_FILES = Table("daily_kpi_files", "log_file string")
HOURLY_APP_KPIS = Table(
    "hourly_app_kpis",
    f"event_day date, hour_start timestamp_ntz, appname string, {kpi_schema(HOURLY_KPIS)}",
    day_column="event_day",
)
ADVERTISER_SPEND = Table(
    "advertiser_spend", f"advertisersid int, {kpi_schema(BILLING_KPIS)}"
)
BILLED_LINES = Table(
    "billed_lines", "event_day date, digest binary", day_column="event_day"
)

# Distinct-user sketches per app and day
APP_SUMMARIES = Table(
    "app_summaries",
    "appid string, event_day date, events long, users binary",
    day_column="event_day",
)

# Click attribution
TOUCHPOINTS = Table(
    "touchpoints",
    "event_day date, sessionid string, time timestamp_ntz, is_click boolean",
    day_column="event_day",
    merge=lambda df: df.distinct(),
)
ATTRIBUTED_CLICKS = Table(
    "attributed_clicks",
    "event_day date, sessionid string, click_time timestamp_ntz, "
    "impression_time timestamp_ntz, delay_seconds long",
    day_column="event_day",
    merge=best_attribution,
)

# Profiles and identities
PROFILE_DAYS = Table(
    "profile_days",
    "user_id string, profile_day date, tags string",
    day_column="profile_day",
)
USER_PROFILES = Table(
    "user_profiles",
    "user_id string, tag string, weight long",
    merge=lambda df: sum_weights(df, "user_id"),
)
# The two parts of the identity map, combined by `storage.identities.read_identity_map`.
IDENTITY_MEMBERS = Table("identity_members", "identifier string, label string")
IDENTITY_MERGES = Table(
    "identity_merges", "label string, component string", merge=latest_merges
)
GUARDED_IDENTITIES = Table(
    "guarded_identities", "identifier string, blocked boolean, component string"
)
# Identifiers deleted from the guarded identity map that may still be present in the profiles.
PENDING_ERASURES = Table("pending_erasures", "identifier string")
# Older store versions that prevented the last erasure from completing.
UNPURGED_FOLDERS = Table("unpurged_folders", "folder string")

# The audience change feed, the resulting membership, and the last published day
AUDIENCE_CHANGES = Table(
    "audience_changes",
    "change_day date, tag string, user_id string, action string, window_weight long",
    day_column="change_day",
)
AUDIENCE_MEMBERS = Table("audience_members", "tag string, user_id string")
AUDIENCE_PROGRESS = Table("audience_progress", "published_day date")
