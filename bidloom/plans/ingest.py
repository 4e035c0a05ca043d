"""Ingestion and cleaning queries. Events are returned in the packed schema of `pack_fields`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bidloom.jobs import ingest as jobs
from bidloom.operators import cleaning
from bidloom.operators.cleaning import fill_missing, normalize_blanks, pack_fields
from bidloom.operators.geo import filter_located_user_events
from bidloom.plans import sql_views as sql
from bidloom.plans.dataset import Dataset
from bidloom.schema import FIELDS, INT_FIELDS, REGION_COLUMNS, TEXT_FIELDS, filled
from bidloom.sources.events import read_json_feed


def ingest_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw logs into a typed Parquet event table."""
    dataset = Dataset(spark, data_dir)
    return pack_fields(
        jobs.ingest_logs(spark, dataset.path("ad_log_lines"), dataset.output())
    )


INGEST_LOGS_SQL = sql.build_statement(
    f"SELECT {sql.pack_fields_sql()} FROM logged_events"
)


def ingest_logs_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw logs into a table partitioned by province and city, then read it back."""
    dataset = Dataset(spark, data_dir)
    return pack_fields(
        jobs.ingest_logs_by_region(
            spark, dataset.path("ad_log_lines"), dataset.output()
        )
    )


INGEST_LOGS_BY_REGION_SQL = INGEST_LOGS_SQL


def ingest_logs_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw logs as CSV, handling quoted fields and padding short records."""
    dataset = Dataset(spark, data_dir)
    return pack_fields(
        jobs.ingest_logs_csv(spark, dataset.path("ad_log_lines"), dataset.output())
    )


INGEST_LOGS_CSV_SQL = sql.build_statement(
    f"SELECT {sql.pack_fields_sql()} FROM (SELECT {sql.TYPED_FIELDS_SQL} FROM csv_records)",
    csv_records=rf"""
        SELECT list_transform(regexp_extract_all(line || ',', '("[^"]*"|[^,]*),', 1),
                              lambda cell: regexp_replace(cell, '^"(.*)"$', '\1')) AS f
        FROM ad_log_lines WHERE {sql.trim_sql("line")} <> ''""",
)


def _well_formed_sql(blank_literals: str) -> str:
    numeric_checks = " AND ".join(
        f"(lower({sql.trim_sql(sql.piece(name))}) IN ({blank_literals})"
        f" OR {sql.as_number(name, sql.piece(name))} IS NOT NULL)"
        for name in FIELDS
        if name not in TEXT_FIELDS
    )
    return f"""
        SELECT line_id, {sql.TYPED_FIELDS_SQL}
        FROM (SELECT line_id, string_split(rtrim(line, ','), ',') AS f FROM ad_log_lines)
        WHERE len(f) = 85 AND {numeric_checks}"""


def ingest_logs_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest well-formed log lines and quarantine malformed ones."""
    dataset = Dataset(spark, data_dir)
    valid_df = jobs.ingest_logs_strict(
        spark, dataset.path("ad_log_lines"), dataset.output()
    )
    return pack_fields(valid_df.drop("log_file"))


INGEST_LOGS_STRICT_SQL = sql.build_statement(
    f"SELECT line_id, {sql.pack_fields_sql()} FROM accepted",
    accepted=_well_formed_sql("''"),
)


def ingest_logs_via_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest well-formed log lines via a JSON round trip, parsing the request time as a timestamp."""
    dataset = Dataset(spark, data_dir)
    logs_path = dataset.path("ad_log_lines")
    return pack_fields(
        jobs.ingest_logs_via_json(spark, logs_path, dataset.output(), dataset.output())
    )


INGEST_LOGS_VIA_JSON_SQL = sql.build_statement(
    f"""SELECT {sql.as_time("requestdate")} AS requestdate,
               {sql.pack_fields_sql(tuple(name for name in TEXT_FIELDS if name != "requestdate"))}
        FROM accepted""",
    accepted=_well_formed_sql("'', 'null'"),
)


def ingest_json_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the JSON Lines feed as typed events."""
    return pack_fields(
        read_json_feed(spark, Dataset(spark, data_dir).path("ad_json_lines")).drop(
            "log_file"
        )
    )


def _json_value_sql(name: str) -> str:
    integer_types = "'BIGINT', 'UBIGINT'"
    if name in TEXT_FIELDS:
        allowed_types = f"{integer_types}, 'VARCHAR'"
        sql_type = "VARCHAR"
        default = "''"
    elif name in INT_FIELDS:
        allowed_types = integer_types
        sql_type = "INT"
        default = "0"
    else:
        allowed_types = f"{integer_types}, 'DOUBLE'"
        sql_type = "DOUBLE"
        default = "0"
    return f"""coalesce(CASE WHEN json_type(line, '$.{name}') IN ({allowed_types})
                             THEN try_cast(line ->> '$.{name}' AS {sql_type}) END, {default})"""


FEED_EVENTS_VIEW = f"""
    WITH documents AS MATERIALIZED (FROM ad_json_lines WHERE json_valid(line))
    SELECT line_id, {sql.build_select_list(_json_value_sql, _json_value_sql)}
    FROM documents WHERE json_type(line) = 'OBJECT'"""

INGEST_JSON_EVENTS_SQL = sql.build_statement(
    f"SELECT line_id, {sql.pack_fields_sql()} FROM feed_events",
    feed_events=FEED_EVENTS_VIEW,
)


def normalize_blank_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize nulls, blank strings and the string "null" in stored events to one missing value."""
    return pack_fields(normalize_blanks(Dataset(spark, data_dir).events()))


NORMALIZE_BLANK_TEXT_SQL = sql.build_statement(
    f"SELECT {sql.pack_fields_sql()} FROM cleaned",
    cleaned="SELECT {} FROM stored_events".format(
        sql.build_select_list(
            lambda name: f"IF(lower({sql.trim_sql(name)}) IN ('', 'null'), '', {name})",
            str,
        )
    ),
)


def event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each event's request and callback timestamps from the formats the channels use."""
    return cleaning.event_times(Dataset(spark, data_dir).events())


EVENT_TIMES_SQL = sql.build_statement(f"""
    SELECT sessionid, requestdate, callbackdate, event_time AS request_time,
           {sql.as_time("callbackdate")} AS callback_time
    FROM timed_events""")


def located_user_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored events that have a device identifier and coordinates in the service area."""
    return pack_fields(
        fill_missing(filter_located_user_events(Dataset(spark, data_dir).events()))
    )


LOCATED_USER_EVENTS_SQL = sql.build_statement(
    f"SELECT {sql.pack_fields_sql()} FROM located_events SEMI JOIN identified_events USING (event_number)"
)


def log_field_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count blank, invalid and valid raw values for each log field."""
    dataset = Dataset(spark, data_dir)
    return jobs.log_field_quality(spark, dataset.path("ad_log_lines"), dataset.output())


LOG_FIELD_QUALITY_SQL = sql.build_statement(
    """SELECT position, field, count(*) FILTER (is_blank) AS blank,
              count(*) FILTER (NOT is_blank AND NOT is_valid) AS invalid,
              count(*) FILTER (NOT is_blank AND is_valid) AS good
       FROM verdicts GROUP BY ALL""",
    verdicts=f"""
        SELECT *, lower({sql.trim_sql("raw")}) IN ('', 'null') AS is_blank,
               CASE WHEN field IN {TEXT_FIELDS} THEN true
                    WHEN field IN {INT_FIELDS} THEN {sql.as_int("raw")} IS NOT NULL
                    ELSE {sql.as_double("raw")} IS NOT NULL END AS is_valid
        FROM (SELECT unnest(range(85))::INT AS position, unnest({list(FIELDS)}) AS field,
                     unnest(f[1:85]) AS raw
              FROM split_lines)""",
)


def region_backfill_from_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's region, backfilling unknown regions from the event's IP address."""
    dataset = Dataset(spark, data_dir)
    backfilled_df = jobs.region_backfill_from_ip(
        spark, dataset.path("ad_events"), dataset.output(), dataset.output()
    )
    return backfilled_df.select(
        *map(filled, ["sessionid", "ip", *REGION_COLUMNS]), "status"
    )


REGION_BACKFILL_FROM_IP_SQL = sql.build_statement(
    """SELECT sessionid, ip, IF(status = 'filled', province, provincename) AS provincename,
              IF(status = 'filled', city, cityname) AS cityname, status
       FROM (SELECT *, CASE WHEN complete THEN 'logged'
                            WHEN city IS NOT NULL AND provincename IN ('', '未知', province)
                                 AND cityname IN ('', '未知', city) THEN 'filled'
                            ELSE 'unknown' END AS status
             FROM marked LEFT JOIN majorities USING (ip))""",
    marked="""SELECT *, provincename NOT IN ('', '未知') AND cityname NOT IN ('', '未知') AS complete
              FROM stored_events""",
    majorities="""
        SELECT ip, provincename AS province, cityname AS city FROM marked WHERE complete AND ip <> ''
        GROUP BY 1, 2, 3 QUALIFY 2 * count(*) > sum(count(*)) OVER (PARTITION BY ip)""",
)
