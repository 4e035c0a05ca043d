"""Shared CTEs and SQL helpers for the DuckDB reference queries.

Business rules are reimplemented here rather than imported, so a bug in the library is not masked
by the same bug in the reference SQL. Only the field and prefix lists are shared.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from bidloom.functions.identifiers import IDENTIFIER_PREFIXES
from bidloom.schema import DOUBLE_FIELDS, FIELDS, INT_FIELDS, TEXT_FIELDS


def trim_sql(expr: str) -> str:
    """Return SQL that trims leading and trailing characters in the range U+0000 to U+0020."""
    return rf"regexp_replace({expr}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def as_int(expr: str) -> str:
    """Return SQL that parses a string as an int, or null if invalid."""
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN try_cast({expr} AS INT) END"


def as_double(expr: str) -> str:
    """Return SQL that parses a string as a double, or null if invalid."""
    pattern = r"[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?)"
    return f"""CASE WHEN regexp_full_match({trim_sql(expr)}, '{pattern}')
        THEN try_cast(rtrim({trim_sql(expr)}, 'dDfF') AS DOUBLE) END"""


def as_number(name: str, expr: str) -> str:
    """Return SQL that parses a string as the numeric type of log field `name`, or null if invalid."""
    return as_int(expr) if name in INT_FIELDS else as_double(expr)


def as_time(expr: str) -> str:
    """Return SQL that parses a string as a timestamp, or null if invalid."""
    formats = {
        r"\d{4}-\d\d?-\d\d? \d\d:\d\d:\d\d": "%Y-%m-%d %H:%M:%S",
        r"\d{4}/\d\d?/\d\d? \d\d:\d\d:\d\d": "%Y/%m/%d %H:%M:%S",
        r"\d{14}": "%Y%m%d%H%M%S",
    }
    expr = trim_sql(expr)
    when_clauses = " ".join(
        f"WHEN regexp_full_match({expr}, '{pattern}') THEN try_strptime({expr}, '{fmt}')"
        for pattern, fmt in formats.items()
    )
    return f"CASE WHEN starts_with({expr}, '0000') THEN NULL {when_clauses} END"


def build_select_list(
    text_sql: Callable[[str], str], numeric_sql: Callable[[str], str]
) -> str:
    """Build a SELECT list of all 85 fields, applying `text_sql` or `numeric_sql` by field type."""
    return ", ".join(
        f"{(text_sql if name in TEXT_FIELDS else numeric_sql)(name)} AS {name}"
        for name in FIELDS
    )


def piece(name: str) -> str:
    """Return SQL that extracts a field from the split log line `f`, defaulting to ''."""
    return f"coalesce(f[{FIELDS.index(name) + 1}], '')"


def pack_fields_sql(text_fields: tuple[str, ...] = TEXT_FIELDS) -> str:
    """Build a SELECT list that packs text and int fields into two lists and keeps doubles as columns."""
    return (
        f"[{', '.join(text_fields)}] AS text_fields, [{', '.join(INT_FIELDS)}] AS int_fields, "
        f"{', '.join(DOUBLE_FIELDS)}"
    )


def kpis(exclusive: bool = False) -> str:
    """Build a SELECT list of the nine KPI aggregates."""
    is_billed = "iseffective = 1 AND isbilling = 1"
    is_bid = f"{is_billed} AND isbid = 1 AND adorderid <> 0"
    is_win = f"{is_billed} AND iswin = 1" + (
        f" AND NOT ({is_bid})" if exclusive else ""
    )
    is_request = "requestmode = 1" + (" AND processnode <= 3" if exclusive else "")
    return f"""
        count(*) FILTER ({is_request} AND processnode >= 1) AS raw_requests,
        count(*) FILTER ({is_request} AND processnode >= 2) AS valid_requests,
        count(*) FILTER ({is_request} AND processnode = 3) AS ad_requests,
        count(*) FILTER ({is_bid}) AS bids,
        count(*) FILTER ({is_win}) AS wins,
        count(*) FILTER (requestmode = 2 AND iseffective = 1) AS impressions,
        count(*) FILTER (requestmode = 3 AND iseffective = 1) AS clicks,
        coalesce(sum(winprice) FILTER ({is_win}), 0) / 1000 AS ad_spend,
        coalesce(sum(adpayment) FILTER ({is_win}), 0) / 1000 AS ad_cost"""


def components(edge_table: str) -> str:
    """Build a connected components query that returns (vertex, component) from (src, dst) edges."""
    return f"""
        WITH RECURSIVE arcs AS MATERIALIZED (
            SELECT src, dst FROM {edge_table} UNION SELECT dst, src FROM {edge_table}
        ), labels(vertex, component) USING KEY (vertex) AS (
            SELECT DISTINCT src, src FROM arcs
            UNION ALL
            SELECT arcs.dst, min(changed.component)
            FROM labels changed
            JOIN arcs ON arcs.src = changed.vertex
            JOIN recurring.labels known ON known.vertex = arcs.dst
            WHERE changed.component < known.component
            GROUP BY arcs.dst
        )
        SELECT * FROM labels"""


TYPED_FIELDS_SQL = build_select_list(
    piece, lambda name: f"coalesce({as_number(name, piece(name))}, 0)"
)

_IDENTIFIERS_SQL = ", ".join(
    f"'{prefix}' || upper(nullif({field}, ''))"
    for field, prefix in IDENTIFIER_PREFIXES.items()
)
_GEOHASH_BITS_SQL = " + ".join(
    f"(((x >> {bit}) & 1) << {2 * bit + 1}) + (((y >> {bit}) & 1) << {2 * bit})"
    for bit in range(20)
)
_GEOHASH_BASE32_SQL = " || ".join(
    f"'0123456789bcdefghjkmnpqrstuvwxyz'[((code >> {shift}) & 31) + 1]"
    for shift in range(35, -1, -5)
)

# Listed in dependency order: each view must follow the views it references.
VIEWS = {
    "stored_events": f"""
        SELECT row_number() OVER () AS event_number,
               {build_select_list(lambda name: f"coalesce({name}, '')", lambda name: f"coalesce({name}, 0)")}
        FROM ad_events""",
    "split_lines": """
        SELECT * FROM (SELECT *, string_split(line, ',') AS f FROM ad_log_lines)
        WHERE len(f) >= 85""",
    "logged_events": f"SELECT line_id, log_file, line, {TYPED_FIELDS_SQL} FROM split_lines",
    "timed_events": f"SELECT *, {as_time('requestdate')} AS event_time FROM stored_events",
    "app_entries": """
        SELECT f[5] AS appid, arg_max(f[2], line_id) AS last_name,
               arg_min(f[2], line_id) AS first_name
        FROM (SELECT line_id, string_split(line, chr(9)) AS f FROM app_dict_lines)
        WHERE len(f) >= 5 GROUP BY 1""",
    "located_events": f"""
        SELECT *, {_GEOHASH_BASE32_SQL} AS geohash FROM (
            SELECT *, {_GEOHASH_BITS_SQL} AS code FROM (
                SELECT *, try_cast(floor((east + 180) / 360 * 1048576) AS BIGINT) AS x,
                       try_cast(floor((north + 90) / 180 * 1048576) AS BIGINT) AS y
                FROM (SELECT *, {as_double("lat")} AS north, {as_double("long")} AS east
                      FROM stored_events)
                WHERE north > 3 AND north < 54 AND east > 73 AND east < 136))""",
    "reply_answers": r"""
        SELECT lat, long, coalesce(
            CASE WHEN json_type(doc, '$.result.business') = 'VARCHAR'
                 THEN nullif(doc ->> '$.result.business', '') END,
            CASE WHEN json_type(doc, '$.result.pois[0].tag') = 'VARCHAR'
                 THEN nullif(doc ->> '$.result.pois[0].tag', '') END) AS business
        FROM (SELECT *, CASE WHEN status = 200 AND json_valid(inside) THEN inside END AS doc
              FROM (SELECT *, regexp_extract(
                        body, '(?s)^renderReverse&&renderReverse\((.*)\)', 1) AS inside
                    FROM geo_replies))""",
    "identified_events": f"""
        SELECT *, ids[1] AS user_id
        FROM (SELECT *, list_filter([{_IDENTIFIERS_SQL}], lambda id: id IS NOT NULL) AS ids
              FROM stored_events)
        WHERE len(ids) > 0""",
    "stored_links": "SELECT user_id AS src, unnest(ids) AS dst FROM identified_events",
    "logged_links": f"""
        SELECT * FROM (SELECT coalesce({_IDENTIFIERS_SQL}) AS src, unnest([{_IDENTIFIERS_SQL}]) AS dst
                       FROM logged_events)
        WHERE dst IS NOT NULL""",
    "identity_map": components("stored_links"),
    "people_events": "SELECT * FROM identified_events JOIN identity_map ON vertex = user_id",
    "slot_tag_rows": """
        SELECT event_number, unnest([
            CASE WHEN adspacetype > 0 THEN printf('LC%02d', adspacetype) END,
            'LN' || nullif(adspacetypename, ''),
            CASE WHEN adplatformproviderid > 0 THEN 'CN' || adplatformproviderid END]) AS tag
        FROM stored_events""",
    "device_tag_rows": """
        SELECT event_number, unnest([
            CASE client WHEN 1 THEN 'D000100001' WHEN 2 THEN 'D000100002' WHEN 3 THEN 'D000100003'
                ELSE 'D000100004' END,
            CASE upper(networkmannername) WHEN 'WIFI' THEN 'D000300001' WHEN '4G' THEN 'D000300002'
                WHEN '3G' THEN 'D000300003' WHEN '2G' THEN 'D000300004' ELSE 'D000300005' END,
            CASE ispname WHEN '移动' THEN 'D000400001' WHEN '联通' THEN 'D000400002'
                WHEN '电信' THEN 'D000400003' ELSE 'D000400004' END,
            'DN' || nullif(device, ''),
            'ZP' || nullif(provincename, ''),
            'ZC' || nullif(cityname, '')]) AS tag
        FROM stored_events""",
    "app_tag_rows": """
        SELECT event_number, 'APP' || coalesce(nullif(appname, ''), nullif(last_name, '')) AS tag
        FROM stored_events LEFT JOIN app_entries USING (appid)""",
    "keyword_tag_rows": rf"""
        SELECT DISTINCT event_number, 'K' || word AS tag
        FROM (SELECT event_number, {trim_sql("raw")} AS word
              FROM (SELECT event_number, unnest(string_split(keywords, '|')) AS raw
                    FROM stored_events))
        WHERE length(regexp_replace(word, '[^\x00-\x{{FFFF}}]', '..', 'g')) BETWEEN 3 AND 8
          AND word NOT IN (SELECT word FROM stop_words)""",
    "event_areas": """
        SELECT DISTINCT * FROM (SELECT event_number, unnest(string_split(business, ',')) AS area
                                FROM located_events JOIN business_areas USING (geohash))
        WHERE area <> ''""",
    "area_tag_rows": "SELECT event_number, 'BS' || area AS tag FROM event_areas",
    "all_tag_rows": """
        SELECT * FROM (FROM slot_tag_rows UNION FROM device_tag_rows UNION FROM app_tag_rows
                       UNION FROM keyword_tag_rows UNION FROM area_tag_rows)
        WHERE tag IS NOT NULL""",
    "user_tag_weights": """
        SELECT user_id, tag, count(*) AS weight
        FROM all_tag_rows JOIN identified_events USING (event_number) GROUP BY ALL""",
    "user_keyword_weights": """
        SELECT user_id, tag, count(*) AS weight
        FROM keyword_tag_rows JOIN identified_events USING (event_number) GROUP BY ALL""",
    "person_keywords": """
        SELECT DISTINCT component, tag FROM keyword_tag_rows JOIN people_events USING (event_number)""",
}


def build_statement(query: str, **extra_views: str) -> str:
    """Build a complete statement by prepending the shared and extra views `query` needs as CTEs."""
    ctes: list[str] = []
    for name, view_sql in reversed({**VIEWS, **extra_views}.items()):
        if re.search(rf"\b{name}\b", " ".join([query, *ctes])):
            ctes.insert(0, f"{name} AS MATERIALIZED ({view_sql})")
    return "WITH " + ",\n".join(ctes) + f"\n{query}" if ctes else query
