"""Queries for geohash cells, geocoder responses and business areas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bidloom.jobs import audiences, dictionaries
from bidloom.operators import geo, nearest
from bidloom.plans.dataset import Dataset
from bidloom.plans.sql_views import components, kpis, build_statement
from bidloom.sources.dictionaries import read_geo_replies


def coordinate_geohashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct logged coordinates inside the service area with their geohashes."""
    return geo.coordinate_cells(Dataset(spark, data_dir).events())


COORDINATE_GEOHASHES_SQL = build_statement(
    "SELECT DISTINCT lat, long, geohash FROM located_events"
)


def geocoder_reply_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the business areas from each saved geocoder response."""
    return geo.parse_geocoder_responses(
        read_geo_replies(spark, Dataset(spark, data_dir).path("geo_replies"))
    )


GEOCODER_REPLY_AREAS_SQL = build_statement(
    "SELECT lat, long, business FROM reply_answers"
)


def business_area_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the area dictionary from logged coordinates and saved geocoder responses, and return it."""
    dataset = Dataset(spark, data_dir)
    input_paths = dataset.paths("ad_events", "geo_replies")
    return dictionaries.business_area_refresh(
        spark, *input_paths, dataset.output(), initial=dataset.path("business_areas")
    )


_GEOCODED_CELLS_SQL = """
    SELECT geohash, first(business ORDER BY north DESC, east DESC, business DESC) AS answer
    FROM located_events JOIN reply_answers USING (lat, long)
    WHERE business IS NOT NULL GROUP BY geohash"""

BUSINESS_AREA_REFRESH_SQL = build_statement(
    """SELECT geohash, coalesce(answer, stored.business) AS business,
              CASE WHEN stored.business IS NULL THEN 'inserted'
                   WHEN stored.business <> answer THEN 'updated' ELSE 'kept' END AS action
       FROM business_areas stored FULL JOIN answered_cells USING (geohash)""",
    answered_cells=_GEOCODED_CELLS_SQL,
)


def geocode_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cells that still lack a business area, each with a coordinate to reverse geocode."""
    dataset = Dataset(spark, data_dir)
    responses = read_geo_replies(spark, dataset.path("geo_replies"))
    return geo.geocode_backlog(dataset.events(), responses, dataset.areas())


GEOCODE_BACKLOG_SQL = build_statement(
    """SELECT geohash, sum(n)::BIGINT AS events, first(lat ORDER BY n DESC, lat, long) AS lat,
              first(long ORDER BY n DESC, lat, long) AS long
       FROM (SELECT geohash, lat, long, count(*) AS n FROM located_events GROUP BY ALL)
       ANTI JOIN business_areas USING (geohash) ANTI JOIN answered_cells USING (geohash)
       GROUP BY geohash""",
    answered_cells=_GEOCODED_CELLS_SQL,
)


def business_area_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute delivery KPIs per business area for planning location-based campaigns."""
    dataset = Dataset(spark, data_dir)
    return geo.business_area_kpis(dataset.events(), dataset.areas())


BUSINESS_AREA_KPIS_SQL = build_statement(f"""
    SELECT provincename, cityname, area, {kpis()}
    FROM stored_events JOIN event_areas USING (event_number) GROUP BY ALL""")


def user_main_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's most frequent geohash cell with its business areas."""
    dataset = Dataset(spark, data_dir)
    return geo.top_cell_per_user(dataset.events(), dataset.areas())


USER_MAIN_CELL_SQL = build_statement(
    """SELECT * FROM (
           SELECT user_id, first(geohash ORDER BY n DESC, geohash) AS geohash,
                  max(n) AS cell_events, sum(n)::BIGINT AS located_events, count(*) AS cells
           FROM visits GROUP BY user_id)
       LEFT JOIN business_areas USING (geohash)""",
    visits="""SELECT user_id, geohash, count(*) AS n
              FROM located_events JOIN identified_events USING (event_number) GROUP BY ALL""",
)


def nearest_business_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged cell with the business areas of the nearest dictionary cell within 1 km."""
    dataset = Dataset(spark, data_dir)
    return nearest.nearest_business_areas(dataset.events(), dataset.areas())


def _cell_centres_sql(cells_view: str) -> str:
    """Build SQL that adds each geohash cell's centre as `north` (latitude) and `east` (longitude), in radians."""
    code_expr = " + ".join(
        f"((strpos('0123456789bcdefghjkmnpqrstuvwxyz', geohash[{8 - n}]) - 1) << {5 * n})"
        for n in range(8)
    )
    x, y = (
        " + ".join(f"(((code >> {2 * n + bit_offset}) & 1) << {n})" for n in range(20))
        for bit_offset in (1, 0)
    )
    return f"""SELECT *, radians(({y} + 0.5::DOUBLE) / 1048576 * 180 - 90) AS north,
                      radians(({x} + 0.5::DOUBLE) / 1048576 * 360 - 180) AS east
               FROM (SELECT *, {code_expr} AS code FROM {cells_view})"""


NEAREST_BUSINESS_AREAS_SQL = build_statement(
    """SELECT geohash, events, min(source) AS source_geohash, arg_min(names, source) AS business,
              arg_min(metres, source) AS distance_m
       FROM logged_cells LEFT JOIN closest USING (geohash) GROUP BY ALL""",
    logged_cells="SELECT geohash, count(*) AS events FROM located_events GROUP BY ALL",
    known_cells="""FROM business_areas
                   WHERE business <> '' AND regexp_full_match(geohash, '[0-9b-hjkmnp-z]{8}')""",
    closest=f"""
        FROM (SELECT a.geohash, b.geohash AS source, business AS names, 2 * 6371000 * asin(sqrt(
                         sin((a.north - b.north) / 2) ^ 2
                         + cos(a.north) * cos(b.north) * sin((a.east - b.east) / 2) ^ 2)) AS metres
              FROM ({_cell_centres_sql("logged_cells")}) a JOIN ({_cell_centres_sql("known_cells")}) b
                  ON b.north BETWEEN a.north - 0.001 AND a.north + 0.001)
        WHERE metres <= 1000 QUALIFY metres <= min(metres) OVER (PARTITION BY geohash) + 0.001""",
)


def location_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged cell's hotspot and role, using DBSCAN with at least five people within 500 m."""
    return audiences.location_hotspots(
        spark, Dataset(spark, data_dir).path("ad_events")
    )


LOCATION_HOTSPOTS_SQL = build_statement(
    """SELECT geohash, persons,
              CASE WHEN geohash IN (FROM cores) THEN 'core'
                   WHEN hotspot IS NOT NULL THEN 'edge' ELSE 'none' END AS role, hotspot
       FROM crowds
       LEFT JOIN (SELECT src AS geohash, min(component) AS hotspot
                  FROM neighbours JOIN linked ON vertex = dst GROUP BY 1) USING (geohash)""",
    crowds="""SELECT geohash, count(DISTINCT component) AS persons
              FROM located_events JOIN people_events USING (event_number) GROUP BY 1""",
    centres=_cell_centres_sql("crowds"),
    neighbours="""
        SELECT a.geohash AS src, b.geohash AS dst, b.persons
        FROM centres a JOIN centres b ON b.north BETWEEN a.north - 0.001 AND a.north + 0.001
        WHERE 2 * 6371000 * asin(sqrt(sin((a.north - b.north) / 2) ^ 2
                  + cos(a.north) * cos(b.north) * sin((a.east - b.east) / 2) ^ 2)) <= 500""",
    cores="SELECT src FROM neighbours GROUP BY 1 HAVING sum(persons) >= 5",
    core_links="SELECT src, dst FROM neighbours WHERE src IN (FROM cores) AND dst IN (FROM cores)",
    linked=components("core_links"),
)
