"""Geospatial operators that map events to geohash cells and reverse-geocoded business areas.

`areas` is a (geohash, business) lookup table with one row per cell. It grows with traffic, so it
is joined through `lookup_join` rather than assumed to be small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidloom.functions.documents import STRICT_JSON, is_json_object, json_string
from bidloom.functions.geo import SERVICE_AREA, BoundingBox, geohash
from bidloom.functions.identifiers import has_identifier, user_id
from bidloom.functions.numbers import parse_number_sql
from bidloom.functions.tags import area_names
from bidloom.functions.text import null_if_empty
from bidloom.operators.execution import compute_once, repartition_for_parallelism
from bidloom.operators.joins import lookup_join
from bidloom.operators.reports import sum_kpis, kpi_report
from bidloom.schema import DOUBLE, REGION_COLUMNS

COORDINATE_COLUMNS = ["lat", "long"]

# A valid response has this status and a JSONP body wrapped in this callback.
_HTTP_OK = 200
_WRAPPED_JSON = r"(?s)^renderReverse&&renderReverse\((.*)\)"


def filter_in_bbox(df: DataFrame, bbox: BoundingBox = SERVICE_AREA) -> DataFrame:
    """Keep rows whose `lat` and `long` strings parse to a point inside the bounding box."""
    in_bbox = bbox.contains(F.col("latitude"), F.col("longitude"))
    return _with_degrees(df).filter(in_bbox).drop("latitude", "longitude")


def filter_located_user_events(
    events: DataFrame, bbox: BoundingBox = SERVICE_AREA
) -> DataFrame:
    """Keep events usable for location targeting: those that have an identifier and lie in the bounding box."""
    return filter_in_bbox(events.filter(has_identifier()), bbox)


def with_geohash(df: DataFrame, bbox: BoundingBox = SERVICE_AREA) -> DataFrame:
    """Add `geohash`, computed from `lat` and `long`; null outside the bounding box."""
    point = F.col("latitude"), F.col("longitude")
    cell = F.when(bbox.contains(*point), geohash(*point))
    return compute_once(_with_degrees(df), geohash=cell).drop("latitude", "longitude")


def geohash_within_bbox(df: DataFrame, bbox: BoundingBox = SERVICE_AREA) -> DataFrame:
    """Keep rows inside the bounding box and add their `geohash`."""
    return with_geohash(df, bbox).filter("geohash IS NOT NULL")


def with_business_areas(df: DataFrame, areas: DataFrame) -> DataFrame:
    """Add `geohash` and `business`, the areas for that exact cell; null if there is no match."""
    return lookup_join(with_geohash(df), areas, "geohash")


def coordinate_cells(events: DataFrame) -> DataFrame:
    """Return the distinct raw coordinate strings inside the service area, with their geohashes."""
    return geohash_within_bbox(events.select(COORDINATE_COLUMNS).distinct())


def parse_geocoder_responses(responses: DataFrame) -> DataFrame:
    """Parse each geocoder response into (lat, long, business); `business` is null if there is no result.

    The result is the response's list of business areas, falling back to the tag of its first point
    of interest (POI).
    """
    json_body = F.when(
        F.col("status") == _HTTP_OK, F.regexp_extract("body", _WRAPPED_JSON, 1)
    )
    payload = F.col("payload")
    business_areas = F.from_json(
        payload, "result struct<business: variant>", STRICT_JSON
    ).result.business
    # Parse only the first POI, so that a malformed later one can't invalidate the result.
    poi_tag = F.from_json(
        F.get_json_object(payload, "$.result.pois[0]"), "tag variant", STRICT_JSON
    ).tag
    has_poi_tag = F.get_json_object(payload, "$.result.pois[0].tag").isNotNull()
    business = F.coalesce(
        _non_empty_string(business_areas),
        _non_empty_string(F.when(has_poi_tag, poi_tag)),
    )
    payloads = compute_once(repartition_for_parallelism(responses), payload=json_body)
    results = compute_once(payloads, business=F.when(is_json_object(payload), business))
    return results.select(*COORDINATE_COLUMNS, "business")


def geocoded_cells(events: DataFrame, responses: DataFrame) -> DataFrame:
    """Return (geohash, business) per geocoded cell in the logs, picking by highest latitude, then longitude."""
    matched = responses.join(
        events.select(COORDINATE_COLUMNS).distinct(), COORDINATE_COLUMNS, "left_semi"
    )
    business = F.max(F.struct("latitude", "longitude", "business")).business
    return (
        _with_degrees(geohash_within_bbox(_successful_geocodes(matched)))
        .groupBy("geohash")
        .agg(business.alias("business"))
    )


def geocode_backlog(
    events: DataFrame, responses: DataFrame, areas: DataFrame
) -> DataFrame:
    """Return cells with neither stored areas nor a geocoder result, each with its most frequent coordinate."""
    coordinate_counts = geohash_within_bbox(events.groupBy(COORDINATE_COLUMNS).count())
    geocoded = (
        _successful_geocodes(responses)
        .groupBy(COORDINATE_COLUMNS)
        .agg(F.lit(True).alias("answered"))
    )
    return (
        coordinate_counts.join(geocoded, COORDINATE_COLUMNS, "left")
        .groupBy("geohash")
        .agg(
            F.sum("count").alias("events"),
            F.min(F.struct(-F.col("count"), *COORDINATE_COLUMNS)).alias("spot"),
            F.count("answered").alias("answers"),
        )
        .filter("answers = 0")
        .join(areas, "geohash", "left_anti")
        .select("geohash", "events", "spot.lat", "spot.long")
    )


def business_area_kpis(events: DataFrame, areas: DataFrame) -> DataFrame:
    """Aggregate KPIs by region and business area. An event counts once in each area of its cell."""
    cell_kpis = kpi_report(geohash_within_bbox(events), [*REGION_COLUMNS, "geohash"])
    matched = lookup_join(cell_kpis, areas, "geohash", "inner", costly_facts=True)
    per_area = matched.withColumn("area", F.explode(area_names(F.col("business"))))
    return sum_kpis(per_area, [*REGION_COLUMNS, "area"])


def top_cell_per_user(events: DataFrame, areas: DataFrame) -> DataFrame:
    """Return each user's most frequent cell, with its business areas."""
    located_events = geohash_within_bbox(events.filter(has_identifier()))
    user_cell_counts = located_events.groupBy(
        user_id().alias("user_id"), "geohash"
    ).count()
    top_cells = user_cell_counts.groupBy("user_id").agg(
        F.min(F.struct(-F.col("count"), "geohash")).geohash.alias("geohash"),
        F.max("count").alias("cell_events"),
        F.sum("count").alias("located_events"),
        F.count("*").alias("cells"),
    )
    return lookup_join(top_cells, areas, "geohash", costly_facts=True).select(
        *top_cells.columns, "business"
    )


def _with_degrees(df: DataFrame) -> DataFrame:
    return compute_once(
        df,
        latitude=F.expr(parse_number_sql("lat", DOUBLE)),
        longitude=F.expr(parse_number_sql("long", DOUBLE)),
    )


def _successful_geocodes(responses: DataFrame) -> DataFrame:
    return parse_geocoder_responses(
        responses.filter(F.col("status") == _HTTP_OK)
    ).filter("business IS NOT NULL")


def _non_empty_string(value: Column) -> Column:
    """Return a variant's string value, or null if empty or not a string. The lambda ensures it is parsed once."""
    return F.transform(
        F.array(value), lambda parsed: null_if_empty(json_string(parsed))
    )[0]
