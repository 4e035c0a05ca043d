"""Tests for coordinates and business areas. All geocoder responses, valid or malformed, are synthetic."""

from __future__ import annotations

import json
import math

from bidloom.operators import geo
from bidloom.operators.nearest import nearest_business_areas
from bidloom.sources.dictionaries import GEO_REPLY_SCHEMA
from tests.builders import WIN, events, make_df
from tests.compare import assert_rows

AREAS_SCHEMA = "geohash string, business string"
CENTRE = {"lat": "39.9042", "long": "116.4074"}
CORNER = {"lat": "45.0", "long": "90.0"}


def body(**result) -> str:
    return f"renderReverse&&renderReverse({json.dumps({'result': result})})"


def test_bbox_filter_excludes_boundary_and_invalid_coordinates(spark):
    inside = ["3.5", " 3.5", "35e-1"]
    outside = ["3", "54", "", None, "abc", "NaN", "Infinity", "1e400", "31.2N"]
    events_df = events(
        spark, *[{"lat": lat, "long": "73.5"} for lat in inside * 2 + outside]
    )
    assert_rows(
        geo.coordinate_cells(events_df), [(lat, "73.5", "t8s7bt1h") for lat in inside]
    )


def test_located_user_events_require_identifier_and_coordinates(spark):
    events_df = events(
        spark, {**CENTRE, "macsha1": " "}, {**CENTRE, "uuid": "u"}, {"imei": "i"}
    )
    assert_rows(geo.filter_located_user_events(events_df).select("macsha1"), [(" ",)])


def test_geocoder_parsing_falls_back_to_first_poi(spark):
    valid_body = body(business="North,中(1) ")
    cases = [
        (200, valid_body, "North,中(1) "),
        (200, valid_body + ";\n", "North,中(1) "),
        (200, body(business="", pois=[{"tag": "a(b)"}, {"tag": "later"}]), "a(b)"),
        (200, body(business=[], pois=[{"tag": "shop"}]), "shop"),
        (200, body(business=None, pois=[{"tag": ""}, {"tag": "later"}]), None),
        (200, body(business=5, pois=[{"tag": 5}]), None),
        (
            200,
            body(pois=[{"tag": "T"}, {"a": 1, "b": 2}, 7]).replace('"b"', '"a"'),
            "T",
        ),
        (200, body(pois=['{"tag": "quoted"}', {"tag": "later"}]), None),
        (200, body(pois=[]), None),
        (200, valid_body[:-3] + ")", None),
        (200, valid_body + " (cached)", None),
        (200, " " + valid_body, None),
        (200, '{"result": {"business": "unwrapped"}}', None),
        (500, valid_body, None),
        (None, None, None),
    ]
    rows = [(str(i), "", status, text) for i, (status, text, _) in enumerate(cases)]
    expected = [(str(i), "", area) for i, (_, _, area) in enumerate(cases)]
    assert_rows(
        geo.parse_geocoder_responses(make_df(spark, GEO_REPLY_SCHEMA, rows)), expected
    )


def test_geocoded_cell_uses_response_for_northernmost_logged_coordinate(spark):
    lat_areas = [
        ("45.0", "z"),
        ("4.500001e1", "a"),
        ("4.500001e1", "b"),
        ("45.00002", "not logged"),
    ]
    responses = [(lat, "90.0", 200, body(business=area)) for lat, area in lat_areas]
    events_df = events(spark, CORNER, {**CORNER, "lat": "4.500001e1"}, CENTRE)
    assert_rows(
        geo.geocoded_cells(events_df, make_df(spark, GEO_REPLY_SCHEMA, responses)),
        [("y0000000", "b")],
    )


def test_backlog_contains_cells_without_stored_or_geocoded_area(spark):
    unresolved = [
        {"lat": lat, "long": "73.5"}
        for lat in ("3.500", "3.50", "3.500", "3.50", "3.5")
    ]
    events_df = events(spark, CENTRE, CORNER, {**CORNER, "lat": "45"}, *unresolved)
    responses = [
        ("45", "90.0", 200, body(business="x")),
        ("3.5", "73.5", 500, body(business="x")),
    ]
    areas_df = make_df(spark, AREAS_SCHEMA, [("wx4g0bm6", "")])
    backlog_df = geo.geocode_backlog(
        events_df, make_df(spark, GEO_REPLY_SCHEMA, responses), areas_df
    )
    assert_rows(backlog_df, [("t8s7bt1h", 5, "3.50", "73.5")])


def test_business_area_kpis_count_event_once_per_area(spark):
    areas_df = make_df(spark, AREAS_SCHEMA, [("wx4g0bm6", "North,, North,North")])
    report_df = geo.business_area_kpis(
        events(spark, {**CENTRE, **WIN}, {**CORNER, **WIN}), areas_df
    )
    assert_rows(report_df.select("area", "wins"), [("North", 1), (" North", 1)])


def test_top_cell_ranks_by_visit_count_then_smallest_geohash(spark):
    visits = [
        ("a", CORNER),
        ("a", CORNER),
        ("a", CENTRE),
        ("b", CORNER),
        ("b", CENTRE),
        ("c", {}),
    ]
    events_df = events(spark, *[{"imei": user, **coords} for user, coords in visits])
    assert_rows(
        geo.top_cell_per_user(
            events_df, make_df(spark, AREAS_SCHEMA, [("wx4g0bm6", "North")])
        ),
        [("IM:A", "y0000000", 2, 3, 2, None), ("IM:B", "wx4g0bm6", 1, 2, 2, "North")],
    )


def test_assigns_areas_from_nearest_lookup_cell_within_one_km(spark):
    # Cells share a meridian and are indexed by grid row north of the 45th parallel. Each row spans 19.09 m.
    def make_coords(row):
        return {"lat": str(45 + (row + 0.5) * 180 / 2**20), "long": "90.0"}

    grid_rows = [0, 4, 8, 60, 61, -52]
    events_df = events(
        spark, *[{**make_coords(row), "pw": row} for row in [*grid_rows, 4]]
    )
    cells = dict(geo.geohash_within_bbox(events_df).select("pw", "geohash").collect())
    area_rows = [
        (cells[0], "South"),
        (cells[8], "North"),
        (cells[61], ""),
        (cells[60].upper(), "Invalid"),
    ]
    metres_per_row = math.pi * 6_371_000 / 2**20
    assert_rows(
        nearest_business_areas(events_df, make_df(spark, AREAS_SCHEMA, area_rows)),
        [
            (cells[0], 1, cells[0], "South", 0.0),
            (cells[4], 2, cells[0], "South", 4 * metres_per_row),
            (cells[8], 1, cells[8], "North", 0.0),
            (cells[60], 1, cells[8], "North", 52 * metres_per_row),
            (cells[61], 1, None, None, None),
            (cells[-52], 1, cells[0], "South", 52 * metres_per_row),
        ],
    )
