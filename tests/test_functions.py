"""Boundary-case tests for row-level functions. The malformed values are synthetic."""

from __future__ import annotations

import math
import random
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from bidloom.functions.geo import geohash
from bidloom.functions.identifiers import has_identifier, identifiers, user_id
from bidloom.functions.numbers import parse_number_sql
from bidloom.functions.times import elapsed_seconds, hour_start, parse_time
from bidloom.schema import DOUBLE, EVENT_SCHEMA, INT
from tests.builders import events, make_df, texts
from tests.compare import assert_rows

TEXT = "text"


def test_event_schema_matches_stored_events(spark, data_root):
    assert (
        spark.read.parquet(str(data_root / "sf0.001/ad_events.parquet")).schema
        == EVENT_SCHEMA
    )


def test_parse_number_edge_cases(spark):
    invalid = [
        "",
        " ",
        None,
        "NULL",
        "inf",
        "nan",
        "+",
        ".",
        "1e",
        "0x1p3",
        "１",
        "1 1",
        "NaNd",
    ]
    cases = [
        *[(text, None, None) for text in invalid],
        ("+1", 1, 1.0),
        ("007", 7, 7.0),
        (" 1", None, 1.0),
        ("1\n", None, 1.0),
        ("\t1d ", None, 1.0),
        (".5", None, 0.5),
        ("1.", None, 1.0),
        ("1e3", None, 1000.0),
        ("-2147483648", -(2**31), -(2.0**31)),
        ("2147483648", None, 2.0**31),
        ("-Infinity", None, -math.inf),
        ("NaN", None, math.nan),
    ]
    df = texts(spark, [case[0] for case in cases])
    assert_rows(
        df.selectExpr(
            TEXT, parse_number_sql(TEXT, INT), parse_number_sql(TEXT, DOUBLE)
        ),
        cases,
    )


def test_parse_time_edge_cases(spark):
    valid = [
        "2026-03-05 08:34:05",
        "2026-3-5 08:34:05",
        "\t2026/3/5 08:34:05 ",
        " 20260305083405",
    ]
    invalid = [
        *[None, "", "NULL", "2026-03-05", "1773046800000", "2026-03-05T08:34:05"],
        *[
            "2026-02-30 00:00:00",
            "2026-3/5 08:34:05",
            "2026-03-05 8:34:05",
            "20261305083405",
        ],
        *["2026-03-05 24:00:00", "2026-03-05 08:34:60", "0000-01-01 00:00:00"],
        *["2026-03-05 08:34:05.1", "　2026-03-05 08:34:05"],
    ]
    cases = [
        *[(text, datetime(2026, 3, 5, 8, 34, 5)) for text in valid],
        *[(text, None) for text in invalid],
        ("0001-1-1 00:00:00", datetime(1, 1, 1)),
        ("2024-02-29 23:59:59", datetime(2024, 2, 29, 23, 59, 59)),
    ]
    df = texts(spark, [case[0] for case in cases])
    assert_rows(df.select(TEXT, parse_time(df.text)), cases)


def test_time_functions_ignore_daylight_saving(spark):
    before_gap, in_gap = (
        parse_time(F.lit(f"2026-03-08 0{hour}:30:00")) for hour in (1, 2)
    )
    df = spark.range(1).select(
        hour_start(in_gap), elapsed_seconds(in_gap) - elapsed_seconds(before_gap)
    )
    assert_rows(df, [(datetime(2026, 3, 8, 2), 3600)])


def geohash_by_bisection(latitude: float, longitude: float, precision: int) -> str:
    bounds, code = [[-180.0, 180.0], [-90.0, 90.0]], 0
    for step in range(5 * precision):
        interval = bounds[step % 2]
        is_upper = (longitude, latitude)[step % 2] >= sum(interval) / 2
        interval[0 if is_upper else 1] = sum(interval) / 2
        code = 2 * code + is_upper
    alphabet = "0123456789bcdefghjkmnpqrstuvwxyz"
    return "".join(
        alphabet[code >> 5 * position & 31] for position in reversed(range(precision))
    )


@pytest.mark.parametrize("precision", [1, 7, 8, 12])
def test_geohash_matches_bisection_reference(spark, precision):
    rng = random.Random(precision)
    points = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(200)]
    boundaries = [
        (step * 180 / 2**20, step * 360 / 2**20)
        for step in rng.sample(range(2**19), 200)
    ]
    just_below = [
        tuple(math.nextafter(value, -math.inf) for value in boundary)
        for boundary in boundaries
    ]
    points += [*boundaries, *just_below, (90.0, 180.0), (-90.0, -180.0), (0.0, -5e-324)]
    df = make_df(spark, "y double, x double", points)
    expected = [(*point, geohash_by_bisection(*point, precision)) for point in points]
    actual = df.select("*", geohash(df.y, df.x, precision)).collect()
    assert [tuple(row) for row in actual] == expected


def test_known_geohashes(spark):
    cases = [
        (39.9042, 116.4074, "wx4g0bm6"),
        (45.0, 90.0, "y0000000"),
        (57.64911, 10.40744, "u4pruydq"),
    ]
    df = make_df(spark, "y double, x double, cell string", cases)
    assert_rows(df.select("y", "x", geohash(df.y, df.x)), cases)


def test_identifiers_are_prefixed_upper_cased_and_ordered(spark):
    events_df = events(
        spark,
        {"mac": "m1", "idfa": "f1", "imeimd5": "x1", "imei": ""},
        {"openudidsha1": " ", "androidid": "straße"},
        {"uuid": "u", "userid": "u"},
    )
    assert_rows(
        events_df.filter(has_identifier()).select(user_id(), identifiers()),
        [
            ("DF:F1", ["DF:F1", "MC:M1", "IMM:X1"]),
            ("AD:STRASSE", ["AD:STRASSE", "OUS: "]),
        ],
    )


def test_all_fifteen_identifiers_in_priority_order(spark):
    id_types = ["imei", "idfa", "mac", "androidid", "openudid"]
    event = {
        name + suffix: str(i)
        for i, name in enumerate(id_types)
        for suffix in ("", "md5", "sha1")
    }
    expected = "IM:0 DF:1 MC:2 AD:3 OU:4 IMM:0 DFM:1 MCM:2 ADM:3 OUM:4 IMS:0 DFS:1 MCS:2 ADS:3 OUS:4"
    assert_rows(events(spark, event).select(identifiers()), [(expected.split(),)])
