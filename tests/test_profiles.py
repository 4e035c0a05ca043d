"""Tests for event tagging, user profiles and profile history."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from bidloom.functions.tags import ad_slot_tagger
from bidloom.jobs import profiles as jobs
from bidloom.operators import history, profiles, rendering, tagging
from bidloom.operators.tally import NUM_BUCKETS, BucketCounter
from bidloom.storage.scratch import materialize
from bidloom.tables import BUSINESS_AREAS, PROFILE_DAYS
from tests.builders import (
    BID,
    CLICK,
    IMPRESSION,
    WIN,
    make_tag_dictionaries,
    events,
    make_df,
    write_events,
    write_lines,
    read_output_lines,
)
from tests.compare import assert_rows
from tests.task_metrics import measure_query

FULL_EVENT = {
    **{"adspacetype": 3, "adspacetypename": "banner", "adplatformproviderid": 100001},
    **{"appid": "a1", "client": 2, "device": "phone", "networkmannername": "Wifi"},
    **{"ispname": "联通", "provincename": "East", "cityname": "Town"},
    **{
        "lat": "39.9042",
        "long": "116.4074",
        "mac": "m1",
        "idfa": "f1",
        "imeimd5": "x1",
    },
    "keywords": "ab|abc| abc |电视剧|spam|12345678|123456789",
}
FULL_EVENT_TAGS = """LC03 LNbanner CN100001 APPNews D000100002 DNphone D000300001 D000400002 ZPEast ZCTown
    Kabc K电视剧 K12345678 BSNorth BSMarket""".split()
DEFAULT_TAGS = ["D000100004", "D000300005", "D000400004"]


def format_default_tag_weights(weight: int) -> str:
    return ",".join(f"{tag}:{weight}" for tag in DEFAULT_TAGS)


@pytest.fixture
def lookups(spark):
    return make_tag_dictionaries(
        spark, [("a1", "News")], ["spam", "spam"], [("wx4g0bm6", "North,,Market")]
    )


@pytest.fixture
def dictionary_files(tmp_path):
    apps_path = write_lines(tmp_path / "apps.txt", "0\tNews\t\t\ta1")
    return apps_path, write_lines(tmp_path / "stop.txt", "spam", "")


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_user_profiles_sum_tag_weights_and_include_aliases(
    spark, lookups, configure, broadcast_limit
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    events_df = events(
        spark, FULL_EVENT, FULL_EVENT, {"mac": "M1"}, {"device": "no identifier"}
    )
    expected = [
        *[("DF:F1", tag, 2) for tag in FULL_EVENT_TAGS],
        *[("DF:F1", alias, 0) for alias in ("MC:M1", "IMM:X1")],
        *[("MC:M1", tag, 1) for tag in DEFAULT_TAGS],
    ]
    assert_rows(profiles.user_profiles(events_df, lookups), expected)


def test_slot_types_are_zero_padded_without_truncation(spark):
    events_df = events(
        spark, *[{"adspacetype": slot_type} for slot_type in (3, 10, 105, 0, -4, None)]
    )
    tags_df = tagging.tag_rows(events_df, ad_slot_tagger())
    assert_rows(tags_df, [("", tag, 1) for tag in ("LC03", "LC10", "LC105")])


def test_keywords_are_trimmed_and_measured_in_utf16_units(spark):
    valid = ["a b", "　ab", "😀a", "😀😀😀😀", "Spam", "pad", "KKK"]
    invalid = ["", " ", "😀", "😀😀😀😀a", "\tspam "]
    events_df = events(
        spark,
        {"keywords": "|".join([*valid, *invalid, "\ta b\x01"])},
        {"keywords": "|"},
    )
    stop_words = make_tag_dictionaries(
        spark, stop_words=["spam", "pad ", ""]
    ).stop_words
    assert_rows(
        tagging.keyword_tags(events_df, stop_words),
        [("", f"K{word}", 1) for word in valid],
    )


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_custom_taggers_do_not_duplicate_or_drop_tags(
    spark, lookups, configure, broadcast_limit
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    taggers = [
        F.array(F.lit("Kspam"), F.lit("Kab"), F.lit("LC03"), F.lit("own"), F.lit(None)),
        F.array(F.lit("own")),
        F.split("title", " "),
    ]
    events_df = events(spark, FULL_EVENT, {**FULL_EVENT, "title": "BSNorth"})
    expected = [*FULL_EVENT_TAGS, "Kspam", "Kab", "own"]
    assert_rows(
        tagging.event_tags(events_df, lookups, taggers),
        [("", tag, 1) for tag in expected] * 2,
    )
    assert_rows(
        profiles.user_tags(events_df, lookups, taggers),
        [("DF:F1", tag, 2) for tag in expected],
    )


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_kpis_per_tag(spark, lookups, configure, broadcast_limit):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    location = {"lat": FULL_EVENT["lat"], "long": FULL_EVENT["long"]}
    impression = {**BID, **WIN, **IMPRESSION, **location, "device": "x"}
    events_df = events(spark, impression, {**BID, **location}, {**CLICK, "device": "x"})
    area_kpis = (0, 0, 0, 2, 1, 1, 0, 2.0, 0.5, 0.5, 0.0)
    assert_rows(
        tagging.tag_kpis(events_df, lookups).filter("tag NOT LIKE 'D0%'"),
        [
            ("BSNorth", *area_kpis),
            ("BSMarket", *area_kpis),
            ("DNx", 0, 0, 0, 1, 1, 1, 1, 2.0, 0.5, 1.0, 1.0),
        ],
    )


def test_profile_jobs_write_sorted_text_and_do_not_overwrite_output(
    spark, tmp_path, dictionary_files
):
    events_path = write_events(
        tmp_path / "events.parquet",
        {"imei": "i1", "mac": "m1", "appid": "a1", "keywords": "spam|abc!|abc"},
        {"imei": "i2", "mac": "M1"},
    )
    jobs.user_profiles(spark, events_path, *dictionary_files, str(tmp_path / "users"))
    jobs.unified_profiles(
        spark, events_path, *dictionary_files, str(tmp_path / "people")
    )

    assert read_output_lines(tmp_path / "users") == [
        f"IM:I1\tAPPNews:1,{format_default_tag_weights(1)},Kabc:1,Kabc!:1,MC:M1:0",
        f"IM:I2\t{format_default_tag_weights(1)},MC:M1:0",
    ]
    assert read_output_lines(tmp_path / "people") == [
        f"IM:I1\tIM:I1,IM:I2,MC:M1\tAPPNews:1,{format_default_tag_weights(2)},Kabc:1,Kabc!:1"
    ]
    with pytest.raises(FileExistsError):
        jobs.user_profiles(
            spark, events_path, *dictionary_files, str(tmp_path / "users")
        )


def test_profile_with_over_a_million_tags_renders_as_one_sorted_string(spark):
    tags_df = spark.range(1_000_001).selectExpr(
        "'huge' AS user_id", "concat('t', id) AS tag", "1L AS weight"
    )
    profiles_df = tags_df.withColumn("profile_day", F.lit(date(2026, 3, 2)))
    expected = ",".join(f"t{number}:1" for number in sorted(map(str, range(1_000_001))))
    (user,) = history.wide_history(rendering.daily_cells(profiles_df)).collect()
    assert user.cells == [("day20260302", expected)]
    assert rendering.profile_lines(profiles_df).collect() == [(f"huge\t{expected}",)]


def test_large_profile_chunks_are_concatenated_in_order(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    items = sorted(map(str, range(300)))
    rows = [("huge", "tag" if int(item) % 50 else "id", item, 2) for item in items]
    rows += [("small", "id", "s", 0), ("small", "tag", "t", 1)]
    profiles_df = make_df(
        spark, "component string, kind string, item string, weight long", rows
    )
    tag_weights = ",".join(f"{item}:2" for item in items if int(item) % 50)
    expected = [f"huge\t0,100,150,200,250,50\t{tag_weights}", "small\ts\tt:1"]
    assert_rows(
        rendering.unified_profile_lines(profiles_df, entries_per_task=10), zip(expected)
    )


@pytest.mark.parametrize("entries_per_task", [3, 1000])
def test_small_profiles_are_not_split_regardless_of_bucket_size(
    spark, entries_per_task
):
    users = [None, "", *map(str, range(500))]
    rows = [(user, None, tag, 1) for user in users for tag in "baa"]
    profiles_df = make_df(
        spark, "user_id string, profile_day date, tag string, weight long", rows
    )
    expected = [(user, None, "a:1,a:1,b:1") for user in users]
    assert_rows(rendering.daily_cells(profiles_df, entries_per_task), expected)


def test_skew_check_does_not_shuffle_keys_for_small_profiles(spark):
    df = spark.range(0, 20_000, 1, 1).selectExpr(
        "string(id) AS user_id", "'t' AS tag", "1L AS weight"
    )
    metrics = measure_query(
        spark, lambda: rendering.profile_lines(df, entries_per_task=1000)
    )
    assert metrics.rows_shuffled < 21_000


def test_profile_exceeding_max_string_size_raises(spark, monkeypatch):
    monkeypatch.setattr(rendering, "_LONGEST_TEXT_BYTES", 5)
    df = make_df(
        spark, "user_id string, tag string, weight long", [("u", "a", 1), ("u", "b", 1)]
    )
    with pytest.raises(ValueError, match="too large"):
        rendering.profile_lines(df, entries_per_task=1)


def test_line_breaks_are_escaped_in_text_but_not_in_the_store(spark):
    df = make_df(
        spark,
        "user_id string, profile_day date, tag string, weight long",
        [("u\r", None, "x\ny", 1)],
    )
    assert_rows(rendering.profile_lines(df), [("u\\r\tx\\ny:1",)])
    assert_rows(rendering.daily_cells(df), [("u\r", None, "x\ny:1")])


def test_daily_store_upserts_by_user_and_day(spark, tmp_path, dictionary_files):
    day1, day2, day3 = (date(2026, 3, day) for day in (1, 2, 3))
    unchanged = [("IM:A", day1, "old:1"), ("IM:B", day2, "old:1")]
    export_path = str(tmp_path / "export")
    make_df(
        spark, PROFILE_DAYS.schema, [*unchanged, ("IM:A", day2, "stale:9")]
    ).write.parquet(export_path)
    times = ["2026-3-2 10:00:00", "2026-3-2 11:00:00", "2026-3-3 10:00:00", "never"]
    events_path = write_events(
        tmp_path / "e.parquet", *[{"imei": "a", "requestdate": t} for t in times]
    )

    def run(name, **options):
        return jobs.daily_profile_store(
            spark, events_path, *dictionary_files, str(tmp_path / name), **options
        )

    upserted = [
        ("IM:A", day2, format_default_tag_weights(2)),
        ("IM:A", day3, format_default_tag_weights(1)),
    ]
    assert_rows(run("store", day=day2, initial=export_path), [*unchanged, upserted[0]])
    assert_rows(run("store", initial=export_path), [*unchanged, *upserted])
    assert_rows(run("new", day=day3), upserted[1:])


@pytest.fixture(params=["10MB", "-1"], ids=["small areas", "large areas"])
def area_store(request, spark, tmp_path, configure) -> str:
    configure("spark.sql.autoBroadcastJoinThreshold", request.param)
    make_df(spark, BUSINESS_AREAS.schema, [("wx4g0bm6", "North")]).write.parquet(
        str(tmp_path / "areas")
    )
    return str(tmp_path / "areas")


def test_daily_store_scans_tag_rows_once(spark, tmp_path, dictionary_files, area_store):
    num_events = 400
    keywords = "|".join(f"word{number}" for number in range(200))
    fields = [
        "string(id) AS imei",
        f"'{keywords}' AS keywords",
        "'2026-3-2 10:00:00' AS requestdate",
    ]
    geo_df = spark.range(num_events).selectExpr(
        *fields, "'39.9042' AS lat", "'116.4074' AS long"
    )
    events_df = materialize(
        geo_df.unionByName(events(spark), allowMissingColumns=True).coalesce(1),
        "events",
    )
    job_args = [
        *events_df.inputFiles(),
        *dictionary_files,
        str(tmp_path / "store"),
        area_store,
    ]
    metrics = measure_query(spark, lambda: jobs.daily_profile_store(spark, *job_args))
    assert metrics.rows_read // (num_events * 200) == 1


def test_bucket_counter_detects_hot_key_smaller_than_every_bucket(spark):
    counter = BucketCounter(["key"])
    materialize(counter.counting(spark.range(NUM_BUCKETS * 1000).toDF("key")), "small")
    materialize(counter.counting(spark.range(0).toDF("key")), "empty")
    assert counter.crowded(500) == []
    hot_key_df = spark.range(200).selectExpr("bigint(NULL) AS key")
    for _ in range(3):
        materialize(counter.counting(hot_key_df), "large")
    assert counter.crowded(500) == [hot_key_df.select(counter.bucket).first()[0]]


@pytest.mark.parametrize("entries_per_task", [2, 5], ids=["all huge", "one huge"])
def test_large_profiles_are_detected_from_bucket_counts(
    spark, area_store, monkeypatch, entries_per_task
):
    day = date(2026, 3, 2)
    base_event = {"requestdate": "2026-3-2 10:00:00"}
    event = {
        **base_event,
        "imei": "a",
        "keywords": "wine|golf",
        "lat": "39.9042",
        "long": "116.4074",
    }
    df = events(
        spark,
        event,
        event,
        base_event,
        {},
        *[{**base_event, "imei": str(n)} for n in range(100)],
    )
    lookups = make_tag_dictionaries(
        spark, areas=spark.read.parquet(area_store).collect()
    )
    counter = BucketCounter(rendering.CELL_KEYS)
    profiles_df = profiles.daily_profiles(df, lookups, stored=True, tally=counter)

    large_profile = (
        "IM:A",
        day,
        f"BSNorth:2,{format_default_tag_weights(2)},Kgolf:2,Kwine:2",
    )
    other_profiles = [
        (f"IM:{n}", day, format_default_tag_weights(1)) for n in range(100)
    ]
    assert_rows(
        rendering.daily_cells(profiles_df, entries_per_task, counter),
        [large_profile, *other_profiles],
    )
    monkeypatch.setattr(rendering, "_LONGEST_TEXT_BYTES", 5)
    with pytest.raises(ValueError, match="too large.*IM:A"):
        rendering.daily_cells(profiles_df, entries_per_task, counter)


def test_daily_store_preserves_nulls_and_duplicate_rows(
    spark, tmp_path, dictionary_files, area_store
):
    day = date(2026, 3, 2)
    export_path = str(tmp_path / "export")
    unchanged = [
        (None, day, "old:1"),
        ("IM:A", None, "old:1"),
        ("IM:C", day, None),
        *[("IM:B", day, "")] * 2,
    ]
    initial_rows = [*unchanged, *[("IM:A", day, "stale:9")] * 2]
    make_df(spark, PROFILE_DAYS.schema, initial_rows).write.parquet(export_path)

    def run(name, *rows):
        events_path = write_events(tmp_path / f"{name}.parquet", *rows)
        job_args = [events_path, *dictionary_files, str(tmp_path / name), area_store]
        return jobs.daily_profile_store(spark, *job_args, initial=export_path)

    anonymous_event = {
        "requestdate": "2026-3-2 10:00:00",
        "lat": "39.9042",
        "long": "116.4074",
    }
    event = {**anonymous_event, "imei": "a"}
    upserted = ("IM:A", day, f"BSNorth:2,{format_default_tag_weights(2)}")
    assert_rows(
        run("odd", event, event, anonymous_event, {"imei": "b"}, {}),
        [*unchanged, upserted],
    )
    assert_rows(run("empty"), initial_rows)


def test_records_with_shared_names_are_merged(spark, tmp_path):
    records_path = write_lines(
        tmp_path / "records.txt",
        "a\tb\tfilm:2\tnews:1\ta",
        "film:3\tc\t\tb\tbad:x\tbad:\thuge:2147483648\t",
        "d\tsport:2147483647\tsport:2147483647:ignored\tzero:-1\tzero:+1\t:4",
        "orphan:9",
        "A ",
    )
    names = [("a", "a"), ("a", "b"), ("a", "c"), ("d", "d"), ("A ", "A ")]
    tags = [
        ("a", "film", 5),
        ("a", "news", 1),
        ("d", "sport", 2**32 - 2),
        ("d", "zero", 0),
        ("d", "", 4),
    ]
    assert_rows(
        jobs.merge_name_tag_records(spark, records_path),
        [(component, "name", name, 0) for component, name in names]
        + [(component, "tag", tag, weight) for component, tag, weight in tags],
    )


def test_wide_decayed_and_unified_history_views(spark):
    first_day = date(2026, 2, 23)
    last_day = date(2026, 3, 2)
    rows = [
        ("u", last_day, "a:b:2,MC:1:0"),
        ("u", first_day, "a:b:1,a:b:3,cut,x:-1,x:1234567890,7"),
        ("v", first_day, "MC:1:0,甲:4"),
        ("w", first_day, ""),
    ]
    history_df = make_df(spark, PROFILE_DAYS.schema, rows)

    cells = [("day20260223", rows[1][2]), ("day20260302", rows[0][2])]
    assert_rows(
        history.wide_history(history_df).filter("user_id = 'u'"),
        [("u", first_day, last_day, cells)],
    )
    assert_rows(
        history.decayed_profiles(history_df),
        [
            ("u", "a:b", 6, 2, last_day, 4.0),
            ("u", "MC:1", 0, 1, last_day, 0.0),
            ("v", "MC:1", 0, 1, first_day, 0.0),
            ("v", "甲", 4, 1, first_day, 2.0),
        ],
    )
    members = [("MC:1", "id", member, 0) for member in ("MC:1", "u", "v")]
    assert_rows(
        history.unified_history(history_df),
        [
            *members,
            ("w", "id", "w", 0),
            ("MC:1", "tag", "a:b", 6),
            ("MC:1", "tag", "甲", 4),
        ],
    )
