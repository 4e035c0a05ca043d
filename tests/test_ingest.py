"""Tests for parsing, cleaning and the ingest jobs. The malformed lines are synthetic."""

from __future__ import annotations

import json
import math
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from bidloom.jobs import ingest
from bidloom.operators import cleaning, parsing
from bidloom.schema import EVENT_SCHEMA, FIELDS
from bidloom.sources.events import read_events, read_json_feed
from tests.builders import (
    events,
    lines,
    make_log_line,
    write_events,
    write_lines,
    read_output_lines,
)
from tests.compare import assert_rows

LOG_LINE_VARIANTS = (
    make_log_line(),
    make_log_line(mediatype=""),
    make_log_line() + ",extra",
    make_log_line() + ",",
    make_log_line()[1:],
    "",
    "," * 84,
    make_log_line(title='"a,b"'),
)


def test_lenient_parsing_keeps_lines_with_at_least_85_fields(spark):
    parsed_df = parsing.parse_log(lines(spark, *LOG_LINE_VARIANTS), keep=["line_id"])
    assert_rows(
        parsed_df.select("line_id", "title", "mediatype"),
        [(0, "", 1), (1, "", 0), (2, "", 1), (3, "", 1), (6, "", 0), (7, '"a', 0)],
    )
    assert_rows(
        parsing.short_lines(lines(spark, *LOG_LINE_VARIANTS)).select("line_id"),
        [(4,), (5,)],
    )


def test_validation_requires_exactly_85_fields(spark):
    validated_df = parsing.validate_log(
        lines(spark, *LOG_LINE_VARIANTS), keep=["line_id"]
    )
    assert_rows(validated_df.filter("defect IS NULL").select("line_id"), [(0,), (3,)])


@pytest.mark.parametrize("null_is_blank", [False, True])
def test_validation_reports_first_invalid_numeric_field(spark, null_is_blank):
    raw_df = lines(
        spark,
        make_log_line(pw=" \t"),
        make_log_line(pw=" 1", rate="x"),
        make_log_line(rate=" Null"),
    )
    validated_df = parsing.validate_log(raw_df, ["line_id"], null_is_blank)
    rate_error = None if null_is_blank else "invalid number in rate"
    assert_rows(
        validated_df.select("line_id", "defect"),
        enumerate([None, "invalid number in pw", rate_error]),
    )


def test_csv_honours_quotes_and_pads_short_records(spark):
    raw_df = lines(
        spark,
        '"a,b",x,3',
        '# c"d ,"2"',
        '"e\\",1',
        " \t",
        "",
        make_log_line() + ",extra",
    )
    assert_rows(
        parsing.parse_csv(raw_df).select(
            "sessionid", "advertisersid", "adorderid", "ip", "mediatype"
        ),
        [
            ("a,b", 0, 3, "", 0),
            ('# c"d ', 2, 0, "", 0),
            ("e\\", 1, 0, "", 0),
            ("", 0, 0, "", 1),
        ],
    )


def test_csv_parser_matches_log_parser_on_unquoted_lines(spark):
    raw_df = lines(
        spark,
        *[
            make_log_line(sessionid=text, title=text)
            for text in ("\ufeffa", "#", "\0", " \\N ")
        ],
    )
    assert_rows(parsing.parse_csv(raw_df), parsing.parse_log(raw_df))


def test_json_type_mismatch_preserves_other_fields(spark):
    raw_df = lines(
        spark,
        '{"pw": "1", "rate": "NaN", "ip": 12, "ph": 5, "unknown": {"ph": 6}}',
        '{"pw": 2.5, "rate": 3, "ip": "\\u4e2d ", "PH": 5}',
        '{"pw": [1], "ph": 2147483648, "rate": 1e2, "ip": null}',
        '{"pw": 1, "ph"',
    )
    assert_rows(
        parsing.parse_json(raw_df).select("pw", "ph", "rate", "ip"),
        [(0, 5, 0.0, "12"), (0, 0, 3.0, "中 "), (0, 0, 100.0, "")],
    )


def test_json_schema_can_be_inferred(spark, tmp_path):
    feed_path = write_lines(
        tmp_path / "feed.json", '{"pw": 1, "novel": "x"}', "not json", '{"pw": 2'
    )
    assert_rows(
        read_json_feed(spark, feed_path, infer_schema=True).select("novel", "pw"),
        [("x", 1)],
    )
    stored_df = ingest.ingest_json_events(spark, feed_path, str(tmp_path / "out"))
    assert stored_df.columns == ["log_file", "line_id", *FIELDS]


def test_blank_text_is_normalized_to_empty_string(spark, tmp_path):
    blank = [None, "", " \t", "null", " NuLL\n"]
    non_blank = [" a ", "　", "nullable", "n"]
    rows = [{"title": title, "rate": math.nan} for title in blank + non_blank]
    events_path = write_events(tmp_path / "events.parquet", *rows)
    cleaned_df = ingest.normalize_blank_text(spark, events_path, str(tmp_path / "out"))
    expected = [(title, math.nan, 0) for title in [""] * len(blank) + non_blank]
    assert_rows(cleaned_df.select("title", "rate", "pw"), expected)
    assert_rows(cleaning.normalize_blanks(cleaned_df), cleaned_df)


def test_packed_fields_keep_log_order(spark):
    packed = cleaning.pack_fields(
        events(spark, {"sessionid": "s", "mediatype": 3})
    ).first()
    assert (len(packed.text_fields), packed.text_fields[0]) == (48, "s")
    assert (len(packed.int_fields), packed.int_fields[-1]) == (25, 3)


@pytest.mark.parametrize("codec", ["snappy", "gzip"])
def test_ingest_reads_plain_and_bzip2_files(spark, tmp_path, codec):
    write_lines(tmp_path / "logs/a.log", make_log_line(sessionid="a", pw="x"), "short")
    write_lines(tmp_path / "logs/b.log.bz2", make_log_line(sessionid="乙", pw=3))
    log_path = str(tmp_path / "logs")
    output_path = tmp_path / "out"
    ingest.ingest_logs(spark, log_path, str(output_path), codec)

    stored_df = spark.read.parquet(str(output_path))
    assert stored_df.schema == EVENT_SCHEMA
    assert_rows(stored_df.select("sessionid", "pw"), [("a", 0), ("乙", 3)])
    footer = pq.read_metadata(next(output_path.glob("part-*")))
    assert footer.row_group(0).column(0).compression == codec.upper()
    with pytest.raises(FileExistsError):
        ingest.ingest_logs(spark, log_path, str(output_path), codec)


def test_ingest_rejects_invalid_arguments(spark, tmp_path):
    log_path = write_lines(tmp_path / "a.log", make_log_line())
    for output_path, codec in [
        (" ", "snappy"),
        (log_path, "snappy"),
        (str(tmp_path / "out"), "rar"),
    ]:
        with pytest.raises(ValueError):
            ingest.ingest_logs(spark, log_path, output_path, codec)


def test_region_partition_values_round_trip(spark, tmp_path):
    names = [
        "",
        "07",
        "7",
        "NULL",
        "a/b=c",
        " 甲 ",
        "%2F",
        "..",
        "_x",
        "长" * 27,
        "/" * 80,
    ]
    log_path = write_lines(
        tmp_path / "a.log", *[make_log_line(provincename=n, cityname=n) for n in names]
    )
    stored_df = ingest.ingest_logs_by_region(spark, log_path, str(tmp_path / "out"))

    assert stored_df.columns == list(FIELDS)
    assert_rows(stored_df.select("provincename", "cityname"), zip(names, names))
    assert all(
        (tmp_path / f"out/provincename={name}/cityname={name}").is_dir()
        for name in ("07", "长" * 27)
    )
    assert not list(tmp_path.glob("out/*UNFILED*"))
    assert (
        read_events(spark, str(tmp_path / "out")).filter("cityname = '07'").count() == 1
    )


@pytest.mark.parametrize("ordinary", [[], ["East"]])
def test_regions_with_invalid_partition_values_are_preserved(spark, tmp_path, ordinary):
    names = [
        *ordinary,
        "a\0b",
        "长" * 100,
        "[" * 83,
        "__UNFILED__",
        "__HIVE_DEFAULT_PARTITION__",
    ]
    log_path = write_lines(
        tmp_path / "a.log", *[make_log_line(provincename=n, cityname=n) for n in names]
    )
    ingest.ingest_logs_by_region(spark, log_path, str(tmp_path / "out"))
    stored_df = read_events(spark, str(tmp_path / "out"))
    assert_rows(stored_df.select("provincename", "cityname"), zip(names, names))
    assert spark.read.parquet(str(tmp_path / "out")).count() == len(names)


@pytest.mark.parametrize(
    ("split_bytes", "broadcast_limit"), [("128m", "10m"), ("300", "-1")]
)
def test_line_ids_are_sequential_across_files_and_input_splits(
    spark, tmp_path, configure, split_bytes, broadcast_limit
):
    configure("spark.sql.files.maxPartitionBytes", split_bytes)
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    for name, line_ids in {
        "a.log": range(3),
        "b.log": range(3, 20),
        "c.log.bz2": range(20, 24),
    }.items():
        write_lines(
            tmp_path / "logs" / name,
            *[make_log_line(pw=line_id) for line_id in line_ids],
        )
    stored_df = ingest.ingest_logs_strict(
        spark, str(tmp_path / "logs"), str(tmp_path / "out")
    )
    assert_rows(stored_df.select("line_id", "pw"), zip(range(24), range(24)))
    assert stored_df.select("log_file").distinct().count() == 3


def test_region_backfill_requires_clear_majority_consistent_with_logged_values(
    spark, tmp_path
):
    cases = [
        *[("a", "East", "Town", "East", "Town", "logged")] * 2,
        ("a", "West", "Port", "West", "Port", "logged"),
        ("a", None, "未知", "East", "Town", "filled"),
        ("a", "", "Town", "East", "Town", "filled"),
        ("a", "West", None, "West", "", "unknown"),
        ("tie", "East", "Town", "East", "Town", "logged"),
        ("tie", "East", "Port", "East", "Port", "logged"),
        ("tie", "East", "未知", "East", "未知", "unknown"),
        ("", "East", "Town", "East", "Town", "logged"),
        ("", None, None, "", "", "unknown"),
    ]
    rows = [dict(zip(("ip", "provincename", "cityname"), case)) for case in cases]
    paths = [
        write_events(tmp_path / "e.parquet", *rows),
        str(tmp_path / "regions"),
        str(tmp_path / "out"),
    ]
    filled_df = ingest.region_backfill_from_ip(spark, *paths)
    assert filled_df.columns == [*FIELDS, "status"]
    assert_rows(
        filled_df.select("ip", "provincename", "cityname", "status"),
        [(c[0], *c[3:]) for c in cases],
    )
    assert_rows(spark.read.parquet(paths[1]), [("a", "East", "Town")])


def test_log_without_valid_lines_produces_empty_tables(spark, tmp_path):
    log_path = write_lines(tmp_path / "a.log", "short")
    output_paths = [str(tmp_path / name) for name in "abcd"]
    assert ingest.ingest_logs_by_region(spark, log_path, output_paths[0]).isEmpty()
    assert ingest.ingest_logs_strict(spark, log_path, output_paths[1]).isEmpty()
    assert ingest.ingest_logs_via_json(spark, log_path, *output_paths[2:]).isEmpty()


def test_strict_ingest_quarantines_or_fails(spark, tmp_path):
    invalid_line = make_log_line(pw="1.5")
    log_path = write_lines(
        tmp_path / "a.log", make_log_line(pw=1), invalid_line, "short"
    )
    accepted_df = ingest.ingest_logs_strict(spark, log_path, str(tmp_path / "out"))

    assert accepted_df.columns == ["log_file", "line_id", *FIELDS]
    assert_rows(accepted_df.select("line_id", "pw"), [(0, 1)])
    assert_rows(
        spark.read.parquet(str(tmp_path / "out/outcome=quarantined")).select(
            "line", "defect"
        ),
        [(invalid_line, "invalid number in pw"), ("short", "wrong field count")],
    )
    with pytest.raises(Exception, match="invalid number in pw at line_id 1"):
        ingest.ingest_logs_strict(
            spark, log_path, str(tmp_path / "again"), fail_on_invalid=True
        )


def test_json_round_trip_preserves_values(spark, tmp_path):
    title = ' "引"\t\\ \x01😀'
    edge_case = make_log_line(
        title=title, rate="NaN", bidfloor="-Infinity", requestdate="2026/3/8 02:30:00"
    )
    log_path = write_lines(
        tmp_path / "a.log.bz2",
        edge_case,
        make_log_line(pw="null", rate=0.1),
        make_log_line(pw="x"),
    )
    json_path = tmp_path / "documents"
    stored_df = ingest.ingest_logs_via_json(
        spark, log_path, str(json_path), str(tmp_path / "out")
    )

    assert_rows(
        stored_df.select("title", "rate", "bidfloor", "requestdate", "pw"),
        [
            (title, math.nan, -math.inf, datetime(2026, 3, 8, 2, 30), 0),
            ("", 0.1, 0.0, None, 0),
        ],
    )
    accepted = [
        json.loads(line) for line in read_output_lines(json_path / "outcome=accepted")
    ]
    assert list(FIELDS) in [list(document) for document in accepted]
    assert read_output_lines(json_path / "outcome=quarantined") == [
        make_log_line(pw="x")
    ]


def test_field_quality_counts_values_and_quarantines_short_lines(spark, tmp_path):
    raw_lines = [
        make_log_line(pw=value, rate=value, ip=value)
        for value in ("1", " 1", "x", " NULL", "")
    ]
    log_path = write_lines(tmp_path / "a.log", *raw_lines, "short")
    quality_df = ingest.log_field_quality(spark, log_path, str(tmp_path / "quarantine"))

    assert_rows(
        quality_df.filter("field IN ('ip', 'pw', 'rate')"),
        [(12, "ip", 2, 0, 3), (20, "pw", 2, 2, 1), (44, "rate", 2, 1, 2)],
    )
    (quarantined,) = spark.read.parquet(str(tmp_path / "quarantine")).collect()
    assert (
        quarantined.log_file.split("/")[-1],
        quarantined.line_id,
        quarantined.line,
    ) == ("a.log", 5, "short")


def test_field_quality_lists_all_fields_without_valid_lines(spark):
    assert_rows(
        cleaning.field_quality(lines(spark, "short")),
        [(position, name, 0, 0, 0) for position, name in enumerate(FIELDS)],
    )
