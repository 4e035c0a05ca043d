"""Tests for streaming jobs, including restarts between file arrivals and mid-batch failures."""

from __future__ import annotations

import posixpath
from datetime import datetime
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from bidloom.operators.attribution import attribute_clicks, touchpoints
from bidloom.sources.lines import stream_lines
from bidloom.storage.store import COMMITS_BEFORE_COMPACTION, Store
from bidloom.streaming import jobs
from bidloom.streaming.logs import ingest_log
from bidloom.tables import APP_NAMES, IDENTITY_MEMBERS, USER_PROFILES
from tests.builders import (
    CLICK,
    IMPRESSION,
    WIN,
    events,
    make_df,
    lines,
    make_log_line,
    write_events,
    write_lines,
)
from tests.compare import assert_rows
from tests.failures import stop_after_rename, stop_before_rename


@pytest.fixture
def inbox(tmp_path):
    return tmp_path / "inbox"


@pytest.fixture
def store(tmp_path):
    return str(tmp_path / "store")


def run_and_stop(job, inject_failure=stop_after_rename):
    with inject_failure(), pytest.raises(StreamingQueryException, match="Stopped"):
        job()


@pytest.mark.parametrize("stop", [stop_before_rename, stop_after_rename])
def test_ingest_appends_each_line_once_across_restarts(spark, inbox, store, stop):
    run = partial(jobs.stream_log_ingest, spark, str(inbox), store, files_per_batch=1)
    write_lines(inbox / "a.log", make_log_line(pw=1), "short", make_log_line(pw=1))
    run_and_stop(run, stop)
    write_lines(inbox / "b.log.bz2", make_log_line(pw=1))
    write_lines(inbox / "c.log", make_log_line(pw="x"))
    stored_df = run()
    assert_rows(stored_df.select("pw"), [(1,), (1,), (1,), (0,)])
    assert_rows(
        stored_df.selectExpr("count(DISTINCT line_id)", "count(DISTINCT log_file)"),
        [(4, 3)],
    )


def test_active_query_ingests_files_appended_to_archive(spark, tmp_path, store):
    archive = str(tmp_path / "lines.parquet")
    lines(spark, make_log_line(pw=1)).write.parquet(archive)
    query = ingest_log(stream_lines(spark, archive), store, interval="100 milliseconds")
    try:
        query.processAllAvailable()
        lines(spark, "short", make_log_line(pw=2)).write.mode("append").parquet(archive)
        # Call twice: the first call may return after a poll that started before the new files were written.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(spark.read.parquet(store).select("line_id", "pw"), [(0, 1), (1, 2)])


@pytest.mark.parametrize("stop", [stop_before_rename, stop_after_rename])
def test_region_kpis_count_replayed_batch_once(spark, inbox, store, stop):
    run = partial(jobs.stream_region_kpis, spark, str(inbox), store)
    write_lines(
        inbox / "a.log",
        make_log_line(cityname="a", **WIN),
        make_log_line(cityname="b", **WIN),
    )
    run_and_stop(run, stop)
    write_lines(inbox / "b.log", make_log_line(cityname="a", **WIN))
    assert_rows(run().select("cityname", "ad_spend"), [("a", 4.0), ("b", 2.0)])


def test_late_event_updates_its_hourly_window(spark, inbox, store, tmp_path):
    app_names_path = str(tmp_path / "names")
    make_df(spark, APP_NAMES.schema, [("a1", "News")]).write.parquet(app_names_path)
    run = partial(jobs.stream_hourly_app_kpis, spark, str(inbox), app_names_path, store)

    def make_win_lines(*times):
        return [make_log_line(appid="a1", requestdate=time, **WIN) for time in times]

    write_lines(
        inbox / "a.log",
        *make_win_lines("20260101100000", "20260101110000", "20260316090000"),
    )
    run_and_stop(run)
    write_lines(inbox / "b.log", *make_win_lines("20260101105959", "never"))
    hours = [
        datetime(2026, 1, 1, 10),
        datetime(2026, 1, 1, 11),
        datetime(2026, 3, 16, 9),
    ]
    assert_rows(
        run().select("hour_start", "appname", "wins"),
        zip(hours, ["News"] * 3, [2, 1, 1]),
    )


def test_spend_deduplicates_redelivered_lines(spark, inbox, store):
    run = partial(
        jobs.stream_spend_without_repeats, spark, str(inbox), store, files_per_batch=1
    )
    dated_line = make_log_line(requestdate="20260316090000", **WIN)
    undated_line = make_log_line(**WIN)
    write_lines(inbox / "a.log", dated_line, dated_line, undated_line)
    run_and_stop(run)
    write_lines(inbox / "b.log", dated_line, undated_line, dated_line + ",")
    write_lines(inbox / "c.log", make_log_line(advertisersid=9))
    assert_rows(run(), [(0, 3, 6.0, 1.5)])


def test_attribution_window_bounds_are_inclusive(spark):
    click_times = ["09:59:59", "10:00:00", "10:30:00", "10:30:00", "10:30:01"]
    events_df = events(
        spark,
        {**IMPRESSION, "sessionid": "s", "requestdate": "2026-03-02 10:00:00"},
        {**IMPRESSION, "sessionid": "S", "requestdate": "2026-03-02 10:20:00"},
        {**CLICK, "sessionid": "", "requestdate": "2026-03-02 10:20:00"},
        *[
            {**CLICK, "sessionid": "s", "requestdate": f"2026-03-02 {time}"}
            for time in click_times
        ],
    )
    attributed = (
        attribute_clicks(touchpoints(events_df)).orderBy("click_time").collect()
    )
    assert [click.delay_seconds for click in attributed] == [None, 0, 1800, None]


def test_late_impression_updates_click_attribution(spark, inbox, store):
    run = partial(
        jobs.stream_click_attribution, spark, str(inbox), store, files_per_batch=1
    )

    def write_event(event_fields, time):
        write_events(
            inbox / f"{time}.parquet",
            {**event_fields, "sessionid": "s", "requestdate": time},
        )

    write_event(CLICK, "20260303000500")
    assert_rows(run().select("delay_seconds"), [(None,)])
    write_event(IMPRESSION, "20260302235500")
    run_and_stop(run)
    write_event(IMPRESSION, "20260302234500")
    assert_rows(
        run(), [("s", datetime(2026, 3, 3, 0, 5), datetime(2026, 3, 2, 23, 55), 600)]
    )


def test_profiles_apply_each_batch_exactly_once(spark, inbox, store, tmp_path):
    empty_path = write_lines(tmp_path / "empty.txt", "")
    run = partial(
        jobs.stream_user_profiles, spark, str(inbox), empty_path, empty_path, store
    )
    write_events(inbox / "a.parquet", {"imei": "a", "mac": "m", "device": "x"})
    run_and_stop(run)
    write_events(inbox / "b.parquet", {"imei": "A", "device": "x"})
    assert_rows(
        run().filter("tag NOT LIKE 'D0%'"), [("IM:A", "DNx", 2), ("IM:A", "MC:M", 0)]
    )


def test_component_merge_relabels_members_from_earlier_batches(spark, inbox, store):
    run = partial(
        jobs.stream_identity_components, spark, str(inbox), store, files_per_batch=1
    )
    write_events(
        inbox / "a.parquet", {"imei": "b", "mac": "b"}, {"imei": "c", "mac": "c"}
    )
    run_and_stop(run)
    write_events(inbox / "b.parquet", {"imei": "b", "mac": "c"})
    write_events(inbox / "c.parquet", {"imei": "a", "mac": "b"})
    assert_rows(
        run(), [(member, "IM:A") for member in ("IM:A", "IM:B", "IM:C", "MC:B", "MC:C")]
    )


@pytest.mark.parametrize(
    "table", [USER_PROFILES, IDENTITY_MEMBERS], ids=lambda table: table.name
)
def test_compacting_small_batches_does_not_rewrite_base_files(
    spark, inbox, store, tmp_path, table
):
    empty_path = write_lines(tmp_path / "empty.txt", "")
    run = partial(
        jobs.stream_identity_components, spark, str(inbox), store, files_per_batch=1
    )
    if table is USER_PROFILES:
        run = partial(
            jobs.stream_user_profiles,
            spark,
            str(inbox),
            empty_path,
            empty_path,
            store,
            files_per_batch=1,
        )
    write_events(
        inbox / "bulk.parquet",
        *[{"imei": f"{number**5:x}"} for number in range(30_000)],
    )
    rows_per_user = run().count() // 30_000
    base_files = set(Store(spark, store).entries(table).inputFiles())
    for number in range(COMMITS_BEFORE_COMPACTION):
        write_events(inbox / f"{number}.parquet", {"mac": str(number)})
    assert run().count() == (30_000 + COMMITS_BEFORE_COMPACTION) * rows_per_user
    current_files = set(Store(spark, store).entries(table).inputFiles())
    assert (
        base_files < current_files
        and len({posixpath.dirname(file) for file in current_files}) == 2
    )
