"""Tests for persistent stores and the jobs that update them, including reruns and failure recovery."""

from __future__ import annotations

from contextvars import Context
from datetime import date, timedelta
from pathlib import Path
from unittest.mock import Mock

import pytest

from bidloom import tables
from bidloom.jobs import dictionaries, incremental
from bidloom.operators.profiles import sum_weights
from bidloom.schema import EVENT_SCHEMA
from bidloom.sources.dictionaries import read_stored_table
from bidloom.sources.events import read_events, read_log
from bidloom.storage.filesystem import FileSystem
from bidloom.storage.scratch import (
    materialize,
    materialize_with_cleanup,
    scratch_path,
    scratch_scope,
)
from bidloom.storage.store import Store, Table, build_day_partition_filter
from bidloom.storage.writers import MAX_PARTITIONS_PER_TASK
from tests.builders import WIN, make_df, make_log_line, write_events, write_lines
from tests.compare import assert_rows, connect
from tests.failures import Stopped, stop_before_rename
from tests.task_metrics import measure_query

WEIGHTS_TABLE = Table(
    "weights",
    "day date, tag string, weight long",
    day_column="day",
    merge=lambda df: sum_weights(df, "day"),
)
MONDAY = date(2026, 3, 2)
TUESDAY = date(2026, 3, 3)
ON_MONDAY, ON_TUESDAY = (
    {"requestdate": f"{day} 10:00:00"} for day in (MONDAY, TUESDAY)
)


def weights(spark, *rows):
    return make_df(spark, WEIGHTS_TABLE.schema, rows)


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    outer_df = materialize(spark.range(3), "outside")
    with scratch_scope(spark):
        assert scratch_path(spark, "table").startswith(checkpoint_dir)
        scoped_file = Path(
            materialize(spark.range(3), "inside").inputFiles()[0].removeprefix("file:")
        )
        assert scoped_file.exists()
    assert not scoped_file.exists()
    assert outer_df.count() == 3


def test_materialize_with_cleanup_keeps_result_and_deletes_intermediates(spark):
    intermediate_files = []

    def build():
        intermediate_df = materialize(spark.range(3), "step")
        intermediate_files.extend(intermediate_df.inputFiles())
        return intermediate_df.selectExpr("sum(id) AS total")

    assert_rows(materialize_with_cleanup(spark, build, "result"), [(3,)])
    assert intermediate_files and not any(
        Path(f.removeprefix("file:")).exists() for f in intermediate_files
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    session = Mock(**{"conf.get.return_value": None, "sparkContext.master": "yarn"})
    session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        Context().run(scratch_path, session, "table")


def test_replace_overwrites_only_matching_day_partitions(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    initial_rows = [(MONDAY, "a", 1), (TUESDAY, "a", 1), (None, "a", 1)]
    store.commit(replace={WEIGHTS_TABLE: weights(spark, *initial_rows)})
    snapshot_df = store.read(WEIGHTS_TABLE)
    updates_df = weights(spark, (TUESDAY, "b", 2), (None, "b", 2))
    store.commit(replace={WEIGHTS_TABLE: updates_df})

    assert_rows(
        Store(spark, str(tmp_path)).read(WEIGHTS_TABLE),
        [initial_rows[0], *updates_df.collect()],
    )
    assert_rows(
        snapshot_df.filter(build_day_partition_filter(updates_df, "day")),
        initial_rows[1:],
    )
    assert_rows(
        spark.read.parquet(*store.unused_folders(WEIGHTS_TABLE)), [("a", 1), ("a", 1)]
    )


def test_appended_rows_are_merged_on_read_and_on_compaction(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.commit(
        append={WEIGHTS_TABLE: weights(spark, (None, "a", 1), (TUESDAY, "a", 1))}
    )
    store.commit(append={WEIGHTS_TABLE: weights(spark, (None, "a", 2))})
    expected = [(None, "a", 3), (TUESDAY, "a", 1)]
    assert_rows(store.read(WEIGHTS_TABLE), expected)
    store.compact(WEIGHTS_TABLE, commits=2)
    assert_rows(store.entries(WEIGHTS_TABLE), expected)


def test_compaction_preserves_latest_labels_and_batch_id(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    table = tables.IDENTITY_MERGES
    for batch_id, rows in enumerate([[("c", "b")], [("b", "a"), ("c", "a")]]):
        store.commit(append={table: make_df(spark, table.schema, rows)}, batch=batch_id)
        store.compact(table, commits=2)
    assert_rows(store.entries(table), rows)
    assert Store(spark, str(tmp_path)).last_batch == 1


def test_multi_task_write_produces_one_file_per_small_partition(spark, tmp_path):
    df = spark.range(0, 3200, 1, 32).selectExpr(
        f"date('{MONDAY}') + int(id % 14)", "string(id)", "id"
    )
    Store(spark, str(tmp_path)).commit(
        append={WEIGHTS_TABLE: df.toDF("day", "tag", "weight")}
    )
    assert len(list(tmp_path.rglob("*.parquet"))) == 14


def test_archive_without_file_names_is_ingested_once(spark, tmp_path):
    archive = str(tmp_path / "lines.parquet")
    make_df(
        spark, "line_id long, line string", enumerate([make_log_line(**WIN)] * 2)
    ).write.parquet(archive)
    for _ in range(2):
        counts_df = incremental.incremental_log_ingest(
            spark, archive, str(tmp_path / "events")
        )
        assert_rows(counts_df.select("new_events"), [(2,)])
        assert_rows(
            incremental.daily_kpi_merge(spark, archive, str(tmp_path / "kpis")).select(
                "wins"
            ),
            [(2,)],
        )


def test_backfill_respects_files_per_commit_limit(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(incremental, "FILES_PER_COMMIT", 2)
    monkeypatch.setattr(incremental, "read_files", Mock(wraps=incremental.read_files))
    for name in "abcde":
        write_lines(tmp_path / "logs" / name, make_log_line())
    counts_df = incremental.incremental_log_ingest(
        spark, str(tmp_path / "logs"), str(tmp_path / "store")
    )
    assert_rows(counts_df, [(None, 0, 5, 5)])
    assert [len(call.args[2]) for call in incremental.read_files.call_args_list] == [
        2,
        2,
        1,
    ]


def test_concurrent_commit_is_rejected(spark, tmp_path):
    first_writer = Store(spark, str(tmp_path))
    second_writer = Store(spark, str(tmp_path))
    first_writer.commit(append={WEIGHTS_TABLE: weights(spark, (MONDAY, "a", 1))})
    with pytest.raises(FileExistsError):
        second_writer.commit(append={WEIGHTS_TABLE: weights(spark, (MONDAY, "b", 1))})
    assert_rows(Store(spark, str(tmp_path)).read(WEIGHTS_TABLE), [(MONDAY, "a", 1)])


def test_app_dictionary_upsert_recovers_from_failure_and_is_idempotent(spark, tmp_path):
    export_path = str(tmp_path / "export")
    store_path = str(tmp_path / "store")
    initial_rows = [("same", "Same"), ("renamed", "Old"), ("retired", "Gone")]
    make_df(spark, tables.APP_NAMES.schema, initial_rows).write.parquet(export_path)
    apps_path = write_lines(
        tmp_path / "apps.txt", "\tSame\t\t\tsame", "\t\t\t\trenamed", "\tNew\t\t\t"
    )

    with stop_before_rename(), pytest.raises(Stopped):
        dictionaries.app_dictionary_upsert(spark, apps_path, store_path, export_path)
    expected = [("same", "Same"), ("renamed", ""), ("retired", "Gone"), ("", "New")]
    for actions in (["kept", "updated", "kept", "inserted"], ["kept"] * 4):
        result_df = dictionaries.app_dictionary_upsert(
            spark, apps_path, store_path, export_path
        )
        assert_rows(
            result_df, [(*row, action) for row, action in zip(expected, actions)]
        )
    assert_rows(read_stored_table(spark, store_path, tables.APP_NAMES), expected)


def test_log_files_are_ingested_exactly_once_after_failure(spark, tmp_path):
    initial_path = write_events(tmp_path / "old.parquet", ON_MONDAY)
    log_dir = str(tmp_path / "new logs")
    store_path = str(tmp_path / "store")
    write_lines(
        Path(log_dir, "a.log"),
        make_log_line(**ON_TUESDAY),
        make_log_line(**ON_TUESDAY),
        make_log_line(),
    )
    incremental.incremental_log_ingest(spark, log_dir, store_path, initial_path)

    write_lines(
        Path(log_dir, "b.log.bz2"),
        make_log_line(**ON_MONDAY),
        make_log_line(**ON_TUESDAY),
    )
    write_lines(Path(log_dir, "c.log"), "short")
    with stop_before_rename(), pytest.raises(Stopped):
        incremental.incremental_log_ingest(spark, log_dir, store_path, initial_path)
    for _ in range(2):
        counts_df = incremental.incremental_log_ingest(
            spark, log_dir, store_path, "never read again"
        )
        assert_rows(counts_df, [(MONDAY, 1, 1, 1), (TUESDAY, 0, 3, 2), (None, 0, 1, 1)])
    assert Store(spark, store_path).read(tables.EVENT_FILES).count() == 3
    assert Path(store_path, "events", f"event_day={MONDAY}").is_dir()
    assert read_events(spark, store_path).schema == EVENT_SCHEMA
    assert read_events(spark, store_path, TUESDAY).count() == 3


def test_time_ordered_events_are_written_without_shuffle(spark, tmp_path):
    days = [MONDAY + timedelta(offset) for offset in range(MAX_PARTITIONS_PER_TASK)]
    rows = [{"requestdate": f"{day} 10:00:00"} for day in days for _ in range(100)]
    initial_path = write_events(tmp_path / "old.parquet", *rows)
    log_path = write_lines(tmp_path / "a.log", *[make_log_line(**row) for row in rows])
    store_path = str(tmp_path / "store")
    metrics = measure_query(
        spark,
        lambda: incremental.incremental_log_ingest(
            spark, log_path, store_path, initial_path
        ),
    )
    assert metrics.rows_shuffled < len(rows) / 10
    assert_rows(
        incremental.incremental_log_ingest(spark, log_path, store_path),
        [(day, 100, 100, 1) for day in days],
    )


def test_inputs_spanning_many_days_produce_one_file_per_partition(spark, tmp_path):
    days = [MONDAY + timedelta(offset) for offset in range(MAX_PARTITIONS_PER_TASK)]
    rows = [{}, *[{"requestdate": f"{day} 10:00:00"} for day in days]]
    for name in "abcd":
        write_events(tmp_path / "old" / f"{name}.parquet", *rows)
    log_path = write_lines(tmp_path / "a.log", "short")
    store_path = tmp_path / "store"
    counts_df = incremental.incremental_log_ingest(
        spark, log_path, str(store_path), str(tmp_path / "old")
    )
    assert_rows(counts_df, [(day, 4, 0, 0) for day in [None, *days]])
    assert len(list((store_path / "events").rglob("*.parquet"))) == len(rows)


@pytest.mark.parametrize("copies", [0, 2])
def test_ingest_preserves_all_fields_of_invalid_and_duplicate_events(
    spark, tmp_path, copies
):
    rows = [
        {**ON_MONDAY, **WIN, "sessionid": "s"},
        {"requestdate": "never", "imei": " "},
        {},
    ]
    initial_path = write_events(tmp_path / "old.parquet", *rows * copies)
    log_path = write_lines(
        tmp_path / "a.log", "", "short", *[make_log_line(**row) for row in rows * 2]
    )
    store_path = str(tmp_path / "store")
    counts_df = incremental.incremental_log_ingest(
        spark, log_path, store_path, initial_path
    )
    assert_rows(counts_df, [(MONDAY, copies, 2, 1), (None, 2 * copies, 4, 1)])
    assert_rows(
        read_events(spark, store_path),
        read_events(spark, initial_path).union(read_log(spark, log_path)),
    )


def test_late_events_are_merged_into_their_event_day_once(spark, tmp_path):
    initial_path = write_events(
        tmp_path / "old.parquet", {**ON_MONDAY, **WIN}, {**ON_TUESDAY, **WIN}, WIN
    )
    log_dir = str(tmp_path / "logs")
    store_path = str(tmp_path / "store")
    write_lines(Path(log_dir, "a.log"), make_log_line(**ON_MONDAY, **WIN))
    incremental.daily_kpi_merge(spark, log_dir, store_path, initial_path)
    write_lines(
        Path(log_dir, "b.log"), make_log_line(**ON_MONDAY, **WIN), make_log_line(**WIN)
    )
    merged_df = incremental.daily_kpi_merge(
        spark, log_dir, store_path, "never read again"
    )
    assert_rows(
        merged_df.select("event_day", "ad_spend"),
        [(MONDAY, 6.0), (TUESDAY, 2.0), (None, 4.0)],
    )


def test_new_logs_merge_existing_identity_components(spark, tmp_path):
    initial_path = write_events(
        tmp_path / "old.parquet", {"imei": "a"}, {"imei": "b", "mac": "m"}
    )
    log_path = write_lines(
        tmp_path / "a.log", make_log_line(imei="a", mac="m", openudid="o")
    )
    store_path = str(tmp_path / "store")
    assert_rows(
        incremental.identity_incremental_merge(
            spark, log_path, store_path, initial_path
        ),
        [
            ("IM:A", "IM:A", "IM:A", "same"),
            ("IM:B", "IM:B", "IM:A", "moved"),
            ("MC:M", "IM:B", "IM:A", "moved"),
            ("OU:O", None, "IM:A", "new"),
        ],
    )
    rerun_df = incremental.identity_incremental_merge(spark, log_path, store_path)
    assert_rows(rerun_df.groupBy("component", "status").count(), [("IM:A", "same", 4)])
