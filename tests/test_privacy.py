"""Tests for erasing user data in response to opt-out requests."""

from __future__ import annotations

import shutil
from datetime import date
from functools import partial
from unittest import mock

import pyarrow.parquet as pq
import pytest

from bidloom.jobs.privacy import ErasureIncomplete, identity_opt_out
from bidloom.storage.store import Store
from bidloom.tables import PROFILE_DAYS, UNPURGED_FOLDERS
from tests.builders import make_df, write_events
from tests.compare import assert_rows
from tests.failures import Stopped

MONDAY = date(2026, 3, 2)
TUESDAY = date(2026, 3, 3)
EXPECTED_REMAINING_ROWS = [
    *[("identity_map", f"IM:{i}", None, f"IM:{i}") for i in range(6)],
    ("profiles", "IM:0", TUESDAY, "b:1,,MC:GONE-SHARED:2,a:1"),
    ("profiles", "IM:1", TUESDAY, ""),
]


@pytest.fixture
def opt_out(spark, tmp_path):
    shared_mac_events = [{"imei": str(i), "mac": "gone-shared"} for i in range(6)]
    events_path = write_events(
        tmp_path / "events.parquet",
        *shared_mac_events,
        {"imei": "gone", "idfa": "gone"},
        {"mac": "gone"},
    )
    daily_profiles = [
        ("DF:GONE", MONDAY, "x:1,OU:GONE:0"),
        ("OU:GONE", TUESDAY, "MC:GONE:00"),
        ("IM:0", TUESDAY, "b:1,,MC:GONE-SHARED:0,MC:GONE-SHARED:2,a:1"),
        ("IM:1", TUESDAY, "MC:GONE-SHARED:0"),
    ]
    opt_out_ids = ["im:gone", "im:gone", "MC:GONE-SHARED", " IM:2", "unknown", None]
    export_path = str(tmp_path / "export")
    requests_path = str(tmp_path / "requests")
    make_df(spark, PROFILE_DAYS.schema, daily_profiles).write.parquet(export_path)
    make_df(spark, "identifier string", zip(opt_out_ids)).write.parquet(requests_path)
    store_paths = [str(tmp_path / "stores" / name) for name in ("map", "profiles")]
    return partial(
        identity_opt_out, spark, requests_path, *store_paths, events_path, export_path
    )


def find_files_with_erased_data(tmp_path):
    files = (tmp_path / "stores").rglob("*.parquet")
    contents = {file: str(pq.ParquetFile(file).read().to_pylist()) for file in files}
    return [
        file
        for file, text in contents.items()
        if "GONE" in text.replace("GONE-SHARED:2", "")
    ]


def test_erasure_cascades_across_stores_but_not_through_placeholder_ids(
    opt_out, tmp_path
):
    assert_rows(opt_out(), EXPECTED_REMAINING_ROWS)
    assert not find_files_with_erased_data(tmp_path)


def assert_fails_until_purged(spark, opt_out, tmp_path):
    with pytest.raises(ErasureIncomplete) as exc_info:
        opt_out()
    folders = exc_info.value.folders
    stale_files = find_files_with_erased_data(tmp_path)
    assert stale_files and all(str(file.parent) in folders for file in stale_files)
    assert_rows(
        Store(spark, str(tmp_path / "stores/map")).read(UNPURGED_FOLDERS), zip(folders)
    )
    for folder in folders[1:]:
        shutil.rmtree(folder)
    with pytest.raises(ErasureIncomplete) as exc_info:
        opt_out()
    assert exc_info.value.folders == folders[:1]
    shutil.rmtree(folders[0])
    assert_rows(opt_out(), EXPECTED_REMAINING_ROWS)
    assert not find_files_with_erased_data(tmp_path)
    assert Store(spark, str(tmp_path / "stores/map")).read(UNPURGED_FOLDERS).isEmpty()


def test_erasure_interrupted_between_stores_completes_after_stale_files_are_purged(
    spark, opt_out, tmp_path
):
    with mock.patch.object(Store, "rewrite", side_effect=Stopped), pytest.raises(
        Stopped
    ):
        opt_out()
    assert_fails_until_purged(spark, opt_out, tmp_path)


def test_erasure_from_existing_stores_fails_until_stale_files_are_purged(
    spark, opt_out, tmp_path
):
    make_df(spark, "identifier string", [("unknown",)]).write.parquet(
        str(tmp_path / "nobody")
    )
    identity_opt_out(spark, str(tmp_path / "nobody"), *opt_out.args[2:])
    assert_fails_until_purged(spark, opt_out, tmp_path)
