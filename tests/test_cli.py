"""Tests for the command-line interface."""

from __future__ import annotations

from datetime import date

import pytest

from bidloom import cli
from bidloom.jobs import audiences
from tests.builders import make_log_line, write_lines


def parse_command(command: str) -> dict:
    return vars(cli.build_parser().parse_args(command.split()))


def test_runs_job_with_cli_options(spark, tmp_path, capsys):
    log_path = write_lines(tmp_path / "a.log", make_log_line(sessionid="first"))
    output_dir = tmp_path / "out"
    cli.main(
        [
            "ingest_logs",
            "--logs",
            log_path,
            "--output",
            str(output_dir),
            "--codec",
            "gzip",
        ]
    )
    assert list(output_dir.glob("part-*.gz.parquet"))
    assert "first" in capsys.readouterr().out


def test_parses_options_by_type():
    options = parse_command(
        'audience_segment_export --events e --output o --required {"LC02":2}'
    )
    assert (options["job"], options["required"]) == (
        audiences.audience_segment_export,
        {"LC02": 2},
    )
    train_options = parse_command(
        "train_model --events e --model m --outcome win --holdout-from 2026-03-12"
    )
    assert train_options["holdout_from"] == date(2026, 3, 12)
    assert parse_command("kpis_by_dimensions --events e --output o --dimensions a b")[
        "dimensions"
    ] == ["a", "b"]
    assert parse_command("ingest_logs_strict --logs l --output o --fail-on-invalid")[
        "fail_on_invalid"
    ]


def test_exits_on_missing_required_option(capsys):
    with pytest.raises(SystemExit):
        parse_command("ingest_logs --logs somewhere")
    assert "--output" in capsys.readouterr().err
