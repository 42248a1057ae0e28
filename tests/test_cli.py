"""Tests that the CLI exposes every job and forwards its options."""

import inspect
from pathlib import Path

import pytest

from duetide.catalog import JOBS
from duetide.cli import build_parser, run_job
from tests.support import day, collect_sorted_rows, make_snapshot_row


@pytest.mark.parametrize("name", JOBS)
def test_every_job_parameter_has_cli_option(name):
    parameters = set(inspect.signature(JOBS[name]).parameters)
    chat_args = ["--chat-url", "https://chat.invalid/"] if "model" in parameters else []
    options = build_parser().parse_args([name, "--source", "tables", *chat_args])
    assert parameters - {"spark", "settings", "pace", "model"} <= vars(options).keys()


@pytest.mark.parametrize("kind", ["parquet", "csv", "json"])
def test_run_job_applies_settings_and_saves_results(spark, source, output, kind):
    source.add(
        "portfolio",
        [make_snapshot_row(n, day=day(-1), staff_grouping="north") for n in (1, 2)],
    )
    arguments = ["priority_response", "--source", source.path, "--output", output]
    arguments += [
        "--as-of",
        "2025-04-27",
        "--staff-groups",
        "south",
        "north",
        "--list-length",
        "1",
    ]
    arguments += ["--save", f"{output}-rows", "--format", kind]
    run_job(spark, build_parser().parse_args(arguments))
    saved_df = spark.read.load(f"{output}-rows/priority_response", kind, header=True)
    assert collect_sorted_rows(saved_df, "frame", "company_name") == [
        ("df_2", "COMPANY 1")
    ]
    assert Path(output, "priority_response.json").exists()


def test_run_job_prints_results_without_save_option(spark, source, capsys):
    source.add("portfolio", [make_snapshot_row(1, uen="U-77")])
    run_job(
        spark,
        build_parser().parse_args(["last_reconciliation_day", "--source", source.path]),
    )
    assert "U-77" in capsys.readouterr().out
