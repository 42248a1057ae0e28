"""Tests for priority ranking rules, the JSON response and stored priority list history."""

import json
import random
from dataclasses import replace
from datetime import UTC, date, datetime
from pathlib import Path

import pytest

from duetide import Settings
from duetide.config import TODAY_VARIABLE
from duetide.plans.chat.export import group_csv_export
from duetide.plans.chat.prompts import PromptConfigError
from duetide.plans.priority.daily import daily_run
from duetide.plans.priority.history import (
    build_daily_lists,
    priority_backfill,
    priority_turnover,
)
from duetide.plans.priority.lists import (
    LIST_COLUMNS,
    priority_list,
    priority_list_flagged,
    priority_ranking_full,
)
from duetide.plans.priority.response import RESPONSE_FILE, priority_response
from tests.support import (
    SourceDirectory,
    Stopped,
    assert_same_rows,
    make_timestamp,
    list_data_files,
    day,
    create_source_df,
    collect_sorted_rows,
    make_snapshot_row,
    stop_at_publication,
    make_subscription_row,
)


def get_ranked_ids(df) -> list[int]:
    return [
        company_id
        for _, company_id in collect_sorted_rows(df, "priority", "company_id")
    ]


def test_ranks_by_deadline_then_plan_then_backlog_then_name(spark, source):
    monthly = {"tier": "accounting-payroll"}
    yearly = {"tier": "accounting-annual-filling"}
    both = {"tier": "accounting-payroll,accounting-annual-filling"}
    ranked_rows = [
        make_snapshot_row(7, next_fye_to_file="2024-11-30"),
        make_snapshot_row(6, **both, xero_stock_l_3mos=3, xero_stock_m_3mos=4),
        make_snapshot_row(5, **monthly, sb_stock_l_3mos=3, sb_stock_m_3mos=0),
        make_snapshot_row(4, **monthly, companyname=None),
        make_snapshot_row(3, **monthly, companyname="Z", sb_stock_l_3mos=500),
        make_snapshot_row(2, **yearly, sb_stock_l_3mos=9, sb_stock_m_3mos=9),
        make_snapshot_row(1, sb_stock_l_3mos=99, sb_stock_m_3mos=99),
    ]
    source.add("portfolio", reversed(ranked_rows))
    assert get_ranked_ids(priority_list(spark, source.path)) == [7, 6, 5, 4, 3, 2, 1]


def test_includes_deadline_today_and_excludes_past_or_invalid_deadlines(spark, source):
    year_ends = ["2024-08-28", "2024-08-27", "TBC", None]
    source.add(
        "portfolio",
        [make_snapshot_row(n, next_fye_to_file=end) for n, end in enumerate(year_ends)],
    )
    assert collect_sorted_rows(
        priority_list(spark, source.path), "company_id", "priority_reason"
    ) == [
        (
            0,
            "Filing due 2025-04-28 (days left: 0); plan: None; unreconciled statements: 0.",
        )
    ]


def test_deduplicates_company_versions_before_ranking(spark, source):
    versions = [
        make_snapshot_row(
            1, loaded_at=make_timestamp(minutes=n), sb_stock_l_3mos=n, sb_stock_m_3mos=1
        )
        for n in range(50)
    ]
    source.add("portfolio", [*versions, make_snapshot_row(2), make_snapshot_row(3)])
    priority_df = priority_list(spark, source.path, Settings(list_length=2))
    ranked_rows = collect_sorted_rows(
        priority_df, "priority", "company_id", "total_unreconciled"
    )
    assert ranked_rows == [(1, 1, 50), (2, 2, 0)]


def test_treats_settings_as_literals_and_skips_empty_groups(spark, source):
    sql_injection = "x') OR ('1' = '1"
    overrides = {"day": day(-1), "entity_code": "FIRM_HK"}
    source.add(
        "portfolio",
        [
            make_snapshot_row(1, **overrides, staff_grouping=sql_injection),
            make_snapshot_row(2, **overrides),
        ],
    )
    settings = Settings(
        as_of=day(-1), entity="FIRM_HK", staff_groups=("empty", sql_injection)
    )
    assert get_ranked_ids(priority_list(spark, source.path, settings)) == [1]
    assert collect_sorted_rows(
        priority_response(spark, source.path, settings), "frame"
    ) == [("df_2",)]


@pytest.mark.parametrize(
    "wrong",
    [
        {"list_length": 0},
        {"extension_policy": "never"},
        {"staff_groups": ()},
        {"staff_groups": "a"},
    ],
)
def test_rejects_invalid_settings(wrong):
    with pytest.raises(ValueError):
        Settings(**wrong)


def test_flagged_policy_extends_deadline_only_for_active_extensions(spark, source):
    source.add("portfolio", [make_snapshot_row(1), make_snapshot_row(2)])
    source.add(
        "subscriptions",
        [
            make_subscription_row(1, 1),
            make_subscription_row(2, 1),
            make_subscription_row(3, 2, original_status=None),
        ],
    )
    assert collect_sorted_rows(
        priority_list_flagged(spark, source.path), "company_id", "next_fye_to_file"
    ) == [
        (1, date(2025, 8, 30)),
        (2, date(2025, 6, 30)),
    ]


def test_large_list_length_returns_full_ranking(spark, sample):
    priority_df = priority_list(spark, sample, Settings(list_length=5000)).drop(
        "priority_reason"
    )
    assert_same_rows(
        priority_df, priority_ranking_full(spark, sample).select(*priority_df.columns)
    )


def test_early_pruning_preserves_top_n_with_extreme_backlogs(spark):
    rng = random.Random(0)
    extremes = [-(2**40), -1, 0, 1, 2**32 - 1, 2**32, 2**40]
    backlogs = {
        (d, n): rng.choice(extremes) + n % 2 for d in range(20) for n in range(100, 108)
    }
    rows = [
        make_snapshot_row(n, day=day(-d), sb_stock_l_3mos=backlog, sb_stock_m_3mos=0)
        for (d, n), backlog in backlogs.items()
    ]
    daily_lists_df = build_daily_lists(
        create_source_df(spark, "portfolio", rows), Settings(list_length=3)
    )
    assert collect_sorted_rows(
        daily_lists_df, "day", "priority", "company_id"
    ) == sorted(
        (day(-d), rank, n)
        for d in range(20)
        for rank, n in enumerate(
            sorted(range(100, 108), key=lambda n: -backlogs[d, n])[:3], 1
        )
    )


def test_response_is_single_json_document_overwritten_on_rerun(spark, source, output):
    def read_response() -> dict:
        return json.loads(Path(output, RESPONSE_FILE).read_text(encoding="utf-8"))

    name = ' "A\\B"\r\n岚🌿 '
    source.add("portfolio", [make_snapshot_row(n, companyname=name) for n in range(12)])
    settings = Settings(list_length=11)
    priority_response(spark, source.path, settings, output)
    assert list(read_response()) == ["df_1"]
    entries = read_response()["df_1"]["priority_list"]
    reason = "Filing due 2025-08-30 (days left: 124); plan: None; unreconciled statements: 0."
    assert entries == [
        {"company_name": name, "priority": str(n), "priority_reason": reason}
        for n in range(1, 12)
    ]

    assert priority_response(
        spark, source.path, replace(settings, as_of=day(1)), output
    ).isEmpty()
    assert read_response() == {}


def test_backfill_overwrites_only_requested_days_and_recovers_from_interruption(
    spark, source, output, tmp_path
):
    source.add(
        "portfolio", [make_snapshot_row(1, day=day(offset)) for offset in (-2, -1, 0)]
    )
    initial_rows = collect_sorted_rows(
        priority_backfill(spark, source.path, output=output)
    )
    untouched_files = list_data_files(f"{output}/lists/day={day(-2)}")

    corrected_source = SourceDirectory(tmp_path / "corrected")
    corrected_source.add(
        "portfolio", [make_snapshot_row(2, day=day(-2)), make_snapshot_row(2)]
    )
    with stop_at_publication(1, completed=False), pytest.raises(Stopped):
        priority_backfill(
            spark, corrected_source.path, output=output, first_day=day(-1)
        )
    assert (
        collect_sorted_rows(spark.read.parquet(f"{output}/lists"), "day", *LIST_COLUMNS)
        == initial_rows
    )

    rerun_df = priority_backfill(
        spark, corrected_source.path, output=output, first_day=day(-1)
    )
    assert collect_sorted_rows(rerun_df, "day", "company_id") == [
        (day(-2), 1),
        (day(0), 2),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{output}/lists"), *rerun_df.columns
    ) == collect_sorted_rows(rerun_df)
    assert untouched_files and untouched_files < list_data_files(f"{output}/lists")

    backfilled_df = priority_backfill(
        spark, source.path, output=output, skip_stored=True
    )
    assert collect_sorted_rows(backfilled_df, "day", "company_id") == [
        (day(-2), 1),
        (day(-1), 1),
        (day(0), 2),
    ]


def test_turnover_reads_stored_lists_without_reranking(spark, source, output):
    source.add("portfolio", [make_snapshot_row(2, day=day(-1)), make_snapshot_row(2)])
    priority_backfill(spark, source.path, output=output)
    source.add("portfolio", [make_snapshot_row(1)])
    turnover_df = priority_turnover(spark, source.path, backfill=output)
    assert collect_sorted_rows(turnover_df, "company_id", "movement") == [(2, "same")]


def test_as_of_defaults_to_current_utc_date(spark, source, monkeypatch):
    monkeypatch.delenv(TODAY_VARIABLE)
    today = datetime.now(UTC).date()
    rows = [
        make_snapshot_row(n, day=snapshot_date, next_fye_to_file="2999-12-31")
        for n, snapshot_date in enumerate([day(0), today])
    ]
    source.add("portfolio", rows)
    actual = collect_sorted_rows(priority_list(spark, source.path), "company_id")
    assert actual == [(1,)] or datetime.now(UTC).date() > today


def test_rerun_overwrites_export_for_plain_csv_reader(spark, source, output):
    source.add(
        "portfolio",
        [
            make_snapshot_row(1, day=day(-1), staff_grouping="ampoc 2"),
            make_snapshot_row(2),
        ],
    )
    for offset in (-1, 0):
        group_csv_export(spark, source.path, Settings(as_of=day(offset)), output)
    exported_df = spark.read.csv(f"{output}/export", header=True)
    assert collect_sorted_rows(exported_df, "staff_grouping", "company_id") == [
        ("ampoc 1", "2")
    ]


def test_daily_run_publishes_outputs_atomically(spark, source, output, tmp_path):
    config_path = tmp_path / "prompt.json"
    config_path.write_text(
        '{"json_format": {}, "static_prompts": "é {today_date}"}', encoding="utf-8"
    )
    year_ends = [(1, "2024-08-28"), (1, "TBC"), (2, "2024-08-27"), (3, None), (3, None)]
    source.add(
        "portfolio",
        [make_snapshot_row(n, next_fye_to_file=end) for n, end in year_ends],
    )
    source.add(
        "subscriptions", [make_subscription_row(1, 2), make_subscription_row(2, 2)]
    )
    Path(output).mkdir()
    Path(output, "notes.txt").write_text("not the job's")
    expected = [("ampoc 1", 5, 6, 4, 3, 1, 1, 1, 1, 12, 1)]
    expected += [(f"ampoc {n}", *10 * [0]) for n in range(2, 6)]
    for _ in range(2):
        report_df = daily_run(
            spark, source.path, output=output, config_file=str(config_path)
        )
        assert collect_sorted_rows(report_df) == expected

    config_path.write_text("{")
    source.add("portfolio", [make_snapshot_row(4)])
    with pytest.raises(PromptConfigError):
        daily_run(spark, source.path, output=output, config_file=str(config_path))
    assert collect_sorted_rows(spark.read.parquet(f"{output}/report")) == expected
    assert spark.read.csv(f"{output}/export", header=True).count() == 4
    assert collect_sorted_rows(spark.read.parquet(f"{output}/prompts"), "prompt") == [
        ("é 2025-04-28",)
    ]
    assert list(json.loads(Path(output, RESPONSE_FILE).read_text())) == ["df_1"]
    assert Path(output, "notes.txt").exists()
