"""Tests for source data quality reports, using handcrafted rows."""

from datetime import date

from duetide.plans.priority.blind_spots import missing_extensions
from duetide.plans.quality.repairs import registry_conflicts, year_end_repairs
from tests.support import (
    day,
    collect_sorted_rows,
    make_snapshot_row,
    make_subscription_row,
)


def test_year_end_repair_uses_first_unfiled_candidate(spark, source):
    last_filed = {"last_filed_fye": date(2023, 6, 30)}
    raw_year_ends = {1: "31/12/2024", 2: "TBC", 3: None}
    previous_year_ends = {1: "2024-09-30", 2: "2024-09-30", 3: "2023-06-30"}
    source.add(
        "portfolio",
        [
            make_snapshot_row(n, next_fye_to_file=end, **last_filed)
            for n, end in raw_year_ends.items()
        ],
    )
    source.add(
        "portfolio",
        [
            make_snapshot_row(n, day=day(-9), next_fye_to_file=previous_year_ends[n])
            for n in raw_year_ends
        ],
    )
    source.add(
        "portfolio",
        [make_snapshot_row(4, next_fye_to_file=""), make_snapshot_row(4, day=day(1))],
    )
    source.add("portfolio", [make_snapshot_row(5)])
    assert collect_sorted_rows(
        year_end_repairs(spark, source.path), "company_id", "year_end", "basis"
    ) == [
        (1, date(2024, 12, 31), "respelled"),
        (2, date(2024, 9, 30), "history"),
        (3, date(2024, 6, 30), "last_filed"),
        (4, None, None),
    ]


def test_reports_missing_extension_from_30_days_before_standard_deadline(spark, source):
    year_ends = ["2024-11-29", "2024-11-28", "2024-08-28", "2024-08-27", "2024-11-28"]
    source.add(
        "portfolio",
        [make_snapshot_row(n, next_fye_to_file=end) for n, end in enumerate(year_ends)],
    )
    source.add(
        "subscriptions",
        [
            make_subscription_row(1, 4),
            make_subscription_row(2, 1, original_status="inactive"),
        ],
    )
    missing_df = missing_extensions(spark, source.path)
    assert collect_sorted_rows(missing_df, "company_id", "days_left") == [
        (1, 30),
        (2, -59),
    ]


def test_registry_conflicts_reports_only_differing_values(spark, source):
    record = {"companyid": 1, "entitycode": "FIRM_SG", "exemption": "Yes"}
    source.add(
        "registry",
        [record, record, record | {"exemption": "No", "is_core_client": "Yes"}],
    )
    assert collect_sorted_rows(registry_conflicts(spark, source.path)) == [
        (1, "FIRM_SG", "exemption", 3, 2, "Yes", 2)
    ]
