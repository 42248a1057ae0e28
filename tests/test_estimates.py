"""Tests that sketch-based jobs stay within their error bounds of the exact results."""

import pytest

from duetide.plans.quality.keys import JOIN_KEYS, hot_join_keys
from duetide.plans.reports.backlog import approx_backlog_quantiles
from duetide.plans.reports.workload import approx_distinct_companies
from duetide.specs import spec_sql
from tests.support import (
    SourceDirectory,
    make_timestamp,
    day,
    collect_sorted_rows,
    run_sql,
    make_snapshot_row,
)


@pytest.fixture(params=["large_sample", "awkward_source"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


def test_backlog_quantile_rank_error_is_within_half_percent(spark, tables):
    exact = run_sql(
        tables,
        f"SELECT date_trunc('week', day)::DATE, entity_code, list(backlog) "
        f"FROM ({spec_sql('company_days')}) GROUP BY ALL",
    )
    estimates = collect_sorted_rows(approx_backlog_quantiles(spark, tables))
    for estimate, (*group_key, backlogs) in zip(
        estimates, collect_sorted_rows(exact), strict=True
    ):
        week, entity, n, *quantiles = estimate
        assert [week, entity, n] == [*group_key, len(backlogs)]
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert value in backlogs
            assert (
                sum(backlog < value for backlog in backlogs)
                <= (probability + 0.005) * n + 1
            )
            assert (
                sum(backlog <= value for backlog in backlogs)
                >= (probability - 0.005) * n - 1
            )


def test_distinct_company_counts_are_within_five_percent(spark, tables):
    exact = run_sql(
        tables,
        """
        SELECT grain, date_trunc(grain, day)::DATE, staff_grouping, count(DISTINCT companyid),
            count(DISTINCT companyid) FILTER (recon_24h > 0)
        FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM portfolio)
        GROUP BY ALL
        """,
    )
    estimates = collect_sorted_rows(approx_distinct_companies(spark, tables))
    for estimate, expected in zip(estimates, collect_sorted_rows(exact), strict=True):
        assert estimate[:3] == expected[:3]
        assert estimate[3:] == pytest.approx(expected[3:], rel=0.05)


def test_late_arriving_row_is_merged_into_stored_daily_sketch(
    spark, source, output, tmp_path
):
    source.add(
        "portfolio",
        [
            make_snapshot_row(n, day=day(-1), loaded_at=make_timestamp(-1))
            for n in (1, 2)
        ],
    )
    approx_distinct_companies(spark, source.path, output)
    incremental_source = SourceDirectory(tmp_path / "new")
    incremental_source.add(
        "portfolio",
        [
            make_snapshot_row(2),
            make_snapshot_row(3, recon_24h=1),
            make_snapshot_row(4, day=day(-1)),
        ],
    )
    periods_df = approx_distinct_companies(
        spark, incremental_source.path, output, loaded_since=day(0)
    )
    assert collect_sorted_rows(
        periods_df.where("grain = 'month'"), "served", "reconciled"
    ) == [(4, 1)]
    assert collect_sorted_rows(
        periods_df.where("grain = 'day'"), "period_start", "served"
    ) == [
        (day(-1), 3),
        (day(0), 2),
    ]


def test_hot_keys_include_all_above_one_percent_and_none_below_half_percent(
    spark, tables
):
    counts_sql = " UNION ALL ".join(
        f"SELECT '{table}.{column}', {column}::VARCHAR, count(*), (SELECT count(*) FROM {table}) "
        f"FROM {table} WHERE {column} IS NOT NULL GROUP BY {column}"
        for table, columns in JOIN_KEYS.items()
        for column in columns
    )
    exact = {
        row[:2]: row[2:] for row in collect_sorted_rows(run_sql(tables, counts_sql))
    }
    estimates = {
        row[:2]: row[2:] for row in collect_sorted_rows(hot_join_keys(spark, tables))
    }
    assert {
        key for key, (count, total) in exact.items() if count >= 0.01 * total
    } <= estimates.keys()
    for key, (estimate, table_row_count) in estimates.items():
        count, total = exact[key]
        assert table_row_count == total
        assert count >= 0.005 * total
        assert abs(estimate - count) <= 0.005 * total
