"""Tests that rebalancing evens out workloads with a small number of valid reassignments."""

import pandas as pd
import pytest

from duetide.plans.reports.rebalance import workload_rebalance
from duetide.specs import spec_sql
from tests.support import collect_sorted_rows, run_sql, make_snapshot_row

COMPANIES_SQL = f"""
    SELECT company_id, staff_grouping, is_served, accountant, greatest(backlog, 0) AS backlog,
        (deadline - day <= 30) IS TRUE AS urgent
    FROM ({spec_sql("company_days")})
    WHERE is_today AND entity_code = 'FIRM_SG'
"""


def normalize_names(names: pd.Series) -> pd.Series:
    return names.str.lower().str.replace(" ", "").replace("", None)


def run_rebalance(spark, source: str) -> pd.DataFrame:
    """Validate the plan and return group members' companies with ``before``/``after`` accountants."""
    companies = run_sql(source, COMPANIES_SQL).to_pandas().set_index("company_id")
    plan = workload_rebalance(spark, source).toPandas().set_index("company_id")
    assert sorted(plan.index) == sorted(companies.index[companies.is_served.eq(True)])
    assert plan.from_accountant.equals(companies.accountant[plan.index])
    companies["before"] = normalize_names(companies.accountant)
    companies["after"] = normalize_names(plan.to_accountant)
    client_counts = companies.groupby(
        ["before", "staff_grouping"], dropna=False
    ).transform("size")
    is_member = 5 * client_counts >= client_counts.groupby(companies.before).transform(
        "max"
    )
    expected_action = pd.Series("with_helper", companies.index).mask(is_member, "stays")
    expected_action = expected_action.mask(
        is_member & (companies.before != companies.after), "moves"
    )
    expected_action = expected_action.mask(companies.before.isna(), "assigned")
    has_members = is_member.groupby(companies.staff_grouping).transform("any")
    expected_action = expected_action.mask(
        companies.before.isna() & has_members.eq(False), "unassigned"
    )
    assert plan.action.equals(expected_action[plan.index])
    helper_assignments = plan[plan.action == "with_helper"]
    assert helper_assignments.to_accountant.equals(helper_assignments.from_accountant)
    return companies.loc[plan.index[plan.action.isin(["stays", "moves", "assigned"])]]


def compute_workloads(group: pd.DataFrame) -> list[pd.DataFrame]:
    return [
        group.groupby(accountant_col)[["urgent", "backlog"]].sum()
        for accountant_col in ("before", "after")
    ]


@pytest.mark.parametrize("tables", ["sample", "awkward_source"])
def test_balances_urgent_filings_without_unnecessary_reassignments(
    spark, request, tables
):
    for _, group in run_rebalance(spark, request.getfixturevalue(tables)).groupby(
        "staff_grouping"
    ):
        before, after = compute_workloads(group)
        reassigned = group[group.before.notna() & (group.before != group.after)]
        assert list(after.index) == list(before.index)
        assert after.urgent.max() - after.urgent.min() <= 1
        min_moves = sum(
            max(b - a, 0) for b, a in zip(sorted(before.urgent), sorted(after.urgent))
        )
        assert reassigned.urgent.sum() == min_moves
        backlog_moves = reassigned[~reassigned.urgent]
        mean_backlog = after.backlog.mean()
        assert (after.backlog[backlog_moves.before] > mean_backlog - 1).all()
        assert (after.backlog[backlog_moves.after] < mean_backlog + 1).all()


def test_reduces_backlog_variance_in_every_group_with_few_reassignments(
    spark, large_sample
):
    companies = run_rebalance(spark, large_sample)
    assert (companies.before != companies.after).mean() < 0.2
    for _, group in companies.groupby("staff_grouping"):
        before, after = compute_workloads(group)
        assert after.backlog.std() < before.backlog.std()


def test_prefers_reassigning_one_large_client_and_excludes_helpers(spark, source):
    clients = [("Ana", 40), *[("Ana", 5)] * 8, ("ana ", 5), ("ana ", 5), ("Bo", 10)]
    rows = [
        make_snapshot_row(n, a_tl_name=accountant, sb_stock_l_3mos=backlog)
        for n, (accountant, backlog) in enumerate(clients)
    ]
    rows += [
        make_snapshot_row(n, a_tl_name="Cy", staff_grouping="ampoc 6")
        for n in range(20, 30)
    ]
    source.add("portfolio", [*rows, make_snapshot_row(30, a_tl_name="Cy")])
    plan_df = workload_rebalance(spark, source.path)
    assert collect_sorted_rows(plan_df.groupBy("action").count()) == [
        ("moves", 1),
        ("stays", 11),
        ("with_helper", 1),
    ]
    reassigned_df = plan_df.where("action = 'moves'")
    assert collect_sorted_rows(
        reassigned_df, "company_id", "from_accountant", "to_accountant", "reason"
    ) == [(0, "Ana", "Bo", "backlog")]


def test_companies_without_accountant_are_assigned_or_marked_unassigned(spark, source):
    clients = [("Ana", 30), ("Bo", 5), ("Bo", 5), (None, 20)]
    rows = [
        make_snapshot_row(n, a_tl_name=accountant, sb_stock_l_3mos=backlog)
        for n, (accountant, backlog) in enumerate(clients)
    ]
    source.add(
        "portfolio",
        [*rows, make_snapshot_row(9, a_tl_name=" ", staff_grouping="ampoc 2")],
    )
    changes_df = workload_rebalance(spark, source.path).where("action <> 'stays'")
    assert collect_sorted_rows(changes_df, "company_id", "action", "to_accountant") == [
        (3, "assigned", "Bo"),
        (9, "unassigned", " "),
    ]
