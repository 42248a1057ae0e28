"""Tests for the classification rules, with a handwritten row per branch and edge case."""

from pyspark.sql import Column

from duetide.functions import labels
from tests.support import (
    make_timestamp,
    create_source_df,
    collect_sorted_rows,
    make_snapshot_row,
)

# Two months before 28 April is 28 February, 59 days earlier.
JUST_RECENT = make_timestamp(-59)
JUST_STALE = make_timestamp(-59, microseconds=-1)


def assert_labels(spark, rule: Column, cases: list[tuple[dict, object]]) -> None:
    df = create_source_df(
        spark,
        "portfolio",
        [make_snapshot_row(n, **overrides) for n, (overrides, _) in enumerate(cases)],
    )
    actual = collect_sorted_rows(df.select("companyid", rule.alias("label")))
    assert [(cases[n][0], label) for n, label in actual] == cases


def test_plan_label_requires_exact_tier_match(spark):
    plans = {
        "accounting-annual-filling": "Yearly",
        "accounting-payroll": "Monthly",
        "accounting-premium": "Monthly",
        "accounting-annual-filling,accounting-payroll": "Both Monthly and Yearly",
        "accounting-payroll,accounting-annual-filling": "Both Monthly and Yearly",
        "accounting-annual-filling, accounting-payroll": "None",
        "Accounting-Payroll": "None",
        None: "None",
    }
    assert_labels(
        spark,
        labels.plan_label(),
        [({"tier": tier}, plan) for tier, plan in plans.items()],
    )


def test_software_name_maps_null_to_default_and_unknown_to_null(spark):
    names = {
        "firmbooks": "Firmbooks",
        "xero (firm)": "Xero",
        "xero (client)": "Xero Client",
        None: "No Software",
        "Firmbooks": None,
    }
    cases = [({"accounting_software": code}, name) for code, name in names.items()]
    assert_labels(spark, labels.software_name(), cases)


def test_nominee_director_label_treats_null_as_no(spark):
    cases = [({"nd_cnt_active": 1}, "Yes"), ({"nd_cnt_active": 0}, "No"), ({}, "No")]
    assert_labels(spark, labels.nominee_director_label(), cases)


def test_scope_status_uses_first_matching_exclusion_rule(spark):
    cases = [
        (
            {"incorp_l_6mos": True, "dormant": True},
            "Recently Incorporated (3 Months ago)",
        ),
        ({"incorp_l_6mos": True, "companystatus": "Live"}, "Inscope"),
        ({"companystatus": "draft", "adhoc": True}, "Not Incorp / Pending Transfer"),
        ({"companystatus": "Draft"}, "Inscope"),
        (
            {"companystatus": "churn_process", "adhoc": True},
            "Adhoc (One Time) + Dormant",
        ),
        ({"companystatus": "STRIKNG_OFF"}, "SO + Churned"),
        ({"companystatus": "striking_off"}, "Inscope"),
        ({"companystatus": None}, "Inscope"),
    ]
    assert_labels(spark, labels.scope_status(), cases)


def test_active_label_requires_in_scope_company_with_recent_managed_ledger_activity(
    spark,
):
    firmbooks = {"accounting_software": "firmbooks"}
    xero = {"accounting_software": "xero"}
    cases = [
        (firmbooks | {"sb_max_trans_dt": JUST_RECENT}, "Active"),
        (firmbooks | {"sb_max_trans_dt": JUST_STALE}, "Not Active"),
        (firmbooks | {"bsm_createdat": make_timestamp(400)}, "Active"),
        (firmbooks | {"transactiondate": JUST_RECENT}, "Not Active"),
        (firmbooks | {"sb_max_trans_dt": JUST_RECENT, "dormant": True}, "Not Active"),
        (xero | {"max_statement": JUST_RECENT}, "Active"),
        (xero | {"sb_max_trans_dt": JUST_RECENT}, "Not Active"),
        (
            {"accounting_software": "Firmbooks", "r_max_createdat": JUST_RECENT},
            "Not Active",
        ),
        (
            {"accounting_software": "xero (client)", "r_max_createdat": JUST_RECENT},
            "Not Active",
        ),
        ({"r_max_createdat": JUST_RECENT}, "Not Active"),
    ]
    assert_labels(spark, labels.activity_label(), cases)


def test_breakdown_labels(spark):
    firmbooks = {"accounting_software": "firmbooks"}
    xero = {"accounting_software": "xero (firm)"}
    cases = [
        (
            firmbooks | {"sb_max_trans_dt": JUST_RECENT, "xero_stock_m_3mos": 4},
            "Active and up to date",
        ),
        (
            firmbooks | {"sb_max_trans_dt": JUST_RECENT, "sb_stock_m_3mos": 4},
            "Active not up to date",
        ),
        (firmbooks | {"r_max_createdat": JUST_RECENT}, "Active not up to date"),
        (
            xero | {"max_statement": JUST_RECENT, "xero_stock_m_3mos": 0},
            "Active and up to date",
        ),
        ({}, "No Accounting Software"),
        ({"accounting_software": "No Software Matched"}, "No Accounting Software"),
        ({"accounting_software": "Firmbooks"}, "With Accounting Software but no BT"),
        (xero | {"max_statement": JUST_STALE}, "With Accounting Software but no BT"),
        ({"accounting_software": "Xero"}, "Bank Transactin is Past 2 Months"),
        (
            firmbooks | {"sb_max_trans_dt": JUST_STALE},
            "Bank Transactin is Past 2 Months",
        ),
    ]
    assert_labels(spark, labels.breakdown(), cases)
