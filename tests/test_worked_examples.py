"""Small inputs with hand-calculated expected results, covering each rule's boundaries and ties.

All names, payloads and chat replies are synthetic test data.
"""

import json
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import date
from decimal import Decimal

import pytest

from duetide import Settings
from duetide.catalog import JOBS
from tests.support import (
    SourceDirectory,
    make_timestamp,
    make_batch_reply_row,
    day,
    make_reply_row,
    collect_sorted_rows,
    make_batch_request_row,
    make_snapshot_row,
    make_subscription_row,
    make_subscription_event,
    make_webhook_event,
)

GROUP, ENTITY = "ampoc 1", "FIRM_SG"
UP_TO_DATE = "Active and up to date"
NO_SOFTWARE = "No Accounting Software"
ACTIVE_COMPANY_FIELDS = {
    "accounting_software": "firmbooks",
    "sb_max_trans_dt": make_timestamp(-10),
}
JUNE_30 = date(2025, 6, 30)
AUGUST_30 = date(2025, 8, 30)
LATER_LOAD_FIELDS = {"loaded_at": make_timestamp(hours=9)}


class Example:
    """A job's input tables and expected output.

    The result is filtered by ``where`` and projected to ``columns`` (default: all) for comparison.
    """

    def __init__(self, expected, columns="", where="true", options=None, **tables):
        self.expected = expected
        self.columns = columns.split()
        self.where = where
        self.options, self.tables = options or {}, tables


def row(company: int, offset: int = 0, backlog: int | None = None, **values) -> dict:
    return make_snapshot_row(
        company, day=day(offset), sb_stock_l_3mos=backlog, **values
    )


def make_filing_due_row(
    company: int, year_end: str | None, offset: int = 0, **values
) -> dict:
    return row(company, offset, next_fye_to_file=year_end, **values)


def make_company_row(company: int, **values) -> dict:
    return {"companyid": company, "entitycode": ENTITY} | values


def make_subscription_period_row(
    subscription_id: int,
    start_offset: int | None,
    end_offset: int | None,
    company=1,
    **values,
) -> dict:
    start, end = (
        None if offset is None else day(offset) for offset in (start_offset, end_offset)
    )
    return make_subscription_row(
        subscription_id, company, start_date=start, end_date=end, **values
    )


def make_priority_list_reply(*names: str | None) -> str:
    return json.dumps({"priority_list": [{"company_name": name} for name in names]})


EXAMPLES = {
    "portfolio_wide": Example(
        portfolio=[
            row(1, uen="PENDING", invoice_amount_re_acc=4.0),
            row(2, uen=None, recon_24h=1),
            row(3, -2, uen="PENDING", recon_24h=1, entity_code="FIRM_HK"),
            row(3, -1, uen="PENDING", recon_24h=0),
        ],
        registry=[
            *2
            * [
                make_company_row(
                    1, exemption="Yes", cessation_date=make_timestamp(microseconds=-1)
                )
            ],
            make_company_row(1),
            make_company_row(2, entitycode="FIRM_HK", exemption="Yes"),
        ],
        columns="""companyid exemption cessation_date invoice_amount_re_nonacc
            latest_reconciliation_date_xero_xero_client""",
        expected=[
            (1, "No", None, 4.0, day(-2)),
            (1, "Yes", day(-1), 4.0, day(-2)),
            (1, "Yes", day(-1), 4.0, day(-2)),
            (2, "No", None, None, None),
        ],
    ),
    "invoice_amounts_today": Example(
        portfolio=[
            row(1, n, invoice_amount_re=0.0, invoice_amount_re_acc=-2.0)
            for n in (-1, 0, 1)
        ],
        columns="day invoice_amount_re invoice_amount_re_nonacc invoice_amount_ot",
        expected=[
            (day(-1), None, None, None),
            (day(0), 0.0, -2.0, None),
            (day(1), None, None, None),
        ],
    ),
    "extension_flags": Example(
        portfolio=[row(1), row(1), row(2, entity_code="FIRM_HK"), row(3, -1)],
        subscriptions=[
            *2 * [make_subscription_row(1, 1)],
            make_subscription_row(2, 1, original_status="Inactive"),
            make_subscription_row(3, 2, company_status=None),
            make_subscription_row(4, 3),
        ],
        expected=[(1, 2, True), (2, 0, False)],
    ),
    "filing_deadlines": Example(
        portfolio=[
            make_filing_due_row(1, "2023-08-31"),
            row(2),
            row(3),
            make_filing_due_row(3, "2024-02-30", **LATER_LOAD_FIELDS),
        ],
        subscriptions=[make_subscription_row(1, 2)],
        expected=[
            (1, date(2023, 8, 31), False, date(2024, 4, 29), date(2024, 2, 29)),
            (2, date(2024, 12, 31), True, AUGUST_30, AUGUST_30),
            (3, None, False, None, None),
        ],
    ),
    "snapshot_changes": Example(
        portfolio=[
            row(1, -3),
            row(1, -1, uen=""),
            row(1, tier="x"),
            row(1, uen="U", **LATER_LOAD_FIELDS),
        ],
        expected=[
            (1, day(-1), "uen", day(-3), None, ""),
            (1, day(0), "uen", day(-1), "", "U"),
        ],
    ),
    "snapshot_gaps": Example(
        portfolio=[
            *[row(1, n) for n in (-5, -2, -1)],
            row(1, -5, entity_code="X", **LATER_LOAD_FIELDS),
            row(2),
        ],
        expected=[(1, day(-4), day(-3), 2, "X")],
    ),
    "snapshot_null_profile": Example(
        portfolio=[
            *2 * [row(1, uen="  ", invoice_amount_re=float("nan"))],
            row(2, uen="\t", invoice_amount_re=0.0),
            row(3),
        ],
        where="column_name IN ('uen', 'invoice_amount_re')",
        expected=[
            (day(0), "invoice_amount_re", 4, 3, 0, 1, 0.75),
            (day(0), "uen", 4, 1, 2, 0, 0.25),
        ],
    ),
    "source_key_audit": Example(
        portfolio=[row(1), row(2), row(2), row(3), row(4, -1)],
        registry=[
            make_company_row(1),
            make_company_row(1),
            make_company_row(3, entitycode="FIRM_HK"),
            make_company_row(3),
            make_company_row(4),
        ],
        subscriptions=[
            make_subscription_row(1, 1),
            make_subscription_row(1, 1),
            make_subscription_row(2, 1),
            make_subscription_row(3, 1, type="accounting"),
        ],
        expected=[
            (1, 1, 2, 4, 3, 6, "fans_out"),
            (2, 2, 0, 0, 0, 2, "repeated"),
            (3, 1, 2, 0, 0, 1, "ok"),
            (4, 0, 1, 0, 0, 0, "not_in_snapshot"),
        ],
    ),
    "hidden_backlog": Example(
        portfolio=[row(1, 0, 5), row(2, 0, 1, sb_stock_m_3mos=2), row(3)],
        expected=[
            (day(0), GROUP, "firmbooks", 1, 3, 8, 5),
            (day(0), GROUP, "xero", 0, 0, 0, 0),
        ],
    ),
    "extension_policy_impact": Example(
        portfolio=[
            make_filing_due_row(1, "2024-09-30"),
            make_filing_due_row(2, "2024-10-15"),
            make_filing_due_row(3, "2024-11-30"),
            row(4),
        ],
        subscriptions=[make_subscription_row(1, 2), make_subscription_row(2, 3)],
        options={"settings": Settings(as_of=day(0), list_length=2)},
        columns="company_id priority_always priority_flagged deadline_flagged effect",
        expected=[
            (1, 1, None, None, "overdue"),
            (2, 2, 1, date(2025, 6, 15), "stays"),
            (4, 4, 2, JUNE_30, "enters"),
        ],
    ),
    "overdue_filings": Example(
        portfolio=[
            make_filing_due_row(1, None),
            make_filing_due_row(2, "", backlog=3),
            make_filing_due_row(3, "2024-08-27"),
            make_filing_due_row(4, "2024-08-28"),
        ],
        columns="company_id problem deadline days_overdue backlog queue_no",
        expected=[
            (1, "missing", None, None, 0, 3),
            (2, "unreadable", None, None, 3, 2),
            (3, "overdue", day(-1), 1, 0, 1),
        ],
    ),
    "deadline_calendar": Example(
        portfolio=[
            make_filing_due_row(1, "2024-08-28", backlog=2, tier="accounting-payroll"),
            make_filing_due_row(2, "2024-08-27"),
            make_filing_due_row(3, "2024-10-31"),
        ],
        expected=[
            (GROUP, date(2025, 4, 1), 1, 0, 0, 0, 2, 1),
            (GROUP, date(2025, 5, 1), 0, 0, 0, 0, 0, 1),
            (GROUP, date(2025, 6, 1), 0, 0, 0, 1, 0, 2),
        ],
    ),
    "accountant_workload": Example(
        portfolio=[
            make_filing_due_row(1, "2024-09-29", backlog=1),
            make_filing_due_row(3, "2024-09-28", backlog=2),
            make_filing_due_row(2, "2024-09-28", backlog=3),
            make_filing_due_row(4, "TBC"),
            make_filing_due_row(5, "2024-08-27", backlog=2, a_tl_name="Ana"),
        ],
        expected=[
            (GROUP, None, 4, 0, 2, 6, 1.5, 0.75, 2),
            (GROUP, "Ana", 1, 1, 0, 2, 2, 0.25, None),
        ],
    ),
    "activity_rollup": Example(
        portfolio=[
            row(1, 0, 3, staff_grouping=None, **ACTIVE_COMPANY_FIELDS),
            row(2, 0, 4, staff_grouping=None),
        ],
        columns="depth entity_code company_accounting_status breakdown active_companies backlog",
        expected=[
            (0, None, None, None, 1, 7),
            (1, ENTITY, None, None, 1, 7),
            (2, ENTITY, None, None, 1, 7),
            (3, ENTITY, "Inscope", None, 1, 7),
            (4, ENTITY, "Inscope", UP_TO_DATE, 1, 3),
            (4, ENTITY, "Inscope", NO_SOFTWARE, 0, 4),
        ],
    ),
    "activity_transitions": Example(
        portfolio=[
            *[row(1, n) for n in range(-28, -24)],
            row(1, -24, **ACTIVE_COMPANY_FIELDS),
            row(1, -22),
        ],
        expected=[
            (date(2025, 4, 1), NO_SOFTWARE, UP_TO_DATE, 1, 1, 0.25),
            (date(2025, 4, 1), NO_SOFTWARE, NO_SOFTWARE, 3, 1, 0.75),
        ],
    ),
    "activity_outlook": Example(
        portfolio=[
            *[row(1, n) for n in range(-49, 1)],
            row(2, -1),
            row(2, **ACTIVE_COMPANY_FIELDS),
        ],
        where="companies_expected > 0",
        expected=[
            (None, UP_TO_DATE, 1, pytest.approx(2 - 0.98**60)),
            (None, NO_SOFTWARE, 1, pytest.approx(0.98**60)),
        ],
    ),
    "document_aging": Example(
        portfolio=[
            row(1, l_1_month_bucket=1, m_12_months_bucket=1),
            row(2, l_1_month_bucket=2),
        ],
        where="waiting > 0 OR measure = 'receipts_in_inbox_dext'",
        expected=[
            (day(0), None, "l_1_month_bucket", "age", 3, 2, 0.75),
            (day(0), None, "m_12_months_bucket", "age", 1, 1, 0.25),
            (day(0), None, "receipts_in_inbox_dext", "inbox", 0, 0, None),
        ],
    ),
    "backlog_concentration": Example(
        portfolio=[row(3, 0, 6), row(2, 0, 2), row(1, 0, 2), row(4, 0, 0)],
        expected=[
            (1, ENTITY, 2, 2, 8, 0.8, True),
            (2, ENTITY, 2, 3, 10, 1.0, False),
            (3, ENTITY, 6, 1, 6, 0.6, True),
        ],
    ),
    "backlog_trend": Example(
        portfolio=[
            row(1, -7, 10, recon_24h=1),
            row(1, -6, 2, recon_24h=2),
            row(1, 0, 4),
            row(2),
        ],
        expected=[
            (None, day(-7), 10, 1, 10.0, 1, None),
            (None, day(-6), 2, 2, 6.0, 3, None),
            (None, day(0), 4, 0, 3.0, 2, -6),
        ],
    ),
    "backlog_spikes": Example(
        portfolio=[
            *[
                row(company, n, 4 + 2 * (n % 2))
                for company in (1, 2)
                for n in range(-28, -14)
            ],
            *[row(3, n, 0) for n in range(-29, -15)],
            *[row(1, 0, 35), row(2, 0, 34), row(3, 0, 999)],
        ],
        expected=[(1, day(0), 35, 5.0, 14)],
    ),
    "revenue_at_risk": Example(
        portfolio=[
            row(
                1,
                invoice_amount_re=30.0,
                invoice_amount_ot=5.0,
                **ACTIVE_COMPANY_FIELDS,
            ),
            row(2, invoice_amount_re=10.0, invoice_amount_ot_disc=-1.0),
            row(3, invoice_amount_re=float("nan")),
        ],
        registry=[
            *[make_company_row(n, is_core_client="Yes") for n in (1, 1, 2)],
            make_company_row(2),
            make_company_row(3),
        ],
        expected=[
            (ENTITY, "None", False, 1, 0, 0, 0, 0, None),
            (ENTITY, "None", True, 2, 40, 0, 6, 10, 0.25),
        ],
    ),
    "recurring_revenue_bridge": Example(
        portfolio=[
            *[
                row(n, -28, invoice_amount_re=fee)
                for n, fee in {1: 10, 2: 20, 3: 8}.items()
            ],
            row(1, -5, invoice_amount_re=99),
            *[row(n, invoice_amount_re=fee) for n, fee in {1: 11, 2: 18, 4: 4}.items()],
        ],
        expected=[(ENTITY, date(2025, 4, 1), 38, 4, -8, 1, -2, 33)],
    ),
    "ceased_but_billed": Example(
        registry=[
            *[
                make_company_row(1, cessation_date=make_timestamp(n, hours=23))
                for n in (-9, -3)
            ],
            *[
                make_company_row(2, cessation_date=make_timestamp(-9)),
                make_company_row(2),
            ],
        ],
        subscriptions=[
            *[
                make_subscription_period_row(1, -3, 0),
                make_subscription_period_row(1, -3, 0),
                make_subscription_period_row(2, 0, None),
            ],
            *[
                make_subscription_period_row(3, None, None),
                make_subscription_period_row(4, -9, -1),
                make_subscription_period_row(5, -9, None, company=2),
            ],
        ],
        columns="subscription_id ceased_on days_since started_after",
        expected=[(1, day(-3), 3, False), (2, day(-3), 3, True)],
    ),
    "plan_subscription_mismatch": Example(
        portfolio=[row(1, tier=" Payroll ,,annual,annual")],
        subscriptions=[
            make_subscription_period_row(
                n, -5, end_offset, type="accounting", internalname=name
            )
            for n, (name, end_offset) in enumerate(
                {"payroll": 0, "annual": -1, "Premium": None}.items()
            )
        ],
        expected=[(1, "annual", "tier_only"), (1, "premium", "subscription_only")],
    ),
    "subscription_coverage": Example(
        subscriptions=[
            *[
                make_subscription_period_row(1, -20, -10),
                make_subscription_period_row(2, -19, -18),
                make_subscription_period_row(3, -9, -8),
                make_subscription_period_row(3, -9, -8),
            ],
            *[
                make_subscription_period_row(4, -6, None),
                make_subscription_period_row(5, -7, -8),
                make_subscription_period_row(6, None, 0),
            ],
        ],
        columns="covered_from covered_to terms lapse_days",
        expected=[(day(-20), day(-8), 3, None), (day(-6), day(0), 1, 1)],
    ),
    "subscription_renewal_chains": Example(
        subscriptions=[
            make_subscription_row(
                n, 1, renewal_of=previous_id, amount=None if n == 2 else Decimal(n)
            )
            for n, previous_id in {1: None, 2: 1, 3: 2, 4: 99, 5: 5, 6: 5}.items()
        ],
        expected=[
            (1, "complete", 1, 0, 1),
            (2, "complete", 1, 1, 1),
            (3, "complete", 1, 2, 4),
            (4, "broken", 4, 0, 4),
            (5, "loop", None, None, None),
            (6, "loop", None, None, None),
        ],
    ),
    "inactive_spells": Example(
        portfolio=[
            *[row(1, n) for n in (-9, -5, -3, 0)],
            row(1, -4, **ACTIVE_COMPANY_FIELDS),
            row(1, -2, adhoc=True),
        ],
        expected=[
            (1, day(-9), day(-5), 2, NO_SOFTWARE, "reactivated"),
            (1, day(-3), day(-3), 1, NO_SOFTWARE, "left_scope"),
            (1, day(0), day(0), 1, NO_SOFTWARE, "open"),
        ],
    ),
    "reconciliation_as_of": Example(
        portfolio=[
            *[row(1, n, uen="") for n in (-3, 0)],
            row(2, -2, uen="", recon_24h=1),
            row(3, recon_24h=1),
        ],
        expected=[
            (1, day(-3), "", None, None),
            (1, day(0), "", day(-2), 2),
            (2, day(-2), "", day(-2), 0),
            (3, day(0), None, None, None),
        ],
    ),
    "filing_timeliness": Example(
        portfolio=[
            *[row(1, n, last_filed_fye=date(2023, 8, 31)) for n in (-31, -1)],
            *[row(1, -30), row(1, last_filed_fye=date(2024, 8, 31))],
        ],
        expected=[(1, date(2024, 8, 31), day(0), None, day(0), 0, 2)],
    ),
    "priority_turnover": Example(
        portfolio=[
            row(2, -3),
            row(2, -1),
            row(3, -1),
            row(4, -1),
            row(1),
            row(2),
            row(4),
        ],
        expected=[
            (day(0), GROUP, 1, 1, None, "entered", 1),
            (day(0), GROUP, 2, 2, 1, "down", 2),
            (day(0), GROUP, 3, None, 2, "left", 0),
            (day(0), GROUP, 4, 3, 3, "same", 2),
        ],
    ),
    "priority_follow_up": Example(
        portfolio=[
            *[row(n, -7, 5) for n in (1, 1, 2, 3, 4)],
            row(1, 0, 4, last_filed_fye=date(2024, 12, 31), entity_code="FIRM_HK"),
            *[row(3, 0, 0), row(3, 0, 5, **LATER_LOAD_FIELDS), row(2, -1, 0)],
        ],
        options={"settings": Settings(list_length=1)},
        expected=[
            (day(-7), GROUP, "listed", 1, 1, 1, 1, 5, 4),
            (day(-7), GROUP, "rest", 2, 1, 0, 0, 5, 5),
            (day(-7), GROUP, "runner_up", 1, 0, 0, 0, 0, 0),
        ],
    ),
    "core_client_as_of": Example(
        portfolio=[row(1, n) for n in (-2, -1, 0)],
        registry_events=[
            make_webhook_event(
                1, 1, '{"is_core_client": "No"}', modified_at=make_timestamp(-2)
            ),
            make_webhook_event(
                2, 1, '{"is_core_client": "yes"}', modified_at=make_timestamp(-2)
            ),
            make_webhook_event(
                3, 1, '{"exemption": "No"}', modified_at=make_timestamp(-2, hours=1)
            ),
            make_webhook_event(
                4,
                1,
                None,
                event_kind="delete",
                modified_at=make_timestamp(microseconds=-1),
            ),
        ],
        columns="day event_id is_core_client",
        expected=[(day(-2), None, "No"), (day(-1), 2, "yes"), (day(0), 4, "No")],
    ),
    "registry_drift": Example(
        registry=[
            *2
            * [
                make_company_row(
                    1,
                    exemption="",
                    is_core_client="Yes",
                    cessation_date=make_timestamp(hours=23),
                )
            ],
            *[
                make_company_row(1),
                make_company_row(2),
                make_company_row(3),
                make_company_row(3, exemption="No"),
            ],
        ],
        registry_events=[
            make_webhook_event(1, 1, '{"is_core_client": "Yes"}'),
            *[
                make_webhook_event(1 + n, n, None, event_kind="delete")
                for n in (1, 2, 5)
            ],
            make_webhook_event(
                7, 1, '{"exemption": null, "cessation_date": "2025-04-28"}'
            ),
            *[make_webhook_event(8, 3, "{"), make_webhook_event(9, 4, "{}")],
        ],
        columns="companyid field_name registry_value replayed_value finding",
        expected=[
            (1, "cessation_date", None, "2025-04-28", "differs"),
            (1, "exemption", "", None, "differs"),
            (1, "is_core_client", "Yes", None, "never_set"),
            (2, None, None, None, "deleted"),
            (3, None, None, None, "registry_only"),
            (4, None, None, None, "events_only"),
        ],
    ),
    "onboarding_cohorts": Example(
        portfolio=[
            *[row(9, -8), row(4, companystatus="Live")],
            *[
                row(1, -7, companystatus="draft"),
                row(1, -4, r_max_createdat=make_timestamp(-4)),
            ],
            row(2, -1, r_max_createdat=make_timestamp(-1, microseconds=-1)),
        ],
        expected=[(day(-7), 2, 2, 1, 1.5), (day(0), 1, 0, 0, None)],
    ),
    "reply_name_resolution": Example(
        portfolio=[
            *[row(1), row(1), row(2), row(5, companyname="company-2")],
            *[row(3, staff_grouping="ampoc 2"), row(4, -1)],
        ],
        replies=[
            make_reply_row(
                1,
                make_priority_list_reply(
                    "Company 1.", "COMPANY 2", "COMPANY 3", "COMPANY 4"
                ),
            )
        ],
        columns="entry_no candidates outcome company_id",
        expected=[
            (1, 1, "unique", 1),
            (2, 2, "ambiguous", None),
            (3, 0, "elsewhere", None),
            (4, 0, "unknown", None),
        ],
    ),
    "reply_rule_audit": Example(
        portfolio=[row(n) for n in (1, 2, 3, 4)],
        replies=[
            make_reply_row(
                1,
                make_priority_list_reply(
                    "company 3", "COMPANY 2", None, "NOBODY", "NOBODY"
                ),
            ),
            make_reply_row(2, make_priority_list_reply("COMPANY 1"), day=day(-1)),
            make_reply_row(3, "{}"),
        ],
        expected=[(1, 5, 4, 2, 1, 3, 0.5), (2, 1, 0, 0, 0, 1, None)],
    ),
    "reply_consensus": Example(
        replies=[
            *2 * [make_reply_row(1, make_priority_list_reply("B", "a", "b"))],
            make_reply_row(
                2, make_priority_list_reply("A", "B", *7 * ["..."], "C", "D")
            ),
            make_reply_row(3, make_priority_list_reply(None)),
        ],
        columns="place name_key points votes agreement",
        expected=[(1, "a", 19, 2, 1.0), (2, "b", 19, 2, 1.0), (3, "c", 1, 1, 0.5)],
    ),
    "reply_name_repair": Example(
        portfolio=[
            row(n, companyname=f"HARBOUR {word}")
            for n, word in enumerate(["TEA", "SEA", "SEA"])
        ],
        replies=[
            make_reply_row(
                1,
                make_priority_list_reply(
                    "HARBOUR PEA", "Harbor Teas", "HARBOUR TEA", "HARBOUR XYZ"
                ),
            )
        ],
        expected=[
            ("harborteas", "harbourtea", 2, 0),
            ("harbourpea", "harboursea", 1, 1),
        ],
    ),
    "confusable_names": Example(
        portfolio=[
            row(n, companyname=f"HARBOUR {word}")
            for n, word in enumerate(["TEA", "SEA", "sea"])
        ],
        columns="name_key_a name_key_b distance companies_a companies_b",
        expected=[
            ("harboursea", "harboursea", 0, 2, 2),
            ("harboursea", "harbourtea", 1, 2, 1),
        ],
    ),
    "company_identity_clusters": Example(
        portfolio=[
            *[row(3, uen="U-1"), row(2, -1, uen="u1"), row(1, companyname="company 2")],
            *[row(4, uen="Pending"), row(5, uen="PENDING", companyname="U1")],
        ],
        expected=[(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1), (5, 5, 1)],
    ),
    "batch_reply_store": Example(
        prompt_batches=[
            make_batch_request_row(1, 1),
            make_batch_request_row(1, 1),
            make_batch_request_row(1, 2),
            make_batch_request_row(2, 3),
            make_batch_request_row(3, 4),
        ],
        batch_replies=[
            *[
                make_batch_reply_row(1, 1, make_priority_list_reply()),
                *2 * [make_batch_reply_row(2, 1, "``` { } ```")],
            ],
            *[
                make_batch_reply_row(3, 1, "Sorry"),
                make_batch_reply_row(4, 2, "[]"),
                make_batch_reply_row(5, 2, None),
            ],
            make_batch_reply_row(6, 4, "{}"),
        ],
        columns="batch_no companies attempts status reply_id reply",
        expected=[
            (1, 2, 3, "answered", 2, "``` { } ```"),
            (2, 1, 2, "unusable", 5, None),
            (3, 1, 0, "missing", None, None),
            (4, 0, 1, "unasked", 6, "{}"),
        ],
    ),
    "stream_priority_list": Example(
        portfolio=[
            row(1),
            row(1, staff_grouping="ampoc 9", **LATER_LOAD_FIELDS),
            row(2),
            row(3, -1, **LATER_LOAD_FIELDS),
        ],
        expected=[(day(0), GROUP, 1, "COMPANY 2", 2, AUGUST_30, "None", 0)],
    ),
    "stream_extension_state": Example(
        subscriptions=[
            make_subscription_row(1, 1),
            make_subscription_row(2, 2),
            make_subscription_row(3, 3),
        ],
        subscription_events=[
            make_subscription_event(1, 1, 1, event_kind="delete"),
            make_subscription_event(2, 2, 3, updated_at=make_timestamp(1)),
            make_subscription_event(
                3, 3, 3, event_kind="delete", updated_at=make_timestamp(-1)
            ),
        ],
        expected=[(3, 2, make_timestamp(1))],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory) -> Iterator[dict[str, Future]]:
    """Run the selected examples concurrently, since a single small job leaves most cores idle."""

    def run_example(name: str, source: SourceDirectory) -> list[tuple]:
        example = EXAMPLES[name]
        for table, rows in example.tables.items():
            source.add(table, rows)
        result_df = JOBS[name](spark.newSession(), source.path, **example.options)
        return collect_sorted_rows(result_df.where(example.where), *example.columns)

    selected_tests = request.session.items
    names = [
        test.callspec.params["name"]
        for test in selected_tests
        if test.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(
                run_example, name, SourceDirectory(tmp_path_factory.mktemp(name))
            )
            for name in names
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_returns_expected_rows(results, name):
    assert results[name].result() == EXAMPLES[name].expected
