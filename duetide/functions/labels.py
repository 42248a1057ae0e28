"""Classify a snapshot row: billing plan, software, scope and bookkeeping activity.

Codes are matched exactly unless a rule lowercases them, and nulls never match. Codes and labels,
including misspellings, mirror those used in the warehouse and its reports.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    greatest,
    isnull,
    lit,
    lower,
    when,
)

from duetide.functions.dates import utc_midnight

# Billing plans and the mapping from booked tier to plan.
MONTHLY = "Monthly"
YEARLY = "Yearly"
BOTH_PLANS = "Both Monthly and Yearly"
NO_PLAN = "None"
PLAN_OF_TIER = {
    "accounting-annual-filling": YEARLY,
    "accounting-payroll": MONTHLY,
    "accounting-premium": MONTHLY,
    "accounting-annual-filling,accounting-payroll": BOTH_PLANS,
    "accounting-payroll,accounting-annual-filling": BOTH_PLANS,
}

# Software codes and their display names. The firm has no access to client-owned Xero accounts.
IN_HOUSE_LEDGER = "firmbooks"
MANAGED_XERO = ("xero", "xero (firm)")
UNMATCHED_SOFTWARE = "no software matched"
SOFTWARE_NAMES = {
    "firmbooks": "Firmbooks",
    "xero (client)": "Xero Client",
    "xero": "Xero",
    "xero (firm)": "Xero",
    "no software matched": "No Software",
}

# Company lifecycle statuses: live, onboarding and churning.
LIVE_STATUS = "live"
PENDING_STATUSES = (
    "processing_incorp_transfer",
    "live_post_incorporation",
    "paid_and_awaiting_company_detail",
    "draft",
    "processing_by_firm",
    "processing_by_companies_house",
    "referred_to_acra",
    "paid_and_incomplete",
)
CHURNING_STATUSES = (
    "striking_off_requested",
    "strikng_off",
    "churn_requested",
    "churn_process",
)

# Scope labels.
RECENTLY_INCORPORATED = "Recently Incorporated (3 Months ago)"
PENDING = "Not Incorp / Pending Transfer"
AD_HOC_OR_DORMANT = "Adhoc (One Time) + Dormant"
CHURNING = "SO + Churned"
IN_SCOPE = "Inscope"

# Activity labels and their breakdowns.
ACTIVE = "Active"
NOT_ACTIVE = "Not Active"
UP_TO_DATE = "Active and up to date"
NOT_UP_TO_DATE = "Active not up to date"
NO_SOFTWARE = "No Accounting Software"
NO_BANK_FEED = "With Accounting Software but no BT"
STALE_BANK_FEED = "Bank Transactin is Past 2 Months"
ACTIVE_BREAKDOWNS = (UP_TO_DATE, NOT_UP_TO_DATE)
BREAKDOWNS = (*ACTIVE_BREAKDOWNS, NO_SOFTWARE, NO_BANK_FEED, STALE_BANK_FEED)

RECENT_MONTHS = 2


def translate(code: Column, mapping: Mapping[str, object]) -> Column:
    """Look up ``code`` in a small static mapping, returning null if there is no match."""
    (first_key, first_value), *remaining_items = mapping.items()
    case_expr = when(code == first_key, first_value)
    for key, value in remaining_items:
        case_expr = case_expr.when(code == key, value)
    return case_expr


def plan_label() -> Column:
    return translate(col("tier"), PLAN_OF_TIER).otherwise(NO_PLAN)


def software_name() -> Column:
    """Return the ledger's display name: "No Software" for a null code, null for an unknown code."""
    return translate(_software_code(), SOFTWARE_NAMES)


def nominee_director_label() -> Column:
    return when(col("nd_cnt_active") > 0, "Yes").otherwise("No")


def is_churning() -> Column:
    """Check whether the client has given notice or is being struck off. Never null."""
    return lower("companystatus").isin(*CHURNING_STATUSES).eqNullSafe(True)


def scope_status() -> Column:
    """Return the first matching reason the company needs no accounting work, or ``IN_SCOPE``."""
    status = col("companystatus")
    return (
        when(col("incorp_l_6mos") & (status == LIVE_STATUS), RECENTLY_INCORPORATED)
        .when(status.isin(*PENDING_STATUSES), PENDING)
        .when(col("dormant") | col("adhoc"), AD_HOC_OR_DORMANT)
        .when(is_churning(), CHURNING)
        .otherwise(IN_SCOPE)
    )


def recency_cutoff_date() -> Column:
    """Return the earliest date considered recent, relative to the row's snapshot date."""
    return add_months("day", -RECENT_MONTHS)


def is_active() -> Column:
    """Check whether the company is active. Never null.

    An active company is in scope, uses a firm-managed ledger and has recent bank data or uploads.
    """
    last_activity_ts = greatest(
        _latest_bank_data_timestamp(), "r_max_createdat", "bsm_createdat"
    )
    return (
        _software_code().isin(IN_HOUSE_LEDGER, *MANAGED_XERO)
        & _is_recent(last_activity_ts)
        & (scope_status() == IN_SCOPE)
    )


def activity_label() -> Column:
    return when(is_active(), ACTIVE).otherwise(NOT_ACTIVE)


def active_breakdown() -> Column:
    """Label an active company as up to date or not; null for an inactive company."""
    return when(is_active(), _up_to_date_label())


def inactive_breakdown() -> Column:
    """Return the reason a company is inactive, or null if it is active."""
    return when(is_active(), None).otherwise(_inactivity_reason())


def breakdown() -> Column:
    """Return the label from ``BREAKDOWNS`` that applies to the row."""
    return active_breakdown().otherwise(_inactivity_reason())


def _software_code() -> Column:
    return coalesce("accounting_software", lit(UNMATCHED_SOFTWARE))


def _select_by_ledger(in_house_value: Column, xero_value: Column) -> Column:
    return when(_software_code() == IN_HOUSE_LEDGER, in_house_value).otherwise(
        xero_value
    )


def _latest_bank_data_timestamp() -> Column:
    return _select_by_ledger(
        col("sb_max_trans_dt"), greatest("transactiondate", "max_statement")
    )


def _is_recent(timestamp: Column) -> Column:
    return (timestamp >= utc_midnight(recency_cutoff_date())).eqNullSafe(True)


def _up_to_date_label() -> Column:
    aged_backlog = _select_by_ledger(col("sb_stock_m_3mos"), col("xero_stock_m_3mos"))
    is_up_to_date = _is_recent(_latest_bank_data_timestamp()) & (
        coalesce(aged_backlog, lit(0)) == 0
    )
    return when(is_up_to_date, UP_TO_DATE).otherwise(NOT_UP_TO_DATE)


def _inactivity_reason() -> Column:
    software_lower = lower(_software_code())
    in_house_feed_missing = isnull("sb_max_trans_dt") & (
        software_lower == IN_HOUSE_LEDGER
    )
    xero_feed_missing = isnull("transactiondate") & _software_code().isin(*MANAGED_XERO)
    return (
        when(software_lower == UNMATCHED_SOFTWARE, NO_SOFTWARE)
        .when(in_house_feed_missing | xero_feed_missing, NO_BANK_FEED)
        .otherwise(STALE_BANK_FEED)
    )
