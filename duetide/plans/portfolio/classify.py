"""Label every row of the snapshot history, and assemble the full client view for today."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from duetide.config import Settings
from duetide.functions import labels
from duetide.functions.dates import utc_date
from duetide.functions.measures import AGE_BUCKETS, INBOX_COLUMNS
from duetide.operators.joins import skew_safe_left_join, salted_lookup_join
from duetide.operators.skew import find_hot_keys
from duetide.plans.portfolio.reconciliation import last_reconciliation, is_reconciled
from duetide.plans.portfolio.snapshot import accountant, company_id, served_today
from duetide.sources.tables import read_table

# Maps reported amounts to their snapshot columns. The accounting share is reported as "nonacc".
INVOICE_AMOUNTS = {
    "invoice_amount_re": "invoice_amount_re",
    "invoice_amount_re_nonacc": "invoice_amount_re_acc",
    "invoice_amount_ot": "invoice_amount_ot",
    "invoice_amount_ot_disc": "invoice_amount_ot_disc",
}

# Maps report column names to the snapshot's activity timestamp columns.
LATEST_ACTIVITY = {
    "latest_created_receipt_creation_dt": "r_max_createdat",
    "latest_bank_statement_bsm_creation_dt": "bsm_createdat",
    "latest_bank_transaction_sb_transaction_dt": "sb_max_trans_dt",
    "latest_reconciliation_sb_transaction_dt": "sb_max_recon_trans_dt",
    "latest_bank_transaction_xero_account_transaction": "transactiondate",
    "latest_bank_transaction_xero_ui_path": "max_statement",
}


def plan_software_labels(spark: SparkSession, source: str) -> DataFrame:
    """Label each snapshot row with its billing plan, software and nominee-director flag."""
    return _read_label_history(
        spark,
        source,
        labels.plan_label().alias("plan"),
        labels.software_name().alias("accounting_clients_software"),
        labels.nominee_director_label().alias("nd"),
    )


def company_scope_status(spark: SparkSession, source: str) -> DataFrame:
    """Label each snapshot row by whether the company is in scope for accounting work."""
    return _read_label_history(
        spark, source, labels.scope_status().alias("company_accounting_status")
    )


def company_activity(spark: SparkSession, source: str) -> DataFrame:
    """Label each snapshot row by whether it shows accounting activity in the prior two months."""
    return _read_label_history(
        spark,
        source,
        labels.recency_cutoff_date().alias("recent_from"),
        labels.activity_label().alias("active_or_not"),
    )


def activity_breakdowns(spark: SparkSession, source: str) -> DataFrame:
    """Label each snapshot row by whether an active company is up to date or why it is inactive."""
    return _read_label_history(spark, source, *_breakdowns())


def invoice_amounts_today(
    spark: SparkSession, source: str, settings: Settings | None = None
) -> DataFrame:
    """Populate invoice amounts on today's rows only, to avoid double counting over the history."""
    settings = settings or Settings()
    return _read_label_history(spark, source, *_amounts_on(settings.as_of))


def build_client_view(
    portfolio: DataFrame, registry: DataFrame, settings: Settings
) -> DataFrame:
    """Left join today's rows for served companies to their registry records and add all labels."""
    records = registry.where(col("entitycode") == settings.entity).drop("entitycode")
    snapshot = served_today(portfolio, settings)
    reconciliations = last_reconciliation(portfolio.where(is_reconciled()))
    enriched = salted_lookup_join(
        snapshot, reconciliations, ["uen"], find_hot_keys(snapshot, "uen"), scanned=True
    )
    return skew_safe_left_join(enriched, records, "companyid").select(
        "staff_grouping",
        "companyname",
        "companyid",
        coalesce("exemption", lit("No")).alias("exemption"),
        "reason_exemption",
        coalesce("is_core_client", lit("No")).alias("is_core_client"),
        "entity_code",
        "uen",
        col("companystatus").alias("status"),
        labels.plan_label().alias("plan"),
        "accounting_client_status",
        "createdat",
        "incorporation_date",
        "last_filed_fye",
        "next_fye_to_file",
        *_amounts_on(settings.as_of),
        *INBOX_COLUMNS,
        "doc_count",
        *AGE_BUCKETS,
        "sb_stock_l_3mos",
        "xero_stock_l_3mos",
        labels.nominee_director_label().alias("nd"),
        utc_date("cessation_date").alias("cessation_date"),
        "ptf_lead_name",
        accountant(),
        labels.software_name().alias("accounting_clients_software"),
        labels.scope_status().alias("company_accounting_status"),
        "accounting_software",
        "r_max_createdat",
        "bsm_createdat",
        "transactiondate",
        "max_statement",
        "sb_max_trans_dt",
        "sb_stock_m_3mos",
        "xero_stock_m_3mos",
        *[col(column).alias(name) for name, column in LATEST_ACTIVITY.items()],
        col("recon_xero").alias("latest_reconciliation_date_xero_xero_client"),
        labels.activity_label().alias("active_or_not"),
        *_breakdowns(),
    )


def portfolio_wide(
    spark: SparkSession, source: str, settings: Settings | None = None
) -> DataFrame:
    """Return the full client view: today's snapshot with registry fields and all labels."""
    settings = settings or Settings()
    portfolio = read_table(spark, source, "portfolio")
    return build_client_view(portfolio, read_table(spark, source, "registry"), settings)


def _read_label_history(
    spark: SparkSession, source: str, *columns: Column
) -> DataFrame:
    return read_table(spark, source, "portfolio").select(
        "day", company_id(), "loaded_at", *columns
    )


def _breakdowns() -> list[Column]:
    return [
        labels.active_breakdown().alias("active_category_breakdown"),
        labels.inactive_breakdown().alias("not_active_category_breakdown"),
    ]


def _amounts_on(day: date) -> list[Column]:
    is_target_day = col("day") == day
    return [
        when(is_target_day, col(column)).alias(name)
        for name, column in INVOICE_AMOUNTS.items()
    ]
