"""Count and amount measures for snapshot rows, including null handling."""

from collections.abc import Iterable
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, nanvl

# Unreconciled statement counts per ledger: (under three months old, over three months old).
BACKLOG_COLUMNS_BY_LEDGER = {
    "firmbooks": ("sb_stock_l_3mos", "sb_stock_m_3mos"),
    "xero": ("xero_stock_l_3mos", "xero_stock_m_3mos"),
}
LEDGER_BACKLOG_COLUMNS = tuple(
    column for pair in BACKLOG_COLUMNS_BY_LEDGER.values() for column in pair
)

# Pending document counts by age bucket, and pending receipt counts by inbox.
AGE_BUCKETS = (
    "l_1_month_bucket",
    "b_1_3_months_bucket",
    "b_3_6_months_bucker",
    "b_6_12_months_bucket",
    "m_12_months_bucket",
)
INBOX_COLUMNS = (
    "receipts_in_inbox_coding_engine",
    "receipts_in_inbox_dext",
    "receipts_in_inbox_hubdoc",
)


def or_zero(count: Column | str) -> Column:
    return coalesce(count, lit(0))


def total(columns: Iterable[Column | str]) -> Column:
    """Sum ``columns`` row-wise, treating nulls as 0."""
    return reduce(add, map(or_zero, columns))


def amount_or_zero(col_name: str) -> Column:
    """Replace null and NaN with 0 in a monetary column."""
    return or_zero(nanvl(col_name, lit(0.0)))


def backlog() -> Column:
    """Return the row's total number of unreconciled statements."""
    return total(LEDGER_BACKLOG_COLUMNS)


def reported_stock(ledger: str) -> Column:
    """Return a ledger's backlog as reported in the extract; null if either count is null."""
    recent_col, aged_col = BACKLOG_COLUMNS_BY_LEDGER[ledger]
    return col(recent_col) + col(aged_col)


def reported_backlog() -> Column:
    """Return the backlog used for ranking. A ledger with any null count contributes 0."""
    return total(map(reported_stock, BACKLOG_COLUMNS_BY_LEDGER))
