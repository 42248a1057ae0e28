"""Predicates on billing terms in the subscriptions table and its change feed."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import col, isnull

# Statuses that mark a term or its company as ended.
ENDED_TERM_STATUSES = ("discontinued", "inactive")
ENDED_COMPANY_STATUSES = ("churn", "archived", "striked_off")

# The service line and service that identify a filing extension.
EXTENSION_LINE = "corporate_secretary"
EXTENSION_SERVICE = "extension_of_time_agm"


def is_live() -> Column:
    """Check that neither the term nor its company has ended. Null statuses never pass a filter."""
    term_ended = col("original_status").isin(*ENDED_TERM_STATUSES)
    company_ended = col("company_status").isin(*ENDED_COMPANY_STATUSES)
    return ~term_ended & ~company_ended


def is_live_extension() -> Column:
    """Check whether the term is a live filing extension, regardless of its dates."""
    return (
        (col("type") == EXTENSION_LINE)
        & (col("internalname") == EXTENSION_SERVICE)
        & is_live()
    )


def is_in_effect(as_of: date) -> Column:
    """Check whether the term is live and its date range (inclusive) covers ``as_of``."""
    not_expired = isnull("end_date") | (col("end_date") >= as_of)
    return is_live() & (col("start_date") <= as_of) & not_expired
