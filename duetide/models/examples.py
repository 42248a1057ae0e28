"""Build point-in-time features and outcome labels for each company and forecast origin."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    bool_or,
    coalesce,
    col,
    datediff,
    explode,
    greatest,
    lit,
    min_by,
    when,
)

from duetide.functions import labels
from duetide.functions.dates import parse_date, utc_date
from duetide.functions.measures import backlog, total
from duetide.plans.portfolio.snapshot import company_days, company_timelines

HORIZON_DAYS = 28
LOOKBACK_DAYS = 28


def build_examples(portfolio: DataFrame, origins: Sequence[date]) -> DataFrame:
    """Return one row per ``company_id`` and ``origin`` day on which the company is in the snapshot.

    ``filed``, ``gave_notice`` and ``backlog_after`` are labels observed within the horizon.
    ``filed`` and ``backlog_after`` are null if the company is absent on the horizon's last day.
    All other columns use only data from on or before the origin.
    """
    return _states(portfolio, origins).join(
        _aggregate_origin_windows(portfolio, origins), ["company_id", "origin"]
    )


def _states(portfolio: DataFrame, origins: Sequence[date]) -> DataFrame:
    """Compute the features that need only the origin-day snapshots."""
    # If the next year end cannot be parsed, fall back to the last filed year end plus one year.
    year_end = coalesce(
        parse_date(col("next_fye_to_file")), add_months("last_filed_fye", 12)
    )
    last_activity = greatest(
        "r_max_createdat",
        "bsm_createdat",
        "transactiondate",
        "max_statement",
        "sb_max_trans_dt",
    )
    client_status = col("accounting_client_status")
    return company_days(
        portfolio.where(col("day").isin(list(origins))),
        _non_negative_count(total(["sb_stock_m_3mos", "xero_stock_m_3mos"])).alias(
            "old_backlog"
        ),
        _non_negative_count(col("doc_count")).alias("documents"),
        datediff("day", utc_date(last_activity)).alias("idle_days"),
        datediff("day", year_end).alias("days_since_year_end"),
        (col("dormant") | (client_status == "paused")).alias("resting"),
        (client_status == "onboarding").alias("onboarding"),
    ).withColumnRenamed("day", "origin")


def _aggregate_origin_windows(
    portfolio: DataFrame, origins: Sequence[date]
) -> DataFrame:
    """Aggregate backlog, filings and churn over each origin's lookback window and horizon."""
    start_date = min(origins) - timedelta(LOOKBACK_DAYS - 1)
    end_date = max(origins) + timedelta(HORIZON_DAYS)
    timelines = company_timelines(
        portfolio.where(col("day").between(start_date, end_date)),
        _non_negative_count(backlog()).alias("backlog"),
        col("last_filed_fye").alias("last_filed"),
        labels.is_churning().alias("leaving"),
    )
    offset = datediff("day", "origin")

    def value_at_offset(days: int, column: str) -> Column:
        return F.max(when(offset == days, col(column)))

    def is_in_window(origin: Column) -> Column:
        return datediff("day", origin).between(1 - LOOKBACK_DAYS, HORIZON_DAYS)

    past_backlog = when(offset <= 0, col("backlog"))
    filed_before = value_at_offset(0, "last_filed")
    filed_after = value_at_offset(HORIZON_DAYS, "last_filed")
    has_filed = filed_after.isNotNull() & (
        filed_before.isNull() | (filed_before < filed_after)
    )
    return (
        timelines.withColumn(
            "origin", explode(F.filter(lit(list(origins)), is_in_window))
        )
        .groupBy("company_id", "origin")
        .agg(
            *[
                value_at_offset(0, name).alias(name)
                for name in ("backlog", "last_filed", "leaving")
            ],
            F.min(past_backlog).alias("lowest_backlog"),
            F.max(past_backlog).alias("highest_backlog"),
            avg(past_backlog).alias("mean_backlog"),
            min_by(past_backlog, "day").alias("first_backlog"),
            F.max(when(offset <= 0, col("last_filed"))).alias("ever_filed"),
            when(F.max(offset) == HORIZON_DAYS, has_filed).alias("filed"),
            bool_or((offset > 0) & col("leaving")).alias("gave_notice"),
            value_at_offset(HORIZON_DAYS, "backlog").alias("backlog_after"),
        )
    )


def _non_negative_count(value: Column) -> Column:
    """Replace null and negative counts with 0."""
    return greatest(value, lit(0))
