"""Measure to-do list effectiveness by comparing filing and backlog outcomes across cohorts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    unix_date,
    when,
)

from duetide.config import Settings
from duetide.functions.measures import backlog, or_zero
from duetide.plans.portfolio.snapshot import company_timelines, is_served
from duetide.plans.priority.lists import (
    prune_candidates,
    open_filings,
    read_policy_subscriptions,
    select_ranking_inputs,
    top_companies,
)
from duetide.sources.scratch import materialize
from duetide.sources.tables import read_table

FOLLOW_UP_DAYS = 7

_LIST_KEY = ["day", "staff_grouping"]


def priority_follow_up(
    spark: SparkSession,
    source: str,
    settings: Settings | None = None,
    days: int = FOLLOW_UP_DAYS,
) -> DataFrame:
    """Compare outcomes for listed and lower-ranked companies after ``days`` days.

    For a list of length N, the cohorts are ``listed`` (top N), ``runner_up`` (next N) and ``rest``.
    Only the first two need a rank, which avoids a full sort of each group.
    """
    settings = settings or Settings()
    portfolio = read_table(spark, source, "portfolio")
    list_length = settings.list_length
    snapshot_days = {
        day for (day,) in portfolio.select(unix_date("day")).distinct().collect()
    }
    has_later_snapshot = unix_date("day").isin(
        [day for day in snapshot_days if day + days in snapshot_days]
    )
    ranking_inputs = select_ranking_inputs(
        portfolio.where(is_served(settings) & has_later_snapshot)
    )
    filings = open_filings(
        ranking_inputs, read_policy_subscriptions(spark, source, settings)
    )
    top_ranked = top_companies(
        prune_candidates(filings, 2 * list_length), _LIST_KEY, 2 * list_length
    )
    ranks = materialize(
        top_ranked.select(*_LIST_KEY, "company_id", "priority"), "places"
    )
    cohort = (
        when(col("priority") <= list_length, "listed")
        .when(isnotnull("priority"), "runner_up")
        .otherwise("rest")
    )
    has_follow_up = isnotnull("later_backlog")
    later_filed = col("later_filed")
    has_filed = later_filed.isNotNull() & (
        isnull("filed") | (later_filed > col("filed"))
    )
    return (
        filings.select(*_LIST_KEY, "company_id")
        .distinct()
        .join(_with_later_state(portfolio, days), ["company_id", "day"])
        .join(ranks, [*_LIST_KEY, "company_id"], "left")
        .groupBy(*_LIST_KEY, cohort.alias("cohort"))
        .agg(
            count("*").alias("companies"),
            count_if(has_follow_up).alias("followed"),
            count_if(has_filed).alias("filed"),
            count_if(col("later_backlog") < col("backlog")).alias("reduced"),
            or_zero(F.sum(when(has_follow_up, col("backlog")))).alias("backlog_before"),
            or_zero(F.sum("later_backlog")).alias("backlog_after"),
        )
    )


def _with_later_state(portfolio: DataFrame, days: int) -> DataFrame:
    state_columns = [col("last_filed_fye").alias("filed"), backlog().alias("backlog")]
    follow_up_window = (
        Window.partitionBy("company_id")
        .orderBy(unix_date("day"))
        .rangeBetween(days, days)
    )
    later_columns = {
        f"later_{name}": F.max(name).over(follow_up_window)
        for name in ("filed", "backlog")
    }
    return company_timelines(portfolio, *state_columns).withColumns(later_columns)
