"""Rank each staff group's companies by urgency.

Companies are ordered by nearest open filing deadline, then by plan (monthly before yearly), then
by backlog descending. Company name and ID break any remaining ties, so the ranking is
deterministic for a given snapshot.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    format_string,
    get,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    sort_array,
    unix_date,
    when,
    xxhash64,
)

from duetide.config import EXTENSION_POLICIES, Settings
from duetide.functions import labels
from duetide.functions.dates import days_between, next_deadline
from duetide.functions.measures import reported_backlog
from duetide.operators.cleaning import STRING_FILL_VALUE
from duetide.operators.ranking import (
    first_per_group,
    add_row_number,
    add_group_and_global_row_numbers,
    top_n_per_group,
)
from duetide.plans.portfolio.extract import with_extension
from duetide.plans.portfolio.snapshot import company_id, served_today
from duetide.sources.tables import read_table

# Lower is more urgent. A company on both plans is treated as monthly.
PLAN_URGENCY = {
    labels.MONTHLY: 0,
    labels.BOTH_PLANS: 0,
    labels.YEARLY: 1,
    labels.NO_PLAN: 2,
}

LIST_COLUMNS = (
    "staff_grouping",
    "priority",
    "company_name",
    "company_id",
    "next_fye_to_file",
    "plan",
    "total_unreconciled",
)
GROUP = ("staff_grouping",)


def urgency_order() -> list[Column]:
    return [
        col("next_fye_to_file"),
        _plan_urgency(),
        desc("total_unreconciled"),
        col("company_name"),
        col("company_id"),
        col("plan"),
    ]


def rule_reason() -> Column:
    return format_string(
        "Filing due %s (days left: %d); plan: %s; unreconciled statements: %d.",
        col("next_fye_to_file").cast("string"),
        days_between("day", "next_fye_to_file"),
        "plan",
        "total_unreconciled",
    )


def select_ranking_inputs(portfolio: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the snapshot columns needed for ranking. The year end remains an unparsed string."""
    return portfolio.select(
        "day",
        "staff_grouping",
        coalesce("companyname", lit(STRING_FILL_VALUE)).alias("company_name"),
        company_id(),
        "next_fye_to_file",
        labels.plan_label().alias("plan"),
        reported_backlog().alias("total_unreconciled"),
        *extra_cols,
    )


def open_filings(
    ranking_inputs: DataFrame, subscriptions: DataFrame | None = None
) -> DataFrame:
    """Convert year ends to deadlines and keep the rows due on or after their snapshot date.

    If ``subscriptions`` is given, only companies with an active extension get an extended deadline.
    """
    if subscriptions is None:
        return _filter_open_filings(ranking_inputs, next_deadline())
    return _filter_open_filings(
        with_extension(ranking_inputs, subscriptions),
        next_deadline(col("has_extension")),
    )


def keep_best_per_company(filings: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Drop duplicates (e.g. from corrections), keeping each company's most urgent row per group."""
    return first_per_group(filings, ["company_id", *group_cols], urgency_order())


def top_companies(
    filings: DataFrame, group_cols: Sequence[str], top_n: int
) -> DataFrame:
    """Return the ``top_n`` most urgent companies per group, with their rank in ``priority``."""
    return top_n_per_group(
        keep_best_per_company(filings, group_cols),
        group_cols,
        urgency_order(),
        top_n,
        "priority",
    )


def prune_candidates(filings: DataFrame, top_n: int) -> DataFrame:
    """Prune most rows outside the top N for their day and group, without shuffling the input rows.

    Companies are hashed into buckets. The top rows of ``top_n`` buckets belong to distinct
    companies, so a row less urgent than all of them cannot be in the top N. The broadcast table
    holds one such score threshold per calendar day and configured staff group.
    """
    group_cols = ["day", *GROUP]
    bucket = pmod(xxhash64("company_id"), 4 * top_n).alias("heat")
    bucket_min_scores = filings.groupBy(*group_cols, bucket).agg(
        F.min(_urgency_score()).alias("score")
    )
    threshold = get(sort_array(collect_list("score")), top_n - 1)
    thresholds = bucket_min_scores.groupBy(*group_cols).agg(threshold.alias("bar"))
    with_threshold = filings.join(broadcast(thresholds), group_cols, "left")
    return with_threshold.where(isnull("bar") | (_urgency_score() <= col("bar"))).drop(
        "bar"
    )


def read_policy_subscriptions(
    spark: SparkSession, source: str, settings: Settings
) -> DataFrame | None:
    """Read the subscriptions table, or return None if the extension policy does not need it."""
    if settings.extension_policy == "always":
        return None
    return read_table(spark, source, "subscriptions")


def read_open_filings_today(
    spark: SparkSession, source: str, settings: Settings
) -> DataFrame:
    """Read today's filings eligible for ranking under the configured extension policy."""
    current_snapshot = served_today(read_table(spark, source, "portfolio"), settings)
    return open_filings(
        select_ranking_inputs(current_snapshot),
        read_policy_subscriptions(spark, source, settings),
    )


def priority_list(
    spark: SparkSession, source: str, settings: Settings | None = None
) -> DataFrame:
    """Return today's most urgent companies per staff group, with the reason for each rank."""
    settings = settings or Settings()
    top_ranked = top_companies(
        read_open_filings_today(spark, source, settings), GROUP, settings.list_length
    )
    return top_ranked.select(*LIST_COLUMNS, rule_reason().alias("priority_reason"))


def priority_list_flagged(
    spark: SparkSession, source: str, settings: Settings | None = None
) -> DataFrame:
    """Build priority lists where only companies with an active extension get two extra months."""
    settings = settings or Settings()
    filings = read_open_filings_today(
        spark, source, replace(settings, extension_policy="flagged")
    )
    top_ranked = top_companies(filings, GROUP, settings.list_length)
    return top_ranked.select(*LIST_COLUMNS, "has_extension")


def priority_ranking_full(
    spark: SparkSession, source: str, settings: Settings | None = None
) -> DataFrame:
    """Rank every company with an open deadline within its staff group and across the entity."""
    settings = settings or Settings()
    sort_cols = [*urgency_order(), col("staff_grouping")]
    companies = keep_best_per_company(
        read_open_filings_today(spark, source, settings), GROUP
    )
    ranked = add_group_and_global_row_numbers(
        companies, GROUP, sort_cols, "priority", "overall_priority"
    )
    days_left = days_between("day", "next_fye_to_file")
    return ranked.select(
        *LIST_COLUMNS, "overall_priority", days_left.alias("days_left")
    )


def extension_policy_impact(
    spark: SparkSession, source: str, settings: Settings | None = None
) -> DataFrame:
    """Report how the priority lists change if extended deadlines require an active extension."""
    settings = settings or Settings()
    ranking_inputs = select_ranking_inputs(
        served_today(read_table(spark, source, "portfolio"), settings)
    )
    flagged = with_extension(ranking_inputs, read_table(spark, source, "subscriptions"))
    per_policy = flagged.withColumn("policy", explode(lit(list(EXTENSION_POLICIES))))
    is_extended = (col("policy") == "always") | col("has_extension")
    group_cols = ["policy", *GROUP]
    companies = keep_best_per_company(
        _filter_open_filings(per_policy, next_deadline(is_extended)), group_cols
    )
    policy_aggs = [
        F.max(when(col("policy") == policy, col(column))).alias(f"{prefix}_{policy}")
        for policy in EXTENSION_POLICIES
        for prefix, column in (
            ("priority", "priority"),
            ("deadline", "next_fye_to_file"),
        )
    ]
    in_always_list = col("priority_always") <= settings.list_length
    in_flagged_list = col("priority_flagged") <= settings.list_length
    effect = (
        when(isnull("priority_flagged"), "overdue")
        .when(in_always_list & in_flagged_list, "stays")
        .when(in_flagged_list, "enters")
        .otherwise("leaves")
    )
    return (
        add_row_number(companies, group_cols, urgency_order(), "priority")
        .groupBy(*GROUP, "company_id")
        .agg(*policy_aggs)
        .where(in_always_list | in_flagged_list)
        .withColumn("effect", effect)
    )


def _plan_urgency() -> Column:
    return labels.translate(col("plan"), PLAN_URGENCY)


def _urgency_score() -> Column:
    """Encode deadline, plan and backlog as a score that is non-decreasing in ``urgency_order``."""
    deadline_and_plan = (
        unix_date("next_fye_to_file") * len(PLAN_URGENCY) + _plan_urgency()
    )
    backlog_limit = 2**32
    clamped_backlog = greatest(
        least("total_unreconciled", lit(backlog_limit - 1)), lit(0)
    )
    return deadline_and_plan * backlog_limit - clamped_backlog


def _filter_open_filings(ranking_inputs: DataFrame, deadline: Column) -> DataFrame:
    with_deadline = ranking_inputs.withColumn("next_fye_to_file", deadline)
    return with_deadline.where(col("next_fye_to_file") >= col("day"))
