"""Reconcile subscriptions with the registry and the snapshot, and track coverage and renewals."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    date_from_unix_date,
    every,
    explode,
    lag,
    lit,
    lower,
    split,
    trim,
    unix_date,
    when,
)

from duetide.config import Settings
from duetide.functions import terms
from duetide.functions.dates import days_between, utc_date
from duetide.functions.measures import or_zero
from duetide.operators.graphs import trace_to_roots
from duetide.operators.joins import lookup_join, salted_lookup_join
from duetide.operators.skew import find_hot_keys
from duetide.operators.timelines import merge_intervals
from duetide.plans.portfolio.snapshot import companies_on, company_id
from duetide.sources.tables import read_table

ACCOUNTING_LINE = "accounting"


def ceased_but_billed(
    spark: SparkSession, source: str, settings: Settings | None = None
) -> DataFrame:
    """Return active subscriptions of companies marked as ceased in all their registry records."""
    settings = settings or Settings()
    ceased_on = utc_date("cessation_date")
    ceased_companies = (
        read_table(spark, source, "registry")
        .groupBy(company_id())
        .agg(when(every(ceased_on.isNotNull()), F.max(ceased_on)).alias("ceased_on"))
        .where(col("ceased_on") <= settings.as_of)
    )
    active_subscriptions = _read_subscriptions(spark, source).where(
        terms.is_in_effect(settings.as_of)
    )
    hot_keys = find_hot_keys(active_subscriptions, "company_id")
    joined_df = salted_lookup_join(
        active_subscriptions,
        ceased_companies,
        ["company_id"],
        hot_keys,
        "inner",
        scanned=True,
    )
    billed_df = joined_df.select(
        "subscription_id",
        "company_id",
        "internalname",
        "amount",
        "ceased_on",
        days_between("ceased_on", lit(settings.as_of)).alias("days_since"),
        (col("start_date") > col("ceased_on")).alias("started_after"),
    )
    return billed_df.distinct()


def plan_subscription_mismatch(
    spark: SparkSession, source: str, settings: Settings | None = None
) -> DataFrame:
    """Return accounting services in a company's tier or its active subscriptions, but not both."""
    settings = settings or Settings()
    portfolio = read_table(spark, source, "portfolio")
    companies = companies_on(portfolio, settings.as_of, "tier")
    tier_services = companies.select(
        "company_id",
        explode(split("tier", ",")).alias("service"),
        _side_column("tier_only"),
    )
    active_subscriptions = _read_subscriptions(spark, source).where(
        (col("type") == ACCOUNTING_LINE) & terms.is_in_effect(settings.as_of)
    )
    subscribed_services = active_subscriptions.select(
        "company_id",
        col("internalname").alias("service"),
        _side_column("subscription_only"),
    )
    mismatches = (
        tier_services.unionByName(subscribed_services)
        .groupBy("company_id", lower(trim("service")).alias("service"))
        .agg(F.min("side").alias("side"), F.max("side").alias("other_side"))
        .where((col("service") != "") & (col("side") == col("other_side")))
        .drop("other_side")
    )
    return lookup_join(
        mismatches, companies.select("company_id"), ["company_id"], "left_semi"
    )


def subscription_coverage(
    spark: SparkSession, source: str, settings: Settings | None = None
) -> DataFrame:
    """Return continuous coverage periods per company and service line, and the gaps between them.

    Terms with the same start date are pre-aggregated, so even a hot key such as a reseller has at
    most one row per calendar day.
    """
    settings = settings or Settings()
    keys = ["company_id", "type"]
    intervals = _read_subscriptions(spark, source).select(
        "subscription_id",
        *keys,
        unix_date("start_date").alias("start"),
        unix_date(coalesce("end_date", lit(settings.as_of))).alias("end"),
    )
    intervals_by_start = (
        intervals.where(col("start") <= col("end"))
        .groupBy(*keys, "start")
        .agg(
            F.max("end").alias("end"), count_distinct("subscription_id").alias("terms")
        )
    )
    previous_end = lag("end").over(Window.partitionBy(*keys).orderBy("start"))
    return merge_intervals(
        intervals_by_start, keys, "start", "end", reach=1, sums=["terms"]
    ).select(
        *keys,
        date_from_unix_date("start").alias("covered_from"),
        date_from_unix_date("end").alias("covered_to"),
        "terms",
        (col("start") - previous_end - 1).cast("bigint").alias("lapse_days"),
    )


def subscription_renewal_chains(spark: SparkSession, source: str) -> DataFrame:
    """Trace each subscription to the root of its renewal chain, for tenure and lifetime value."""
    # The wide decimal avoids overflow when the traversal repeats a cycle many times before stopping.
    edges = _read_subscriptions(spark, source).select(
        col("subscription_id").alias("node"),
        col("renewal_of").alias("parent"),
        or_zero("amount").cast("decimal(36,2)").alias("weight"),
    )
    return trace_to_roots(edges.distinct()).select(
        col("node").alias("subscription_id"),
        "ending",
        col("root").alias("root_id"),
        col("depth").alias("renewals"),
        col("weight").cast("decimal(22,2)").alias("chain_amount"),
    )


def _read_subscriptions(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "subscriptions").withColumnRenamed(
        "company", "company_id"
    )


def _side_column(label: str) -> Column:
    return lit(label).alias("side")
