"""Find urgent companies that the to-do lists exclude or underprioritize."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, desc_nulls_last, isnull, lit, when

from duetide.config import Settings
from duetide.functions.dates import DUE_SOON_DAYS, days_between, next_deadline
from duetide.functions.measures import backlog
from duetide.operators.ranking import add_row_number
from duetide.plans.portfolio.extract import live_extensions
from duetide.plans.portfolio.snapshot import accountant, companies_on, is_served
from duetide.sources.tables import read_table


def overdue_filings(
    spark: SparkSession, source: str, settings: Settings | None = None
) -> DataFrame:
    """Return companies excluded from the ranking by a past, missing or unparseable deadline."""
    settings = settings or Settings()
    companies = companies_on(
        read_table(spark, source, "portfolio"),
        settings.as_of,
        "entity_code",
        "staff_grouping",
        accountant(),
        isnull("next_fye_to_file").alias("no_year_end"),
        next_deadline().alias("deadline"),
        backlog().alias("backlog"),
    )
    exclusion_reason = (
        when(col("no_year_end"), "missing")
        .when(isnull("deadline"), "unreadable")
        .when(col("deadline") < settings.as_of, "overdue")
    )
    excluded = companies.where(
        is_served(settings) & exclusion_reason.isNotNull()
    ).select(
        "company_id",
        "staff_grouping",
        "accountant",
        exclusion_reason.alias("problem"),
        "deadline",
        days_between("deadline", lit(settings.as_of)).alias("days_overdue"),
        "backlog",
    )
    sort_order = [desc_nulls_last("days_overdue"), desc("backlog"), "company_id"]
    return add_row_number(excluded, ["staff_grouping"], sort_order, "queue_no")


def missing_extensions(
    spark: SparkSession, source: str, settings: Settings | None = None
) -> DataFrame:
    """Return companies whose listed deadline assumes a two-month extension they do not have.

    The to-do lists extend every deadline. These companies have no active extension, and their
    standard deadline is near or has passed while the extended deadline has not.
    """
    settings = settings or Settings()
    companies = companies_on(
        read_table(spark, source, "portfolio"),
        settings.as_of,
        "entity_code",
        "staff_grouping",
        accountant(),
        next_deadline(extended=lit(False)).alias("ordinary_deadline"),
        next_deadline().alias("listed_deadline"),
    ).withColumn("days_left", days_between(lit(settings.as_of), "ordinary_deadline"))
    is_at_risk = (col("days_left") <= DUE_SOON_DAYS) & (
        col("listed_deadline") >= settings.as_of
    )
    extension_holders = live_extensions(
        read_table(spark, source, "subscriptions")
    ).select("company_id")
    return (
        companies.where(is_served(settings) & is_at_risk)
        .join(extension_holders.distinct(), "company_id", "left_anti")
        .drop("entity_code")
    )
