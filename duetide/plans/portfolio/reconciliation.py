"""Find the latest statement reconciliation date for each registration number (UEN).

All raw rows are considered, including rows that were later corrected and rows from other companies
with the same UEN.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, collect_set, when

from duetide.functions.dates import days_between
from duetide.operators.joins import salted_lookup_join
from duetide.operators.skew import find_hot_keys
from duetide.plans.portfolio.snapshot import company_days
from duetide.sources.tables import read_table


def is_reconciled() -> Column:
    return col("recon_24h") > 0


def last_reconciled_day() -> Column:
    """Return an aggregate expression for the latest reconciliation date (null if there is none)."""
    return F.max(when(is_reconciled(), col("day")))


def last_reconciliation(portfolio: DataFrame) -> DataFrame:
    return portfolio.groupBy("uen").agg(last_reconciled_day().alias("recon_xero"))


def last_reconciliation_day(spark: SparkSession, source: str) -> DataFrame:
    """Return the latest reconciliation date for each UEN across the full history."""
    return last_reconciliation(read_table(spark, source, "portfolio"))


def reconciliation_as_of(spark: SparkSession, source: str) -> DataFrame:
    """Return each company's latest reconciliation date as of each day, without lookahead.

    Many companies share a placeholder UEN, so a window partitioned by UEN would be heavily skewed.
    Instead, each row is joined to its UEN's set of reconciliation dates, whose size is bounded by
    the number of days in the history.
    """
    portfolio = read_table(spark, source, "portfolio")
    recon_dates = (
        portfolio.where(is_reconciled())
        .groupBy("uen")
        .agg(collect_set("day").alias("days"))
    )
    dates_as_of = F.filter("days", lambda reconciled_on: reconciled_on <= col("day"))
    return (
        salted_lookup_join(
            company_days(portfolio, "uen"),
            recon_dates,
            ["uen"],
            find_hot_keys(portfolio, "uen"),
        )
        .withColumn("last_recon_day", array_max(dates_as_of))
        .withColumn("days_since", days_between("last_recon_day", "day"))
        .drop("days")
    )
