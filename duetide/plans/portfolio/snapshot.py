"""Base views of the daily snapshot, used by most jobs.

The raw table contains corrections and duplicates from retries. Unless a job specifies otherwise,
the most recently loaded row is used for each company and day.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import col, desc, lag

from duetide.config import Settings
from duetide.operators.ranking import latest_per_group
from duetide.operators.skew import reduce_hot_keys


def company_id() -> Column:
    return col("companyid").alias("company_id")


def accountant() -> Column:
    return col("a_tl_name").alias("accountant")


def is_served(settings: Settings) -> Column:
    """Check whether a row belongs to the configured entity and a staff group with a to-do list."""
    in_group = col("staff_grouping").isin(*settings.staff_groups)
    return (col("entity_code") == settings.entity) & in_group


def served_today(portfolio: DataFrame, settings: Settings) -> DataFrame:
    """Return today's raw rows for served companies, including duplicates and superseded rows."""
    return portfolio.where((col("day") == settings.as_of) & is_served(settings))


def company_days(portfolio: DataFrame, *columns: Column | str) -> DataFrame:
    """Return ``company_id``, ``day`` and ``columns`` from the latest row per company and day.

    The columns are projected before deduplication to reduce shuffle size.
    """
    projected = portfolio.select(company_id(), "day", "loaded_at", *columns)
    return _keep_latest_loaded(projected).drop("loaded_at")


def company_timelines(portfolio: DataFrame, *columns: Column | str) -> DataFrame:
    """Return the same rows as ``company_days``, partitioned by company.

    This lets ``timeline_window`` run without another shuffle. To limit skew, companies with many
    duplicates or corrections are first deduplicated to one row per day.
    """
    projected = portfolio.select(company_id(), "day", "loaded_at", *columns)
    dedup_window = timeline_window().orderBy("day", desc("loaded_at"))
    return (
        reduce_hot_keys(projected, "company_id", _keep_latest_loaded)
        .withColumn("_superseded", lag("day").over(dedup_window).eqNullSafe(col("day")))
        .where(~col("_superseded"))
        .drop("loaded_at", "_superseded")
    )


def timeline_window() -> WindowSpec:
    """Return a window partitioned by company and ordered by day.

    Over ``company_timelines``, each window partition has at most one row per day.
    """
    return Window.partitionBy("company_id").orderBy("day")


def companies_on(portfolio: DataFrame, day: date, *columns: Column | str) -> DataFrame:
    """Return ``company_id`` and ``columns`` for each company in the snapshot for ``day``."""
    return company_days(portfolio.where(col("day") == day), *columns).drop("day")


def _keep_latest_loaded(rows: DataFrame) -> DataFrame:
    return latest_per_group(rows, ["company_id", "day"], ["loaded_at"])
