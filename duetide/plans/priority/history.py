"""Backfill historical to-do lists and report on list turnover and filing timeliness."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    collect_set,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    isnotnull,
    isnull,
    lag,
    lit,
    when,
)

from duetide.config import Settings
from duetide.functions.dates import days_between, filing_deadline
from duetide.functions.measures import or_zero
from duetide.operators.skew import repartition_for_parallelism
from duetide.plans.portfolio.snapshot import (
    accountant,
    company_timelines,
    is_served,
    timeline_window,
)
from duetide.plans.priority.lists import (
    LIST_COLUMNS,
    prune_candidates,
    open_filings,
    read_policy_subscriptions,
    select_ranking_inputs,
    top_companies,
)
from duetide.sources import files
from duetide.sources.outputs import job_output
from duetide.sources.tables import read_table

NOTICE_DAYS = 30
LISTS_TABLE = "lists"


def build_daily_lists(
    portfolio: DataFrame, settings: Settings, subscriptions: DataFrame | None = None
) -> DataFrame:
    """Build the lists for every day in ``portfolio`` in one pass, each ranked as of its own day."""
    filings = open_filings(
        select_ranking_inputs(portfolio.where(is_served(settings))), subscriptions
    )
    list_length = settings.list_length
    top_ranked = top_companies(
        prune_candidates(filings, list_length), ["day", "staff_grouping"], list_length
    )
    return top_ranked.select("day", *LIST_COLUMNS)


def read_daily_lists(
    spark: SparkSession,
    source: str,
    settings: Settings,
    backfill: str | None = None,
    days: Sequence[date] | None = None,
) -> DataFrame:
    """Return the to-do lists for the given days (all days by default).

    If ``backfill`` is set, read them from that ``priority_backfill`` output folder. Otherwise,
    recompute them from the source.
    """
    date_filter = lit(True) if days is None else col("day").isin(list(days))
    portfolio = read_table(spark, source, "portfolio").where(date_filter)
    lists = build_daily_lists(
        portfolio, settings, read_policy_subscriptions(spark, source, settings)
    )
    if backfill is None:
        return lists
    return (
        spark.read.schema(lists.schema)
        .parquet(f"{backfill}/{LISTS_TABLE}")
        .where(date_filter)
    )


def priority_backfill(
    spark: SparkSession,
    source: str,
    settings: Settings | None = None,
    output: str | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
    skip_stored: bool = False,
) -> DataFrame:
    """Backfill the to-do lists for a date range (all days by default) and return the full table.

    Only partitions in the range are overwritten, in a single update, so an interrupted run is safe
    to retry. With ``skip_stored``, existing partitions are skipped.
    """
    settings = settings or Settings()
    folder = job_output(spark, output, "priority_backfill")
    partitions = files.list_names(spark, folder.path(LISTS_TABLE), "day=")
    stored_days = [date.fromisoformat(name.removeprefix("day=")) for name in partitions]
    days_to_skip = stored_days if skip_stored else []
    start = first_day or date.min
    end = last_day or date.max
    date_filter = col("day").between(start.isoformat(), end.isoformat()) & ~col(
        "day"
    ).isin(days_to_skip)
    portfolio = read_table(spark, source, "portfolio").where(date_filter)
    lists = build_daily_lists(
        portfolio, settings, read_policy_subscriptions(spark, source, settings)
    )
    days_to_overwrite = [
        day for day in stored_days if start <= day <= end and not skip_stored
    ]
    with folder.update() as update:
        update.partitions(
            LISTS_TABLE,
            repartition_for_parallelism(lists, ["day"]),
            "day",
            emptied=days_to_overwrite,
        )
    return folder.read(LISTS_TABLE, lists.schema)


def priority_turnover(
    spark: SparkSession,
    source: str,
    settings: Settings | None = None,
    backfill: str | None = None,
) -> DataFrame:
    """Return day-over-day changes to each to-do list and each company's consecutive days on it."""
    settings = settings or Settings()
    entry_key = ["staff_grouping", "company_id"]
    entry_window = Window.partitionBy(*entry_key).orderBy("day")
    is_consecutive = lag("day").over(entry_window).eqNullSafe(date_sub("day", 1))
    streaks = (
        read_daily_lists(spark, source, settings, backfill)
        .withColumn("since", when(~is_consecutive, col("day")))
        .withColumn(
            "streak", days_between(F.max("since").over(entry_window), "day") + 1
        )
    )
    # Explode each entry into two rows: one for its own day, one as the next day's previous entry.
    is_current = col("age") == 0
    rank_pairs = (
        streaks.withColumn("age", explode(lit([0, 1])))
        .groupBy(date_add("day", "age").alias("day"), *entry_key)
        .agg(
            F.max(when(is_current, col("priority"))).alias("priority"),
            F.max(when(~is_current, col("priority"))).alias("previous_priority"),
            or_zero(F.max(when(is_current, col("streak")))).alias("streak_days"),
        )
    )
    snapshot_days = read_table(spark, source, "portfolio").select("day").distinct()
    with_next_day = snapshot_days.select(
        explode(array("day", date_add("day", 1))).alias("day")
    )
    comparable_days = with_next_day.groupBy("day").count().where(col("count") == 2)
    movement = (
        when(isnull("previous_priority"), "entered")
        .when(isnull("priority"), "left")
        .when(col("priority") < col("previous_priority"), "up")
        .when(col("priority") > col("previous_priority"), "down")
        .otherwise("same")
    )
    return rank_pairs.join(comparable_days, "day", "left_semi").select(
        "day",
        *entry_key,
        "priority",
        "previous_priority",
        movement.alias("movement"),
        "streak_days",
    )


def filing_timeliness(
    spark: SparkSession,
    source: str,
    settings: Settings | None = None,
    backfill: str | None = None,
) -> DataFrame:
    """Return each historical filing with its days late and days listed during the notice period.

    A filing is detected when a company's filed year end is later than in all its prior snapshots.
    """
    settings = settings or Settings()
    portfolio = read_table(spark, source, "portfolio")
    timelines = company_timelines(
        portfolio, col("last_filed_fye").alias("year_end"), accountant()
    )
    preceding_window = timeline_window().rowsBetween(Window.unboundedPreceding, -1)
    is_new_filing = isnull("filed_before") | (col("year_end") > col("filed_before"))
    filings = timelines.withColumns(
        {
            "filed_before": F.max("year_end").over(preceding_window),
            "days_before": count("*").over(preceding_window),
        }
    ).where((col("days_before") > 0) & isnotnull("year_end") & is_new_filing)
    listed_dates = (
        read_daily_lists(spark, source, settings, backfill)
        .groupBy("company_id")
        .agg(collect_set("day").alias("listed_on"))
    )
    notice_dates = F.filter(
        "listed_on",
        lambda list_date: datediff("day", list_date).between(1, NOTICE_DAYS),
    )
    deadline = filing_deadline(col("year_end"))
    return filings.join(listed_dates, "company_id", "left").select(
        "company_id",
        "year_end",
        col("day").alias("filed_on"),
        "accountant",
        deadline.alias("deadline"),
        days_between(deadline, "day").alias("days_late"),
        or_zero(array_size(notice_dates)).cast("bigint").alias("listed_days"),
    )
