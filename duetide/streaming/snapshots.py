"""Tables maintained incrementally from snapshot rows. Results do not depend on arrival order."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct

from duetide.config import Settings
from duetide.functions import labels
from duetide.functions.measures import backlog
from duetide.operators.ranking import latest_per_group
from duetide.plans.portfolio.reconciliation import last_reconciled_day
from duetide.plans.portfolio.snapshot import accountant, company_id, is_served
from duetide.plans.priority.lists import (
    GROUP,
    LIST_COLUMNS,
    open_filings,
    read_policy_subscriptions,
    select_ranking_inputs,
    top_companies,
)
from duetide.sources.outputs import Update, job_output
from duetide.sources.partitions import PartitionedTable
from duetide.sources.scratch import materialize
from duetide.sources.tables import stream_table
from duetide.streaming.runner import CATCH_UP_TRIGGER, Pace, run

_NEWEST_DAY = "_newest_day"


def stream_last_reconciliation(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: Pace = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Maintain each registration number's last reconciliation day without rescanning history."""
    sink = job_output(spark, output, "stream_last_reconciliation")
    reconciliations = (
        stream_table(spark, source, "portfolio", pace.files_per_batch)
        .groupBy("uen")
        .agg(last_reconciled_day().alias("recon_xero"), F.max("day").alias("last_seen"))
    )
    return _sync_aggregate_to_table(
        reconciliations, PartitionedTable(sink, "numbers", bucket_key=["uen"]), pace
    )


def stream_current_portfolio(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: Pace = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Maintain the latest state of every company, including those no longer in the portfolio."""
    sink = job_output(spark, output, "stream_current_portfolio")
    snapshots = stream_table(spark, source, "portfolio", pace.files_per_batch).select(
        company_id(),
        "day",
        "loaded_at",
        "entity_code",
        "staff_grouping",
        "companystatus",
        accountant(),
        backlog().alias("backlog"),
        labels.activity_label().alias("active_or_not"),
    )
    latest_record = max_by(struct(*snapshots.columns), struct("day", "loaded_at"))
    companies = (
        snapshots.groupBy("company_id")
        .agg(latest_record.alias("newest"))
        .select("newest.*")
    )
    companies_table = PartitionedTable(sink, "companies", bucket_key=["company_id"])
    return _sync_aggregate_to_table(companies, companies_table, pace)


def stream_priority_list(
    spark: SparkSession,
    source: str,
    settings: Settings | None = None,
    output: str | None = None,
    pace: Pace = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Maintain the priority lists for the latest snapshot day as rows and corrections arrive.

    A correction can remove a company from a list, so all of that day's companies are stored, not
    only the listed ones. Rows from older days are filtered out before any shuffle. The day comes
    from the stream; ``settings.as_of`` is not used.
    """
    settings = settings or Settings()
    sink = job_output(spark, output, "stream_priority_list")
    companies_table = PartitionedTable(sink, "companies", bucket_key=["company_id"])

    def rank_companies(companies: DataFrame) -> DataFrame:
        served_companies = companies.where(is_served(settings))
        filings = open_filings(
            served_companies, read_policy_subscriptions(spark, source, settings)
        )
        priority_lists = top_companies(filings, GROUP, settings.list_length)
        return priority_lists.select(col("day").alias("as_of"), *LIST_COLUMNS)

    def refresh_lists(batch_df: DataFrame, update: Update) -> None:
        previous_as_of = date.fromisoformat(
            sink.text(_NEWEST_DAY) or date.min.isoformat()
        )
        as_of = max(
            previous_as_of, batch_df.agg(F.max("day")).first()[0] or previous_as_of
        )
        new_records = _keep_latest_loaded(
            batch_df.where(col("day") == as_of.isoformat())
        )
        if as_of > previous_as_of:
            update.text(_NEWEST_DAY, as_of.isoformat())
            current_companies = companies_table.overwrite(update, new_records)
        else:
            current_companies = companies_table.merge(
                update, materialize(new_records, "arrived", spark), _keep_latest_loaded
            )
        update.table("lists", rank_companies(current_companies))

    portfolio = stream_table(spark, source, "portfolio", pace.files_per_batch)
    run(
        select_ranking_inputs(portfolio, "entity_code", "loaded_at"),
        refresh_lists,
        sink,
        pace,
    )
    return spark.read.parquet(sink.path("lists"))


def _keep_latest_loaded(rows: DataFrame) -> DataFrame:
    return latest_per_group(rows, ["company_id"], ["loaded_at"])


def _sync_aggregate_to_table(
    aggregate_df: DataFrame, table: PartitionedTable, pace: Pace
) -> DataFrame:
    """Upsert a streaming aggregate's changed rows into ``table``, matching on its bucket key."""

    def upsert_batch(batch_df: DataFrame, update: Update) -> None:
        table.upsert(
            update,
            materialize(batch_df, "changed", table.output.spark),
            table.bucket_key,
        )

    run(aggregate_df, upsert_batch, table.output, pace)
    return table.read()
