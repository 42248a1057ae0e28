"""Merge the subscription change feed, which arrives out of order, into the subscriptions table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit

from duetide.operators.ranking import latest_per_group
from duetide.sources.outputs import Output, job_folder
from duetide.sources.partitions import PartitionedTable
from duetide.sources.schemas import SCHEMAS
from duetide.sources.tables import read_table

TERM_KEY = ("subscription_id",)
# Keep the latest change. On a timestamp tie, events override the base row, whose event id is null.
TERM_ORDER = ("updated_at", "last_event_id")


def stored_versions(subscriptions: DataFrame) -> DataFrame:
    """Convert subscription rows to row versions that can be merged with change events."""
    return subscriptions.withColumns(
        {"last_event_id": lit(None).cast("bigint"), "deleted": lit(False)}
    )


def event_versions(events: DataFrame) -> DataFrame:
    """Convert a batch or stream of events to row versions, dropping unknown event kinds."""
    return events.where(_is_known_kind()).select(
        *SCHEMAS["subscriptions"],
        col("event_id").alias("last_event_id"),
        (col("event_kind") == "delete").alias("deleted"),
    )


def winning_versions(versions: DataFrame) -> DataFrame:
    return latest_per_group(versions, TERM_KEY, TERM_ORDER)


def merge_change_feed(
    events: DataFrame, output_dir: str, subscriptions: DataFrame | None = None
) -> DataFrame:
    """Merge events and any base rows into the table in ``output_dir``; return non-deleted rows.

    Deleted rows are kept as tombstones so that a late-arriving older upsert cannot restore them.
    Batches can therefore be replayed or applied in any order. Events of unknown kind are written
    to ``rejected``.
    """
    output = Output(events.sparkSession, output_dir)
    table = PartitionedTable(output, "subscriptions", bucket_key=TERM_KEY)
    rejected = PartitionedTable(output, "rejected", bucket_key=["event_id"])
    versions = event_versions(events)
    if subscriptions is not None:
        versions = versions.unionByName(stored_versions(subscriptions))
    with output.update() as update:
        rejected.merge(
            update, events.where(~_is_known_kind()), lambda df: df.distinct()
        )
        table.merge(update, versions, winning_versions)
    return table.read().where(~col("deleted")).drop("deleted")


def subscription_upsert(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Apply the change feed's inserts, updates and deletes, and return the subscriptions."""
    return merge_change_feed(
        read_table(spark, source, "subscription_events"),
        job_folder(spark, output, "subscription_upsert"),
        read_table(spark, source, "subscriptions"),
    )


def _is_known_kind() -> Column:
    return isnotnull("event_kind") & col("event_kind").isin("upsert", "delete")
