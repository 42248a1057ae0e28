"""Build a change log and an SCD Type 2 company table from daily snapshots."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, inline, lag, lead, lit, struct

from duetide.operators.ranking import latest_per_group
from duetide.operators.skew import repartition_for_parallelism, reduce_hot_keys
from duetide.operators.timelines import find_run_boundaries
from duetide.plans.loading.progress import record_progress, filter_unprocessed_rows
from duetide.plans.portfolio.snapshot import (
    company_id,
    company_timelines,
    timeline_window,
)
from duetide.sources.outputs import Output, Update, job_output
from duetide.sources.partitions import PartitionedTable
from duetide.sources.scratch import DiskCache, materialize
from duetide.sources.tables import read_table

LOGGED_COLUMNS = (
    "companyname",
    "uen",
    "staff_grouping",
    "companystatus",
    "tier",
    "accounting_software",
    "a_tl_name",
    "next_fye_to_file",
)
VERSIONED_COLUMNS = (
    "staff_grouping",
    "a_tl_name",
    "companystatus",
    "tier",
    "accounting_software",
)


def snapshot_changes(spark: SparkSession, source: str) -> DataFrame:
    """Return one row per attribute change between a company's consecutive snapshots."""
    portfolio = read_table(spark, source, "portfolio")
    snapshots = company_timelines(portfolio, struct(*LOGGED_COLUMNS).alias("new"))
    comparisons = [
        struct(
            lit(column).alias("column_name"),
            col("previous_day"),
            col("old")[column].alias("old_value"),
            col("new")[column].alias("new_value"),
        )
        for column in LOGGED_COLUMNS
    ]
    return (
        snapshots.withColumns(
            {
                "old": lag("new").over(timeline_window()),
                "previous_day": lag("day").over(timeline_window()),
            }
        )
        .where(col("old") != col("new"))
        .select("company_id", "day", inline(array(*comparisons)))
        .where(~col("old_value").eqNullSafe(col("new_value")))
    )


def build_versions(snapshots: DataFrame) -> DataFrame:
    """Collapse a company's consecutive snapshots with equal versioned columns into one version."""
    runs = find_run_boundaries(
        snapshots, ["company_id"], "day", struct(*VERSIONED_COLUMNS), "version_no"
    )
    next_valid_from = lead("valid_from").over(
        Window.partitionBy("company_id").orderBy("version_no")
    )
    group_cols = ["company_id", "version_no", *VERSIONED_COLUMNS]
    return (
        runs.groupBy(*group_cols)
        .agg(F.min("day").alias("valid_from"), F.max("day").alias("last_seen"))
        .select(
            *group_cols, "valid_from", next_valid_from.alias("valid_to"), "last_seen"
        )
    )


def merge_into_history(delivery: DataFrame, output_dir: str) -> DataFrame:
    """Merge new, late-arriving or corrected raw snapshot rows into the history in ``output_dir``.

    A late snapshot can split an existing version, and versions do not record every day a company
    was seen, so the daily values of the versioned columns are stored too. Rerun an interrupted
    merge to complete it.
    """
    with Output(delivery.sparkSession, output_dir).update() as update:
        versions = _merge_delivery(update, delivery)
    return versions.read()


def company_history(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    loaded_since: date | None = None,
) -> DataFrame:
    """Maintain an SCD Type 2 table of each company's assigned staff, status, tier and software.

    Pass ``loaded_since`` to incrementally merge only the rows that arrived since the last run.
    """
    sink = job_output(spark, output, "company_history")
    delivery = filter_unprocessed_rows(
        read_table(spark, source, "portfolio"), sink, loaded_since
    )
    with sink.update() as update:
        versions = _merge_delivery(update, delivery)
        record_progress(update, delivery)
    return versions.read()


def _merge_delivery(update: Update, delivery: DataFrame) -> PartitionedTable:
    rows = delivery.select(company_id(), "day", "loaded_at", *VERSIONED_COLUMNS)
    snapshots = PartitionedTable(update.output, "days", by="day")
    versions = PartitionedTable(update.output, "versions", bucket_key=["company_id"])
    if versions.exists():
        merged = snapshots.merge(update, rows, _keep_latest_loaded)
        rebuilt = materialize(_rebuild_versions(versions, merged, delivery), "revised")
        versions.upsert(update, rebuilt, ["company_id"])
    elif snapshots.exists():
        versions.overwrite(
            update, build_versions(snapshots.merge(update, rows, _keep_latest_loaded))
        )
    else:
        # The delivery is the whole history, so both tables are written from the same cached rows.
        with DiskCache() as cache:
            repartitioned = _repartition_by_company(rows)
            deduplicated = cache.keep(_keep_latest_loaded(repartitioned))
            snapshots.merge(update, repartitioned, _keep_latest_loaded)
            versions.overwrite(update, build_versions(deduplicated))
    return versions


def _repartition_by_company(rows: DataFrame) -> DataFrame:
    """Repartition by company so that deduplication and versioning need no further shuffle."""
    reduced = reduce_hot_keys(rows, "company_id", _keep_latest_loaded)
    # A company's daily rows are mostly identical, so sorting first improves shuffle compression.
    return repartition_for_parallelism(
        reduced.sortWithinPartitions("company_id", "day"), ["company_id"]
    )


def _keep_latest_loaded(rows: DataFrame) -> DataFrame:
    return latest_per_group(rows, ["company_id", "day"], ["loaded_at"])


def _rebuild_versions(
    versions: PartitionedTable, snapshots: DataFrame, delivery: DataFrame
) -> DataFrame:
    """Rebuild versions for the companies in the delivery, reading only as far back as needed.

    A version last seen before the delivery's first day is represented by its two endpoints instead
    of its daily snapshots. A delivery containing only new days therefore reads no old partitions.
    """
    first_days = delivery.groupBy(company_id()).agg(F.min("day").alias("changed"))
    affected_companies = materialize(first_days, "touched")
    existing = versions.matching(affected_companies, ["company_id"]).join(
        affected_companies, "company_id"
    )
    existing = materialize(existing, "versions")
    needs_rebuild = col("last_seen") >= col("changed")
    start_dates = affected_companies.select("changed").union(
        existing.where(needs_rebuild).select("valid_from")
    )
    min_date = start_dates.agg(F.min("changed")).first()[0]
    recent = snapshots.where(col("day") >= lit(min_date)).join(
        affected_companies, "company_id", "left_semi"
    )
    endpoints = existing.where(~needs_rebuild).select(
        "company_id",
        explode(array("valid_from", "last_seen")).alias("day"),
        *VERSIONED_COLUMNS
    )
    return build_versions(recent.drop("loaded_at").unionByName(endpoints))
