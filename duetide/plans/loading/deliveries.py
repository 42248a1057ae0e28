"""Load snapshot deliveries into a table partitioned by day, merging in corrections."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
    zeroifnull,
)

from duetide.functions.dates import parse_date, utc_date
from duetide.operators.ranking import latest_per_group
from duetide.operators.repeats import flag_possible_duplicates
from duetide.operators.skew import reduce_hot_keys
from duetide.plans.loading.progress import record_progress, filter_unprocessed_rows
from duetide.session import configured
from duetide.sources.outputs import Output, Update, job_output
from duetide.sources.scratch import DiskCache, materialize, scratch_scope
from duetide.sources.tables import conform_to_schema, read_table

ROWS_PER_FILE = 1_000_000
# To avoid small files, shuffle a whole day if its input tasks average fewer rows than this.
MIN_ROWS_PER_FILE = 1000
# If more than this fraction of rows needs a shuffle, re-read their keys instead of caching them.
MAX_CACHED_SHARE = 0.25
# Snapshot rows expand to about 25 times their Parquet size when a task sorts them by day in memory.
_SMALL_TASK_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}

# One row per company and day. unreadable_year_end holds the raw text if date parsing failed.
SNAPSHOT_TABLE = "snapshot"
# The stored rows whose year end needs fixing at the source.
UNREADABLE_YEAR_ENDS_TABLE = "unreadable_year_ends"
DAY_COUNTS_TABLE = "day_counts"


class _DayStats(NamedTuple):
    """Counts of total rows, rows with a duplicate key, and input tasks for one day."""

    rows: int
    contested: int
    tasks: int


class _MergeResult(NamedTuple):
    """A merge's affected days and row counts. ``rivals`` is a superset of the shuffled raw rows."""

    days: list[date]
    census: DataFrame
    rivals: DataFrame
    tally: DataFrame


def load_delivery(delivery: DataFrame, output_dir: str) -> None:
    """Merge raw snapshot rows into the table in ``output_dir``, rewriting only affected days.

    The row with the latest ``loaded_at`` is kept, so deliveries can be replayed or applied in any
    order, and an interrupted load can be rerun. ``delivery`` must be deterministic across reads.
    """
    spark = delivery.sparkSession
    with _load_context(spark) as cache, Output(spark, output_dir).update() as update:
        _merge_delivery(update, conform_to_schema(delivery, "portfolio"), cache)


def snapshot_load(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    loaded_since: date | None = None,
) -> DataFrame:
    """Load the raw snapshot and return a row count reconciliation for each day.

    Pass ``loaded_since`` for an incremental load. Only days that received rows since that date or
    the last run, whichever is earlier, are merged and recounted; others reuse their stored counts.
    """
    portfolio = read_table(spark, source, "portfolio")
    sink = job_output(spark, output, "snapshot_load")
    delivery = filter_unprocessed_rows(portfolio, sink, loaded_since)
    # An initial load merges exactly the raw rows, so its statistics also describe the source.
    is_initial_load = delivery is portfolio and not sink.exists(SNAPSHOT_TABLE)
    with _load_context(spark) as cache, sink.update() as update:
        days, raw_counts, duplicate_candidates, stored_stats = _merge_delivery(
            update, delivery, cache
        )
        is_affected = col("day").isin(days)
        if is_initial_load:
            duplicate_counts = _count_delivered_rows(duplicate_candidates).select(
                "day", "copies"
            )
            source_counts = raw_counts.select("day", "raw_rows").unionByName(
                duplicate_counts, allowMissingColumns=True
            )
        else:
            source_counts = _count_delivered_rows(portfolio.where(is_affected))
        counts = _reconcile_day_counts(source_counts, stored_stats).where(is_affected)
        if sink.exists(DAY_COUNTS_TABLE):
            counts = counts.union(
                sink.read(DAY_COUNTS_TABLE, counts.schema).where(~is_affected)
            )
        update.table(DAY_COUNTS_TABLE, counts)
        record_progress(update, stored_stats if is_initial_load else delivery)
    return sink.read(DAY_COUNTS_TABLE, counts.schema)


@contextmanager
def _load_context(spark: SparkSession) -> Iterator[DiskCache]:
    """Apply the load's Spark settings and provide temporary storage that is released on exit."""
    with configured(spark, _SMALL_TASK_SETTINGS), scratch_scope(
        spark
    ), DiskCache() as cache:
        yield cache


def _merge_delivery(
    update: Update, delivery: DataFrame, cache: DiskCache
) -> _MergeResult:
    """Rewrite the day partitions for which the delivery has rows."""
    year_end = parse_date(col("next_fye_to_file"))
    output = update.output
    rows = delivery.withColumns(
        {
            "next_fye_to_file": year_end,
            "unreadable_year_end": when(year_end.isNull(), col("next_fye_to_file")),
        }
    )
    if output.exists(SNAPSHOT_TABLE):
        days = [day for (day,) in delivery.select("day").distinct().collect()]
        rows = rows.unionByName(
            output.read(SNAPSHOT_TABLE, rows.schema).where(col("day").isin(days))
        )
    raw_counts = materialize(_count_raw_rows(rows), "census")
    day_stats = _collect_day_stats(raw_counts)
    deduplicated, duplicate_candidates = _deduplicate_company_days(
        rows, raw_counts.where("contested"), day_stats, cache
    )
    update.partitions(SNAPSHOT_TABLE, deduplicated, "day")

    stored_stats = cache.keep(
        _summarize_stored_rows(update.read(SNAPSHOT_TABLE, rows.schema))
    )
    invalid_dates = stored_stats.select(
        "day", "companyid", "loaded_at", "unreadable_year_end"
    ).dropna()
    update.partitions(
        UNREADABLE_YEAR_ENDS_TABLE,
        invalid_dates.hint("rebalance", "day"),
        "day",
        emptied=day_stats,
    )
    return _MergeResult(list(day_stats), raw_counts, duplicate_candidates, stored_stats)


def _deduplicate_company_days(
    rows: DataFrame,
    duplicate_keys: DataFrame,
    day_stats: dict[date, _DayStats],
    cache: DiskCache,
) -> tuple[DataFrame, DataFrame]:
    """Return the latest row per company and day. Unique rows skip the shuffle where possible.

    Also returns the cheapest source for re-reading the shuffled rows: the cache, or all ``rows``.
    """
    fragmented_days = [
        day
        for day, stats in day_stats.items()
        if stats.rows < MIN_ROWS_PER_FILE * stats.tasks
    ]
    flagged = flag_possible_duplicates(
        rows, ["day", "companyid"], "contested", repeated=duplicate_keys
    )
    needs_shuffle = col("contested") | col("day").isin(fragmented_days).eqNullSafe(True)
    # Rows with these nulls always count as duplicates, so they must be among the candidates.
    needs_shuffle |= isnull("companyid") | isnull("loaded_at")
    passthrough, to_shuffle = (
        flagged.where(condition).drop("contested")
        for condition in (~needs_shuffle, needs_shuffle)
    )
    shuffle_row_count = sum(
        stats.rows if day in fragmented_days else stats.contested
        for day, stats in day_stats.items()
    )
    should_cache = shuffle_row_count <= MAX_CACHED_SHARE * sum(
        stats.rows for stats in day_stats.values()
    )
    duplicate_candidates = cache.keep(to_shuffle) if should_cache else rows

    # A single shuffle both co-locates a company's versions and sets each day's file layout.
    files_per_day = (
        max((stats.rows for stats in day_stats.values()), default=0) // ROWS_PER_FILE
        + 1
    )
    bucketed = to_shuffle.withColumn("file", pmod(xxhash64("companyid"), files_per_day))
    reduced = reduce_hot_keys(
        bucketed, "companyid", _keep_latest_loaded, among=duplicate_candidates
    )
    deduplicated = _keep_latest_loaded(reduced.repartition("day", "file")).drop("file")
    return passthrough.unionByName(deduplicated), duplicate_candidates


def _count_raw_rows(rows: DataFrame) -> DataFrame:
    """Count ``raw_rows`` by day and input task, with a separate row for each duplicated company."""
    task_rows = rows.select("day", "companyid", spark_partition_id().alias("task"))
    return (
        task_rows.groupBy("day", "companyid")
        .agg(count("*").alias("raw_rows"), F.min("task").alias("task"))
        .withColumn("contested", col("raw_rows") > 1)
        .groupBy("day", "task", "contested", _company_id_if(col("contested")))
        .agg(F.sum("raw_rows").alias("raw_rows"))
    )


def _summarize_stored_rows(stored: DataFrame) -> DataFrame:
    """Aggregate stored rows by day, with a separate row for each unparseable year end."""
    company_id = _company_id_if(isnotnull("unreadable_year_end"))
    return stored.groupBy("day", company_id, "unreadable_year_end").agg(
        count("*").alias("stored_rows"),
        count_if(utc_date("loaded_at") > col("day")).alias("late_rows"),
        F.max("loaded_at").alias("loaded_at"),
    )


def _company_id_if(condition: Column) -> Column:
    return when(condition, col("companyid")).alias("companyid")


def _count_delivered_rows(raw: DataFrame) -> DataFrame:
    duplicate_count = count("*") - count_distinct("companyid", "loaded_at")
    return raw.groupBy("day").agg(
        count("*").alias("raw_rows"), duplicate_count.alias("copies")
    )


def _reconcile_day_counts(
    source_counts: DataFrame, stored_stats: DataFrame
) -> DataFrame:
    raw_count = F.sum("raw_rows")
    duplicate_count = zeroifnull(F.sum("copies"))
    stored_count = F.sum("stored_rows")
    combined = source_counts.unionByName(stored_stats, allowMissingColumns=True)
    return combined.groupBy("day").agg(
        raw_count.alias("raw_rows"),
        duplicate_count.alias("copies"),
        (raw_count - duplicate_count - stored_count).alias("superseded"),
        stored_count.alias("stored_rows"),
        count("unreadable_year_end").alias("bad_dates"),
        F.sum("late_rows").alias("late_rows"),
    )


def _collect_day_stats(raw_counts: DataFrame) -> dict[date, _DayStats]:
    duplicate_key_rows = when(col("contested"), col("raw_rows")).otherwise(0)
    day_stats = raw_counts.groupBy("day").agg(
        F.sum("raw_rows"), F.sum(duplicate_key_rows), count_distinct("task")
    )
    return {day: _DayStats(*stats) for day, *stats in day_stats.collect()}


def _keep_latest_loaded(rows: DataFrame) -> DataFrame:
    return latest_per_group(rows, ["day", "file", "companyid"], ["loaded_at"])
