"""Streaming jobs that sessionize registry webhooks and match cessation notices to cancellations."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    isnotnull,
    isnull,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from duetide.functions.dates import (
    MICROS_PER_DAY,
    MICROS_PER_MINUTE,
    parse_date,
    epoch_period_index,
)
from duetide.functions.json_values import string_value
from duetide.operators.joins import lookup_join
from duetide.operators.running import running_min, running_sum, with_running_aggregates
from duetide.operators.timelines import merge_intervals
from duetide.plans.loading.webhooks import RECORD_KEY, is_delete, parse_events
from duetide.plans.portfolio.snapshot import company_id
from duetide.sources.outputs import Update, job_output
from duetide.sources.partitions import PartitionedTable
from duetide.sources.scratch import materialize
from duetide.sources.tables import stream_table
from duetide.streaming.runner import CATCH_UP_TRIGGER, Pace, deduplicate_stream, run

SESSION_GAP = 30 * MICROS_PER_MINUTE
CANCELLATION_PERIOD = 7 * MICROS_PER_DAY
CANCELLED_STATUS = "discontinued"

_SESSION_BOUNDS = ("session_start", "session_end")


def stream_registry_sessions(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: Pace = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Group webhook events into editing sessions so that a record is refreshed once per session.

    Spark's session windows need a watermark, which would drop late events. Instead, new events are
    merged into the record's stored sessions, so a late event can still bridge two sessions.
    """
    sink = job_output(spark, output, "stream_registry_sessions")
    sessions_table = PartitionedTable(sink, "sessions", bucket_key=RECORD_KEY)

    def merge_batch(batch_df: DataFrame, update: Update) -> None:
        sessions_table.merge(
            update,
            materialize(_preaggregate_sessions(batch_df), "bursts", spark),
            _merge_sessions,
        )

    raw_events = stream_table(spark, source, "registry_events", pace.files_per_batch)
    events = raw_events.select(
        "event_id", *RECORD_KEY, "modified_at", is_delete().alias("is_delete")
    )
    run(deduplicate_stream(events, "event_id"), merge_batch, sink, pace)
    return sessions_table.read()


def match_cancellations(events: DataFrame) -> DataFrame:
    """For each notice, count its company's cancellations in the next week and find the earliest.

    ``events`` has ``event_id``, ``company_id``, ``at`` in microseconds and, only for notices,
    ``cessation_date``. To avoid a range join, a running count of cancellations is computed in
    descending time order. A notice's count is the difference between the two ends of its window.
    """
    is_notice = isnotnull("cessation_date")
    window_end, cancellation, window_start = 0, 1, 2
    point_types = when(is_notice, lit([window_end, window_start])).otherwise(
        lit([cancellation])
    )
    point_type = col("step")
    sweep_points = events.withColumn("step", explode(point_types)).withColumns(
        {
            "time": col("at")
            + when(point_type == window_end, CANCELLATION_PERIOD).otherwise(0),
            "cancelled_at": when(~is_notice, col("at")),
            "cancels": (~is_notice).cast("int"),
        }
    )
    running_aggs = {
        "later": running_sum("cancels"),
        "next_at": running_min("cancelled_at"),
    }
    cumulative_df = with_running_aggregates(
        sweep_points, ["company_id"], [desc("time"), "step"], running_aggs
    )
    cancellation_count = F.max("later") - F.min("later")
    return (
        cumulative_df.where(is_notice)
        .groupBy(col("event_id").alias("notice_id"), "company_id", "cessation_date")
        .agg(
            cancellation_count.alias("cancellations"),
            when(cancellation_count > 0, timestamp_micros(F.min("next_at"))).alias(
                "first_cancelled_at"
            ),
        )
    )


def stream_cessation_cancellations(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: Pace = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Match cessation notices with subscription cancellations, exposing notices nobody acted on."""
    sink = job_output(spark, output, "stream_cessation_cancellations")
    events = _read_notices_and_cancellations(spark, source, pace)
    history_table = PartitionedTable(sink, "events", by="week")
    notices_table = PartitionedTable(sink, "notices", bucket_key=["company_id"])

    def week_index(micros: Column) -> Column:
        return epoch_period_index(timestamp_micros(micros), CANCELLATION_PERIOD)

    def update_matches(batch_df: DataFrame, update: Update) -> None:
        new_events = materialize(
            batch_df.withColumn("week", week_index(col("at"))), "arrived", spark
        )
        all_events = history_table.merge(update, new_events, lambda df: df.distinct())
        # Only notices whose window overlaps the batch's time range can have changed.
        min_time, max_time = (
            lit(micros or 0)
            for micros in new_events.agg(F.min("at"), F.max("at")).first()
        )
        lookahead = when(isnull("cessation_date"), CANCELLATION_PERIOD).otherwise(0)
        events_in_range = all_events.where(
            col("week").between(week_index(min_time) - 1, week_index(max_time) + 1)
        ).where(col("at").between(min_time - CANCELLATION_PERIOD, max_time + lookahead))
        affected_events = lookup_join(
            events_in_range,
            new_events.select("company_id").distinct(),
            ["company_id"],
            "left_semi",
        )
        matches = materialize(match_cancellations(affected_events), "matched")
        notices_table.upsert(update, matches, ["company_id", "notice_id"])

    run(events, update_matches, sink, pace)
    return notices_table.read()


def _preaggregate_sessions(events: DataFrame) -> DataFrame:
    """Aggregate each record's events per ``SESSION_GAP`` window; they always share a session."""
    period = epoch_period_index("modified_at", SESSION_GAP).alias("period")
    partial_sessions = events.groupBy(*RECORD_KEY, period).agg(
        F.min("modified_at").alias("session_start"),
        F.max("modified_at").alias("session_end"),
        count("*").alias("event_count"),
        count_if("is_delete").alias("delete_count"),
    )
    return partial_sessions.drop("period")


def _merge_sessions(pieces: DataFrame) -> DataFrame:
    intervals = pieces.withColumns(
        {bound: unix_micros(bound) for bound in _SESSION_BOUNDS}
    )
    merged = merge_intervals(
        intervals,
        RECORD_KEY,
        *_SESSION_BOUNDS,
        reach=SESSION_GAP,
        sums=["event_count", "delete_count"]
    )
    return merged.withColumns(
        {bound: timestamp_micros(bound) for bound in _SESSION_BOUNDS}
    )


def _read_notices_and_cancellations(
    spark: SparkSession, source: str, pace: Pace
) -> DataFrame:
    registry_events = parse_events(
        stream_table(spark, source, "registry_events", pace.files_per_batch)
    )
    notices = registry_events.select(
        "event_id",
        company_id(),
        unix_micros("modified_at").alias("at"),
        parse_date(string_value(col("changes").cessation_date)).alias("cessation_date"),
    ).where(isnotnull("cessation_date"))
    cancellations = (
        stream_table(spark, source, "subscription_events", pace.files_per_batch)
        .where(
            (col("event_kind") == "upsert")
            & (col("original_status") == CANCELLED_STATUS)
        )
        .select(
            "event_id",
            col("company").alias("company_id"),
            unix_micros("updated_at").alias("at"),
        )
    )
    return notices.unionByName(cancellations, allowMissingColumns=True)
