"""Monitor a chat model's replies as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_micros

from duetide.functions.dates import MICROS_PER_SECOND, utc_hour
from duetide.plans.chat.replies import parse_replies
from duetide.sources.outputs import Output, Update, job_folder
from duetide.sources.partitions import PartitionedTable
from duetide.sources.scratch import materialize
from duetide.sources.tables import stream_table
from duetide.streaming.runner import (
    CATCH_UP_TRIGGER,
    Pace,
    deduplicate_stream,
    start,
    await_queries,
)

OUTCOME_COUNTS = {"with_list": "list", "other_json": "other", "invalid": "invalid"}

_HOUR_KEY = ["staff_grouping", "hour_start"]
_COUNT_COLUMNS = ["reply_count", *OUTCOME_COUNTS]
# The hourly sum of wait times in microseconds can overflow a 64-bit integer.
_WAIT_TOTAL_TYPE = "decimal(38,0)"


def stream_reply_health(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: Pace = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Aggregate reply outcomes and latency per hour, and quarantine invalid replies."""
    output_dir = job_folder(spark, output, "stream_reply_health")
    hourly_table = PartitionedTable(
        Output(spark, output_dir, "hours"), "hours", bucket_key=["hour_start"]
    )
    invalid_table = PartitionedTable(
        Output(spark, output_dir, "invalid"), "invalid", by="day"
    )

    def merge_metrics(batch_df: DataFrame, update: Update) -> None:
        hourly_table.merge(
            update,
            materialize(
                _aggregate_hourly_metrics(_to_reply_metrics(batch_df)), "tallies", spark
            ),
            _aggregate_hourly_metrics,
        )

    def quarantine_replies(batch_df: DataFrame, update: Update) -> None:
        new_replies = materialize(batch_df, "invalid", spark)
        invalid_table.merge(
            update, new_replies, lambda df: df.dropDuplicates(["reply_id"])
        )

    raw_replies = stream_table(spark, source, "replies", pace.files_per_batch)
    parsed_replies = parse_replies(raw_replies)
    observations = parsed_replies.select(
        "reply_id",
        "staff_grouping",
        utc_hour("requested_at").alias("hour_start"),
        "outcome",
        (unix_micros("received_at") - unix_micros("requested_at")).alias("wait"),
    )
    # Use a separate stream for the raw text to keep it out of the deduplication state.
    invalid_replies = parsed_replies.where(col("outcome") == "invalid").select(
        *raw_replies.columns
    )
    await_queries(
        start(
            deduplicate_stream(observations, "reply_id"),
            merge_metrics,
            hourly_table.output,
            pace,
        ),
        start(invalid_replies, quarantine_replies, invalid_table.output, pace),
    )
    mean_wait = col("total_wait").cast("double") / col("reply_count")
    return hourly_table.read().select(
        *_HOUR_KEY,
        *_COUNT_COLUMNS,
        (mean_wait / MICROS_PER_SECOND).alias("avg_wait_seconds"),
        (col("longest_wait") / MICROS_PER_SECOND).alias("max_wait_seconds"),
    )


def _to_reply_metrics(replies: DataFrame) -> DataFrame:
    outcome = col("outcome")
    return replies.select(
        *_HOUR_KEY,
        lit(1).alias("reply_count"),
        *[
            (outcome == value).cast("int").alias(column)
            for column, value in OUTCOME_COUNTS.items()
        ],
        col("wait").cast(_WAIT_TOTAL_TYPE).alias("total_wait"),
        col("wait").alias("longest_wait"),
    )


def _aggregate_hourly_metrics(tallies: DataFrame) -> DataFrame:
    sums = [F.sum(column).alias(column) for column in (*_COUNT_COLUMNS, "total_wait")]
    return tallies.groupBy(*_HOUR_KEY).agg(
        *sums, F.max("longest_wait").alias("longest_wait")
    )
