"""Configure, start and await a job's streaming queries."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, first
from pyspark.sql.streaming import StreamingQuery

from duetide.sources.outputs import Output, Update
from duetide.sources.scratch import scratch_scope

BatchHandler = Callable[[DataFrame, Update], None]

# State grows with the number of companies and events, so it belongs on disk and not on the heap.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Pace:
    """Trigger and micro-batch size settings for a streaming query.

    Attributes:
        files_per_batch: Maximum number of new files per micro-batch.
        interval: Processing-time trigger interval, such as ``"1 minute"``. If unset, the job
            processes all available data and then returns.
    """

    files_per_batch: int | None = None
    interval: str | None = None


CATCH_UP_TRIGGER = Pace()


def start(
    stream: DataFrame, handler: BatchHandler, output: Output, trigger_config: Pace
) -> StreamingQuery:
    """Start a query that passes each micro-batch's new or changed rows to ``handler``.

    Each batch is written as one update of ``output``. The update also records the batch ID, so a
    batch replayed after a restart is detected and applied only once.
    """
    commit_marker = f"_{output.writer}.batch"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if output.text(commit_marker) == str(batch_id):
            # Evaluate the replayed batch anyway: Spark only saves state when a batch is computed.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope(output.spark), output.update() as update:
            handler(batch_df, update)
            update.text(commit_marker, str(batch_id))

    checkpoint_path = output.path(f"checkpoint/{output.writer}")
    trigger_options = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    writer = stream.writeStream.foreachBatch(process_batch).trigger(**trigger_options)
    conf = stream.sparkSession.conf
    unset_keys = [key for key in _STATE_STORE_DEFAULTS if conf.get(key, None) is None]
    for key in unset_keys:
        conf.set(key, _STATE_STORE_DEFAULTS[key])
    try:
        # The query copies the session config on start, so the defaults can be unset afterwards.
        return writer.start(outputMode="update", checkpointLocation=checkpoint_path)
    finally:
        for key in unset_keys:
            conf.unset(key)


def await_queries(*queries: StreamingQuery) -> None:
    """Block until all queries terminate. If one fails, stop the others and raise its error."""
    try:
        active_queries = list(queries)
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in queries:
            query.stop()


def run(
    stream: DataFrame, handler: BatchHandler, output: Output, trigger_config: Pace
) -> None:
    """Start a single streaming query and block until it terminates."""
    await_queries(start(stream, handler, output, trigger_config))


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Emit one row per ``key``, in the micro-batch where the key first appears.

    Streaming ``dropDuplicates`` shuffles every duplicate of a row to one task, whereas an
    aggregation combines them map-side. In a stream, ``current_timestamp`` is the batch timestamp,
    even on replay.
    """
    first_values = [
        first(column).alias(column) for column in stream.columns if column != key
    ]
    return (
        stream.withColumn("_batch_time", current_timestamp())
        .groupBy(key)
        .agg(
            *first_values,
            (F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"),
        )
        .where("_is_new")
        .drop("_is_new")
    )
