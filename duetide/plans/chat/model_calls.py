"""Send prompts to a chat model from the executors and persist the replies."""

import logging
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import UTC, date, datetime

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    every,
    explode,
    isnotnull,
    lit,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.types import StructType

from duetide.config import Settings
from duetide.operators.ranking import add_row_number
from duetide.plans.chat.batches import (
    BATCH_KEY,
    RETRY_STATUSES,
    batch_sizes,
    validate_attempts,
    reconcile_batches,
)
from duetide.plans.chat.prompts import (
    BATCH_SIZE,
    DEFAULT_CONFIG,
    build_prompts,
    load_prompt_config,
)
from duetide.plans.portfolio.extract import portfolio_prepared
from duetide.sources.outputs import Output, job_folder
from duetide.sources.schemas import ddl
from duetide.sources.scratch import materialize

SYSTEM_MESSAGE = (
    "You are a data analyst. Answer the user's question from the data they provide."
)

PROMPT_BATCHES_TABLE = "prompt_batches.parquet"
BATCH_REPLIES_TABLE = "batch_replies.parquet"

_LAST_REPLY_ID = "_last_reply_id"
_REPLY_SCHEMA = "reply_id bigint, reply string, error string, requested_at timestamp, received_at timestamp"

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ChatModel:
    """Chat model settings and request concurrency limits.

    Attributes:
        send: Takes a chat-completion request and returns the reply text; see ``ChatEndpoint``.
        tasks: Number of Spark tasks that send requests.
        requests_per_task: Maximum number of concurrent requests per task.
        requests_per_wave: Number of requests whose replies are committed together. Limits how
            many must be resent after an interrupted job or a lost executor.
    """

    send: Callable[[dict], str]
    name: str = "gpt-4o"
    temperature: float = 0.01
    tasks: int = 8
    requests_per_task: int = 4
    requests_per_wave: int = 20_000


class ChatUnavailableError(RuntimeError):
    """Every request in a wave failed, so the failure is not specific to one prompt."""


class UnansweredBatchesError(RuntimeError):
    """Some batches have no usable reply. The rest are stored; rerun the job to retry failures."""


def request_replies(
    prompts: DataFrame, day: date, model: ChatModel, output_dir: str
) -> DataFrame:
    """Request a reply for each batch from ``build_prompts`` and return each batch's status.

    Requests are billed and non-deterministic, so each wave is appended to the chat log in
    ``output_dir`` before the next is sent. ``run_id`` is a hash of the day, model and prompts, so
    a rerun sends only the prompts that have no usable reply yet.
    """
    output = Output(prompts.sparkSession, output_dir)
    prompts = materialize(prompts, "prompts")
    run_params = lit(f"{day} {model.name} {model.temperature}")
    content_hash = bit_xor(xxhash64(run_params, "staff_grouping", "batch_no", "prompt"))
    run_id = prompts.agg(shiftrightunsigned(content_hash, 1)).first()[0] or 0
    prompts = prompts.withColumns(
        {"run_id": lit(run_id).cast("bigint"), "day": lit(day)}
    )
    batch_companies = prompts.select(
        *BATCH_KEY, explode("company_ids").alias("companyid")
    )

    def read_run_log(table_name: str, schema: StructType) -> DataFrame:
        if not output.exists(table_name):
            return output.spark.createDataFrame([], schema)
        return output.read(table_name, schema).where(
            (col("day") == day) & (col("run_id") == run_id)
        )

    def get_batch_statuses() -> DataFrame:
        replies = read_run_log(
            BATCH_REPLIES_TABLE,
            StructType.fromDDL(f"{ddl('batch_replies')}, error string"),
        )
        batches = reconcile_batches(
            batch_sizes(batch_companies), validate_attempts(replies)
        )
        errors = replies.select("reply_id", "error")
        return batches.join(errors, "reply_id", "left").select(
            *batches.columns, "error"
        )

    if read_run_log(PROMPT_BATCHES_TABLE, batch_companies.schema).isEmpty():
        with output.update() as update:
            update.append(PROMPT_BATCHES_TABLE, batch_companies, "day")
    pending = (
        get_batch_statuses()
        .where(col("status").isin(*RETRY_STATUSES))
        .select(*BATCH_KEY)
    )
    _send_in_waves(prompts, materialize(pending, "pending"), model, output)
    return materialize(get_batch_statuses(), "batches")


def model_priority_requests(
    spark: SparkSession,
    source: str,
    model: ChatModel,
    settings: Settings | None = None,
    output: str | None = None,
    config_name: str = DEFAULT_CONFIG,
    batch_size: int = BATCH_SIZE,
    config_file: str | None = None,
    allow_partial: bool = False,
) -> DataFrame:
    """Ask a chat model to rank every batch of every staff group, and persist the raw replies.

    Unless ``allow_partial`` is set, the job fails at the end if any batch has no usable reply.
    """
    settings = settings or Settings()
    config = load_prompt_config(spark, source, config_name, config_file)
    prepared = portfolio_prepared(spark, source, settings)
    prompts = build_prompts(prepared, config, settings.as_of, batch_size)
    output_dir = job_folder(spark, output, "model_priority_requests")
    batches = request_replies(prompts, settings.as_of, model, output_dir)
    unanswered = batches.where(col("status").isin(*RETRY_STATUSES))
    unanswered_count, sample_error = unanswered.agg(count("*"), F.min("error")).first()
    if unanswered_count:
        message = f"{unanswered_count} batches have no usable reply, such as: {sample_error or 'not a list'}"
        if not allow_partial:
            raise UnansweredBatchesError(message)
        _log.warning(message)
    return batches.withColumns(
        {"model": lit(model.name), "temperature": lit(model.temperature)}
    )


def _send_in_waves(
    prompts: DataFrame, pending: DataFrame, model: ChatModel, output: Output
) -> None:
    id_offset = int(output.text(_LAST_REPLY_ID) or 0)
    max_id = id_offset + pending.count()
    reply_id = col("reply_id")
    numbered = add_row_number(pending, [], BATCH_KEY, "reply_id").withColumn(
        "reply_id", reply_id + id_offset
    )
    # Sort by reply_id so that each wave's range filter can skip other waves' data on read.
    requests = materialize(
        numbered.join(prompts, BATCH_KEY).orderBy("reply_id"), "requests"
    )
    for wave_offset in range(id_offset, max_id, model.requests_per_wave):
        wave_end = min(wave_offset + model.requests_per_wave, max_id)
        wave = requests.where((reply_id > wave_offset) & (reply_id <= wave_end))
        repartitioned = wave.select("reply_id", "prompt").repartition(
            model.tasks, "reply_id"
        )
        replies = materialize(_send_requests(repartitioned, model), "answers")
        with output.update() as update:
            update.append(
                BATCH_REPLIES_TABLE,
                replies.join(wave.select("reply_id", *BATCH_KEY), "reply_id"),
                "day",
            )
            update.text(_LAST_REPLY_ID, str(wave_end))
        all_failed, error = replies.agg(
            every(isnotnull("error")), F.min("error")
        ).first()
        if all_failed and wave_end < max_id:
            raise ChatUnavailableError(
                f"a whole wave of requests failed, for example with {error}"
            )


def _send_requests(requests: DataFrame, model: ChatModel) -> DataFrame:
    send = model.send
    max_workers = model.requests_per_task
    options = {"model": model.name, "temperature": model.temperature}

    def send_prompt(reply_id: int, prompt: str) -> tuple:
        messages = [
            {"role": "system", "content": SYSTEM_MESSAGE},
            {"role": "user", "content": prompt},
        ]
        requested_at = datetime.now(UTC)
        try:
            reply, error = send({**options, "messages": messages}), None
        except Exception as exc:
            # Failing the task would discard its other replies, which would be billed again on retry.
            reply, error = None, f"{type(exc).__name__}: {exc}"
        return reply_id, reply, error, requested_at, datetime.now(UTC)

    def process_partition(chunks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with ThreadPoolExecutor(max_workers) as pool:
            for chunk in chunks:
                yield pd.DataFrame(
                    pool.map(send_prompt, chunk["reply_id"], chunk["prompt"])
                )

    return requests.mapInPandas(process_partition, _REPLY_SCHEMA)
