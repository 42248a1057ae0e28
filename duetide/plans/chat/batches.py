"""Reconcile batches sent to a chat model with its replies, and merge its selections into lists.

A chat log is a source with the tables ``prompt_batches`` and ``batch_replies``, such as the output
folder of ``model_priority_requests``.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    isnull,
    lit,
    min_by,
    when,
)

from duetide.config import Settings
from duetide.functions.evaluation import evaluate_once
from duetide.functions.measures import or_zero
from duetide.functions.text import name_key
from duetide.operators.joins import lookup_join
from duetide.operators.ranking import first_per_group, latest_per_group, top_n_per_group
from duetide.plans.chat.replies import explode_entries, parse_replies
from duetide.plans.loading.progress import (
    record_progress,
    resume_date,
    filter_unprocessed_rows,
)
from duetide.plans.priority import lists
from duetide.plans.priority.response import RESPONSE_FILE, render_response
from duetide.sources.outputs import Output, job_output
from duetide.sources.partitions import PartitionedTable
from duetide.sources.schemas import SCHEMAS
from duetide.sources.scratch import materialize
from duetide.sources.tables import read_table

BATCH_KEY = ["run_id", "day", "staff_grouping", "batch_no"]
RETRY_STATUSES = ("missing", "unusable")

_REPLY_COLUMNS = ["reply_id", "reply", "requested_at", "received_at"]
_EMPTY_OBJECT_PATTERN = r"\A\{[ \t\r\n]*\}\z"


def validate_attempts(replies: DataFrame) -> DataFrame:
    """Deduplicate replies and flag lists and empty objects (no company is due) as ``usable``."""
    is_usable = (col("outcome") == "list") | col("cleaned").rlike(_EMPTY_OBJECT_PATTERN)
    parsed_df = parse_replies(replies.dropDuplicates(["reply_id"]))
    return parsed_df.select(
        *replies.columns, is_usable.eqNullSafe(True).alias("usable")
    )


def batch_sizes(prompt_batches: DataFrame) -> DataFrame:
    return prompt_batches.groupBy(*BATCH_KEY).agg(
        count_distinct("companyid").alias("companies")
    )


def reconcile_batches(sizes: DataFrame, attempts: DataFrame) -> DataFrame:
    """Return each batch's ``status`` and latest usable reply, falling back to its latest reply."""
    counts = (
        sizes.unionByName(
            attempts.select(*BATCH_KEY, "reply_id"), allowMissingColumns=True
        )
        .groupBy(*BATCH_KEY)
        .agg(
            or_zero(F.max("companies")).alias("companies"),
            count("reply_id").alias("attempts"),
        )
    )
    status = (
        when(col("companies") == 0, "unasked")
        .when(col("attempts") == 0, "missing")
        .when(col("usable"), "answered")
        .otherwise("unusable")
    )
    selected_replies = latest_per_group(attempts, BATCH_KEY, ["usable", "reply_id"])
    return counts.join(selected_replies, BATCH_KEY, "left").select(
        *counts.columns, status.alias("status"), *_REPLY_COLUMNS
    )


def load_chat_log(
    prompt_batches: DataFrame, replies: DataFrame, folder: str
) -> DataFrame:
    """Upsert complete batches and any replies into the tables in ``folder``, and return ``batches``.

    ``replies.parquet`` holds the selected reply for each sent batch, ``queue`` the batches to
    retry, and ``quarantine`` the replies to batches that were never sent. Only day partitions with
    incoming data are rewritten. The load is idempotent, and inputs may arrive in any order.
    """
    destination = Output(replies.sparkSession, folder)
    attempts_table, batches_table = (
        PartitionedTable(destination, name, "day") for name in ("attempts", "batches")
    )
    new_attempts = materialize(validate_attempts(replies), "attempts")
    sizes = materialize(batch_sizes(prompt_batches), "sizes")
    days = _collect_distinct_days(new_attempts.select("day").union(sizes.select("day")))
    is_affected_day = col("day").isin(days)
    status = col("status")
    if batches_table.exists():
        sizes = sizes.unionByName(
            batches_table.read().where(is_affected_day).select(*sizes.columns)
        )
    with destination.update() as update:
        merged_attempts = attempts_table.merge(
            update, new_attempts, lambda df: df.distinct()
        ).where(is_affected_day)
        reconciled_df = materialize(
            reconcile_batches(sizes, merged_attempts), "batches"
        )
        batches_table.upsert(update, reconciled_df, ["day"])
        views = {
            "replies.parquet": reconciled_df.where(status.isin("answered", "unusable")),
            "quarantine": merged_attempts.join(
                reconciled_df.where(status == "unasked"), BATCH_KEY, "left_semi"
            ),
        }
        views = {
            name: df.select(*SCHEMAS["batch_replies"]) for name, df in views.items()
        }
        views["queue"] = reconciled_df.where(status.isin(*RETRY_STATUSES)).drop(
            *_REPLY_COLUMNS
        )
        for name, df in views.items():
            update.partitions(name, df.hint("rebalance", "day"), "day", emptied=days)
    return batches_table.read()


def batch_reply_store(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    loaded_since: date | None = None,
) -> DataFrame:
    """Store one reply per prompt batch for the reply jobs, and queue the batches to retry.

    Daily runs pass ``loaded_since`` to load incrementally. They merge only replies received since
    that date or the last run, whichever is earlier, plus the batches for those replies' days and
    for all days since.
    """
    destination = job_output(spark, output, "batch_reply_store")
    prompt_batches = read_table(spark, source, "prompt_batches")
    all_replies = read_table(spark, source, "batch_replies")
    new_replies = filter_unprocessed_rows(
        all_replies, destination, loaded_since, "received_at"
    )
    if start_date := resume_date(destination, loaded_since):
        prompt_batches = prompt_batches.where(
            (col("day") >= start_date)
            | col("day").isin(_collect_distinct_days(new_replies))
        )
    batches = load_chat_log(prompt_batches, new_replies, destination.folder)
    with destination.update() as update:
        record_progress(update, new_replies, "received_at")
    return batches


def merge_batch_lists(
    batches: DataFrame, prompt_batches: DataFrame, filings: DataFrame, list_length: int
) -> DataFrame:
    """Merge reconciled batch replies into one priority list per staff group.

    A model selection counts only if it names a company in its own batch with an open deadline. Each
    batch contributes up to ``list_length`` candidates: the model's selections, padded with its most
    urgent remaining companies. Unbatched companies are treated as one extra batch. The model cannot
    compare across batches, so the ranking rules order all candidates. ``picked_by`` is ``model`` or
    ``rules``, and ``unanswered_batches`` counts the group's batches without a usable reply.
    """
    selections = (
        explode_entries(parse_replies(batches), BATCH_KEY)
        .groupBy(*BATCH_KEY, name_key("company_name").alias("name_key"))
        .agg(
            min_by("priority_reason", "entry_no").alias("reason"),
            lit(True).alias("picked"),
        )
    )
    batch_members = prompt_batches.withColumnRenamed(
        "companyid", "company_id"
    ).distinct()
    keyed_filings = lists.keep_best_per_company(filings, lists.GROUP).withColumn(
        "name_key", evaluate_once(name_key("company_name"))
    )
    batch_filings = keyed_filings.join(
        batch_members, ["day", *lists.GROUP, "company_id"], "left"
    )
    candidate_order = [isnull("picked"), *lists.urgency_order()]
    candidates = top_n_per_group(
        lookup_join(batch_filings, selections, [*BATCH_KEY, "name_key"]),
        BATCH_KEY,
        candidate_order,
        list_length,
        "place",
    )
    deduplicated_df = first_per_group(
        candidates, [*lists.GROUP, "company_id"], [isnull("picked"), *BATCH_KEY]
    )
    ranked_df = top_n_per_group(
        deduplicated_df, lists.GROUP, lists.urgency_order(), list_length, "priority"
    )
    unanswered_counts = (
        batches.where(col("status").isin(*RETRY_STATUSES)).groupBy(*lists.GROUP).count()
    )
    return ranked_df.join(unanswered_counts, list(lists.GROUP), "left").select(
        *lists.LIST_COLUMNS,
        coalesce("reason", lists.rule_reason()).alias("priority_reason"),
        when(col("picked"), "model").otherwise("rules").alias("picked_by"),
        or_zero("count").alias("unanswered_batches"),
    )


def model_priority_list(
    spark: SparkSession,
    source: str,
    settings: Settings | None = None,
    output: str | None = None,
    chat_log: str | None = None,
) -> DataFrame:
    """Build each staff group's priority list from model selections, falling back to the rules.

    Replies are read from ``chat_log``, which defaults to ``source``, and include all runs for the
    as-of date. The lists are also written as a JSON document for the front end.
    """
    settings = settings or Settings()
    prompt_batches, replies = (
        read_table(spark, chat_log or source, name).where(col("day") == settings.as_of)
        for name in ("prompt_batches", "batch_replies")
    )
    batches = materialize(
        reconcile_batches(batch_sizes(prompt_batches), validate_attempts(replies)),
        "batches",
    )
    filings = lists.read_open_filings_today(spark, source, settings)
    priority_lists = materialize(
        merge_batch_lists(batches, prompt_batches, filings, settings.list_length),
        "lists",
    )
    with job_output(spark, output, "model_priority_list").update() as update:
        update.text(RESPONSE_FILE, render_response(priority_lists, settings))
    return priority_lists


def _collect_distinct_days(df: DataFrame) -> list[date]:
    return [day for (day,) in df.select("day").distinct().collect()]
