"""Rebuild client records from webhook events that contain partial updates."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    try_variant_get,
    when,
)

from duetide.functions.dates import parse_date, utc_date
from duetide.functions.json_values import object_type, string_value, with_parsed_json
from duetide.operators.joins import salted_lookup_join
from duetide.operators.skew import find_hot_keys
from duetide.operators.timelines import join_as_of
from duetide.plans.portfolio.snapshot import company_days, company_id
from duetide.sources.outputs import Output, job_folder
from duetide.sources.scratch import materialize
from duetide.sources.tables import read_table

RECORD_KEY = ("companyid", "entitycode")
RECORD_FIELDS = ("exemption", "is_core_client", "reason_exemption", "cessation_date")


def is_delete() -> Column:
    return col("event_kind").eqNullSafe("delete")


def parse_events(events: DataFrame) -> DataFrame:
    """Parse and validate a batch or stream of webhook events, adding two columns.

    * ``changes``: for a valid upsert, the payload's record fields as VARIANT values. Fields absent
      from the payload are null.
    * ``reason``: why the event failed validation, or null if it is valid.
    """
    is_upsert = col("event_kind").eqNullSafe("upsert")
    changes = when(
        is_upsert, try_variant_get("document", "$", object_type(RECORD_FIELDS))
    )
    reason = (
        when(is_delete() | isnotnull("changes"), None)
        .when(~is_upsert, "unknown_kind")
        .when(isnull("payload"), "missing_payload")
        .when(isnull("document"), "invalid_json")
        .otherwise("not_an_object")
    )
    parsed = with_parsed_json(events, "payload", "document").withColumn(
        "changes", changes
    )
    return parsed.withColumn("reason", reason).drop("document")


def deduplicate_calls(events: DataFrame) -> DataFrame:
    """Deduplicate events by ``event_id`` and materialize them with their field updates.

    The raw payload is retained only for invalid events. Each value is wrapped in a struct to
    distinguish a field explicitly set to null from one absent from the payload.
    """
    field_updates = {
        field: when(
            col("changes")[field].isNotNull(),
            struct(string_value(col("changes")[field]).alias("text")),
        )
        for field in RECORD_FIELDS
    }
    return materialize(
        parse_events(events.dropDuplicates(["event_id"]))
        .withColumns(
            {**field_updates, "payload": when(isnotnull("reason"), col("payload"))}
        )
        .drop("changes"),
        "calls",
    )


def build_record_states(events: DataFrame) -> DataFrame:
    """Aggregate valid events into each record's final state. Deleted records have zero ``edits``.

    Each field takes its value from the latest event that set it after the last delete, so an
    aggregation replaces sequential replay. ``set_fields`` lists the fields that have such an event.
    """
    deletes = (
        events.where(is_delete())
        .groupBy(*RECORD_KEY)
        .agg(F.max(_event_order_key()).alias("deleted"))
    )
    latest_values = [
        max_by(col(field).text, when(isnotnull(field), _event_order_key())).alias(field)
        for field in RECORD_FIELDS
    ]
    set_fields = array_compact(array(*[when(count(f) > 0, f) for f in RECORD_FIELDS]))
    valid_events = events.where(isnull("reason"))
    return (
        salted_lookup_join(
            valid_events, deletes, RECORD_KEY, find_hot_keys(events, "companyid")
        )
        .where(isnull("deleted") | (_event_order_key() >= col("deleted")))
        .groupBy(*RECORD_KEY)
        .agg(
            *latest_values,
            count_if(~is_delete()).alias("edits"),
            F.max("modified_at").alias("modified_at"),
            set_fields.alias("set_fields"),
        )
        .withColumn("cessation_date", parse_date(col("cessation_date")))
    )


def replay_events(events: DataFrame, folder: str) -> DataFrame:
    """Write the records rebuilt from ``events`` and quarantine invalid events with their reason."""
    deduplicated = deduplicate_calls(events)
    output = Output(events.sparkSession, folder)
    invalid_events = deduplicated.where(isnotnull("reason")).select(
        *events.columns, "reason"
    )
    records = (
        build_record_states(deduplicated).where(col("edits") > 0).drop("set_fields")
    )
    with output.update() as update:
        update.table("quarantine", invalid_events)
        update.table("records", records)
    return output.read("records", records.schema)


def registry_event_replay(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Rebuild client records from the webhook history, regardless of event arrival order."""
    folder = job_folder(spark, output, "registry_event_replay")
    return replay_events(read_table(spark, source, "registry_events"), folder)


def core_client_as_of(spark: SparkSession, source: str) -> DataFrame:
    """Return each company's core-client flag as of the start of each day."""
    flag = col("changes").is_core_client
    flag_update = struct("event_id", string_value(flag).alias("flag"))
    changes = (
        parse_events(read_table(spark, source, "registry_events"))
        .where(is_delete() | flag.isNotNull())
        .groupBy(
            company_id(),
            col("entitycode").alias("entity_code"),
            date_add(utc_date("modified_at"), 1).alias("day"),
        )
        .agg(max_by(flag_update, _event_order_key()).alias("setting"))
    )
    snapshots = company_days(read_table(spark, source, "portfolio"), "entity_code")
    return join_as_of(
        snapshots, changes, ["company_id", "entity_code"], "day", "setting"
    ).select(
        *snapshots.columns,
        "setting.event_id",
        coalesce("setting.flag", lit("No")).alias("is_core_client"),
    )


def _event_order_key() -> Column:
    """Return the event sort key: ``modified_at``, with ``event_id`` as the tiebreaker."""
    return struct("modified_at", "event_id")
