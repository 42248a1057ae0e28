"""Reconcile the registry against client records rebuilt by replaying its webhook events."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_contains, col, inline, lit, struct, when

from duetide.functions.dates import utc_date
from duetide.operators.joins import lookup_join
from duetide.plans.loading.webhooks import (
    RECORD_FIELDS,
    RECORD_KEY,
    deduplicate_calls,
    build_record_states,
)
from duetide.sources.scratch import materialize
from duetide.sources.tables import read_table


def registry_drift(spark: SparkSession, source: str) -> DataFrame:
    """Report field-level differences between the registry and records replayed from webhook events.

    A mismatched field is ``never_set`` if no applied event wrote it, and ``differs`` otherwise.
    An unmatched record is ``events_only``, ``deleted`` or ``registry_only``, with a null field name.
    """
    events = deduplicate_calls(read_table(spark, source, "registry_events"))
    states = build_record_states(events).select(
        *RECORD_KEY,
        (col("edits") > 0).alias("alive"),
        "set_fields",
        _as_text("replayed")
    )
    states = materialize(states, "records")
    registry = read_table(spark, source, "registry")
    normalized = registry.withColumn("cessation_date", utc_date("cessation_date"))
    joined = lookup_join(
        normalized.select(*RECORD_KEY, _as_text("stored")), states, RECORD_KEY
    )

    comparisons = [
        struct(
            lit(field).alias("field_name"),
            col("stored")[field].alias("registry_value"),
            col("replayed")[field].alias("replayed_value"),
            when(array_contains("set_fields", field), "differs")
            .otherwise("never_set")
            .alias("finding"),
        )
        for field in RECORD_FIELDS
    ]
    differences = F.filter(
        array(*comparisons),
        lambda field: ~field.registry_value.eqNullSafe(field.replayed_value),
    )
    findings = (
        when(col("alive"), differences)
        .when(~col("alive"), _unmatched_finding("deleted"))
        .otherwise(_unmatched_finding("registry_only"))
    )
    registry_keys = registry.select(*RECORD_KEY).distinct()
    events_only = states.where("alive").join(
        registry_keys, list(RECORD_KEY), "left_anti"
    )
    return (
        joined.select(*RECORD_KEY, inline(findings))
        .distinct()
        .union(
            events_only.select(*RECORD_KEY, inline(_unmatched_finding("events_only")))
        )
    )


def _as_text(alias: str) -> Column:
    string_cols = [col(field).cast("string").alias(field) for field in RECORD_FIELDS]
    return struct(*string_cols).alias(alias)


def _unmatched_finding(finding: str) -> Column:
    null_fields = ("field_name", "registry_value", "replayed_value")
    null_cols = [lit(None).cast("string").alias(name) for name in null_fields]
    return array(struct(*null_cols, lit(finding).alias("finding")))
