"""Maintain the set of companies with a live filing extension from the change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from duetide.functions.terms import is_live_extension
from duetide.plans.loading.change_feed import (
    TERM_KEY,
    TERM_ORDER,
    event_versions,
    stored_versions,
    winning_versions,
)
from duetide.sources.outputs import Update, job_output
from duetide.sources.partitions import PartitionedTable
from duetide.sources.scratch import materialize
from duetide.sources.tables import read_table, stream_table
from duetide.streaming.runner import CATCH_UP_TRIGGER, Pace, run

_COMPANY_KEY = ["company_id"]


def stream_extension_state(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: Pace = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Track companies with live extensions, bootstrapping from the subscriptions table."""
    sink = job_output(spark, output, "stream_extension_state")
    terms = PartitionedTable(sink, "terms", bucket_key=TERM_KEY)
    extensions = PartitionedTable(sink, "extensions", bucket_key=_COMPANY_KEY)
    companies = PartitionedTable(sink, "companies", bucket_key=_COMPANY_KEY)

    def process_batch(versions: DataFrame, update: Update) -> None:
        candidates = latest_versions = materialize(
            winning_versions(versions), "arrived", spark
        )
        if terms.exists():
            candidates = materialize(
                candidates.unionByName(terms.matching(candidates, TERM_KEY)), "rivals"
            )
            latest_versions = winning_versions(candidates)
        terms.upsert(update, latest_versions, TERM_KEY)
        # A term can move to another company, so recompute the count for its previous company too.
        affected_extensions = candidates.where("is_extension")
        live_extensions = latest_versions.where("is_extension")
        if extensions.exists():
            stored_extensions = extensions.matching(affected_extensions, _COMPANY_KEY)
            live_extensions = live_extensions.unionByName(
                stored_extensions.join(candidates, list(TERM_KEY), "left_anti")
            )
        live_extensions = materialize(live_extensions, "live")
        counts = live_extensions.groupBy(*_COMPANY_KEY).agg(
            count("*").alias("live_extensions"), F.max("updated_at").alias("updated_at")
        )
        extensions.upsert(
            update, live_extensions, _COMPANY_KEY, remove=affected_extensions
        )
        companies.upsert(update, counts, _COMPANY_KEY, remove=affected_extensions)

    if not terms.exists():
        with sink.update() as initial_update:
            process_batch(
                _select_extension_columns(
                    stored_versions(read_table(spark, source, "subscriptions"))
                ),
                initial_update,
            )
    events = stream_table(spark, source, "subscription_events", pace.files_per_batch)
    run(_select_extension_columns(event_versions(events)), process_batch, sink, pace)
    return companies.read()


def _select_extension_columns(versions: DataFrame) -> DataFrame:
    is_extension = (is_live_extension() & ~col("deleted")).alias("is_extension")
    company_id = col("company").alias("company_id")
    return versions.select(*TERM_KEY, *TERM_ORDER, company_id, is_extension)
