"""Open one alert when a company's backlog gets high, and close it once the backlog is low again."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, struct, when

from duetide.functions.dates import utc_date
from duetide.functions.measures import backlog, or_zero
from duetide.operators.joins import lookup_join
from duetide.operators.ranking import add_row_number
from duetide.operators.running import (
    assign_range_slices,
    accumulate_over_slices,
    running_max,
    running_sum,
)
from duetide.plans.portfolio.snapshot import company_id
from duetide.sources.outputs import Update, job_output
from duetide.sources.partitions import PartitionedTable
from duetide.sources.scratch import materialize
from duetide.sources.tables import stream_table
from duetide.streaming.runner import CATCH_UP_TRIGGER, Pace, run

# Hysteresis: separate thresholds stop a backlog near the limit from opening an alert every day.
ALERT_OPEN_THRESHOLD = 100
ALERT_CLOSE_THRESHOLD = 50

_COMPANY_KEY = ["company_id"]
_ARRIVAL_ORDER = ["loaded_at", "day"]


def find_alerts(readings: DataFrame) -> DataFrame:
    """Derive alerts from readings of ``company_id``, ``loaded_at``, ``day`` and ``backlog``.

    Readings are processed in load order, skipping any for a day older than one already seen. Low
    readings split a company's history into segments, and each segment with a high reading is one
    alert. This needs only running aggregates, so no task has to scan a company's full history.
    """
    is_high = col("backlog") >= ALERT_OPEN_THRESHOLD
    is_low = col("backlog") < ALERT_CLOSE_THRESHOLD
    high_backlog_ids = readings.where(is_high).select(*_COMPANY_KEY).distinct()
    candidates = lookup_join(
        readings, high_backlog_ids, _COMPANY_KEY, "left_semi"
    ).distinct()
    sliced = assign_range_slices(
        candidates.withColumn("low", is_low.cast("int")),
        [*_COMPANY_KEY, *_ARRIVAL_ORDER],
    )
    with_newest_day = accumulate_over_slices(
        sliced, _COMPANY_KEY, _ARRIVAL_ORDER, {"newest_day": running_max("day")}
    )
    eligible = with_newest_day.where(col("day").eqNullSafe(col("newest_day")))
    segments = (
        accumulate_over_slices(
            eligible, _COMPANY_KEY, _ARRIVAL_ORDER, {"lows": running_sum("low")}
        )
        .groupBy("company_id", (col("lows") - col("low")).alias("stretch"))
        .agg(
            F.min(when(is_high, col("loaded_at"))).alias("opened_at"),
            F.max(when(is_low, col("loaded_at"))).alias("closed_at"),
            F.max("backlog").alias("peak_backlog"),
        )
    )
    alert_segments = segments.where(isnotnull("opened_at"))
    alerts = add_row_number(alert_segments, _COMPANY_KEY, ["stretch"], "alert_no")
    return alerts.select(
        "company_id", "alert_no", "opened_at", "closed_at", "peak_backlog"
    )


def stream_backlog_alerts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: Pace = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Open and close backlog alerts from a stream of snapshot rows that may arrive out of order.

    A company's alerts are normally updated incrementally. They are recomputed from all its stored
    readings only when a new row was loaded before one that has already been processed.
    """
    sink = job_output(spark, output, "stream_backlog_alerts")
    alerts = PartitionedTable(sink, "alerts", bucket_key=_COMPANY_KEY)
    positions = PartitionedTable(sink, "positions", bucket_key=_COMPANY_KEY)
    readings = PartitionedTable(sink, "readings", by="loaded_on")

    def process_batch(batch: DataFrame, update: Update) -> None:
        incoming = materialize(batch, "arrived", spark)
        history = readings.merge(update, incoming, lambda df: df.distinct())
        new_positions = incoming.select(
            "company_id", struct(*_ARRIVAL_ORDER).alias("taken"), "day"
        )
        positions.merge(
            update,
            new_positions.withColumnRenamed("day", "newest_day"),
            _high_water_marks,
        )
        if not alerts.exists():
            alerts.overwrite(update, find_alerts(incoming))
            return
        dedup_key = [*_COMPANY_KEY, *_ARRIVAL_ORDER]
        new_readings = incoming.distinct().join(
            readings.matching(incoming, dedup_key), dedup_key, "left_anti"
        )
        with_positions = materialize(
            lookup_join(
                new_readings, positions.matching(incoming, _COMPANY_KEY), _COMPANY_KEY
            ),
            "new",
        )
        recompute_ids = (
            with_positions.where(struct(*_ARRIVAL_ORDER) < col("taken"))
            .select(*_COMPANY_KEY)
            .distinct()
        )
        in_order = lookup_join(with_positions, recompute_ids, _COMPANY_KEY, "left_anti")
        eligible = in_order.where(isnull("taken") | (col("day") >= col("newest_day")))
        eligible = materialize(eligible.select(*incoming.columns), "counting")
        changed_alerts = _update_alerts(
            eligible, alerts.matching(eligible, _COMPANY_KEY)
        )
        stale_alerts = None
        if not recompute_ids.isEmpty():
            changed_alerts = changed_alerts.union(
                find_alerts(
                    lookup_join(history, recompute_ids, _COMPANY_KEY, "left_semi")
                )
            )
            stale_alerts = alerts.matching(recompute_ids, _COMPANY_KEY)
        alerts.upsert(
            update,
            materialize(changed_alerts, "alerts"),
            [*_COMPANY_KEY, "alert_no"],
            stale_alerts,
        )

    portfolio = stream_table(spark, source, "portfolio", pace.files_per_batch)
    derived_columns = [
        backlog().alias("backlog"),
        utc_date("loaded_at").alias("loaded_on"),
    ]
    run(
        portfolio.select(company_id(), *_ARRIVAL_ORDER, *derived_columns),
        process_batch,
        sink,
        pace,
    )
    return alerts.read()


def _high_water_marks(positions: DataFrame) -> DataFrame:
    return positions.groupBy(*_COMPANY_KEY).agg(
        *[F.max(c).alias(c) for c in ("taken", "newest_day")]
    )


def _update_alerts(readings: DataFrame, stored_alerts: DataFrame) -> DataFrame:
    """Return alerts that ``readings`` open or change, replaying open alerts as initial readings."""
    stored_alerts = materialize(stored_alerts, "alerts")
    seed_readings = stored_alerts.where(isnull("closed_at")).select(
        "company_id",
        col("opened_at").alias("loaded_at"),
        col("peak_backlog").alias("backlog"),
    )
    closed_counts = stored_alerts.groupBy(*_COMPANY_KEY).agg(
        count("closed_at").alias("closed")
    )
    alerts = find_alerts(readings.unionByName(seed_readings, allowMissingColumns=True))
    with_counts = lookup_join(alerts, closed_counts, _COMPANY_KEY)
    return with_counts.withColumn("alert_no", col("alert_no") + or_zero("closed")).drop(
        "closed"
    )
