"""Tests that streaming jobs match batch results regardless of micro-batch boundaries or restarts."""

import itertools
import os
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from duetide.catalog import JOBS
from duetide.streaming.alerts import stream_backlog_alerts
from duetide.streaming.registry import (
    stream_cessation_cancellations,
    stream_registry_sessions,
)
from duetide.streaming.reply_health import stream_reply_health
from duetide.streaming.runner import Pace
from tests import awkward
from tests.support import (
    assert_matches_spec,
    make_timestamp,
    day,
    make_reply_row,
    collect_sorted_rows,
    make_snapshot_row,
    stop_at_publication,
    make_subscription_event,
    make_webhook_event,
)

STREAMING_JOBS = [name for name in JOBS if name.startswith("stream_")]


def run_with_restart_after_each_write(job, *args, **kwargs):
    for attempt in itertools.count(1):
        try:
            with stop_at_publication(attempt, completed=True):
                result_df = job(*args, **kwargs)
        except StreamingQueryException as error:
            assert "Stopped" in str(error)
        else:
            assert attempt > 1
            return result_df


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_stream_matches_spec_with_duplicate_deliveries_and_restarts(
    spark, source, output, name
):
    tables = awkward.tables(seed=3)
    source.add("subscriptions", tables.pop("subscriptions"))
    for table, rows in tables.items():
        source.add(table, rows[: len(rows) * 6 // 10])
    JOBS[name](spark, source.path, output=output)
    for table, rows in tables.items():
        source.add(table, rows[len(rows) * 5 // 10 :])
    result_df = run_with_restart_after_each_write(
        JOBS[name], spark, source.path, output=output
    )
    assert_matches_spec(result_df, name, source.path)


def test_running_stream_processes_new_files_until_stopped(spark, source, output):
    trigger = Pace(interval="100 milliseconds")
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            JOBS["stream_last_reconciliation"], spark, source.path, output, trigger
        )
        try:
            for offset in (-1, 0):
                source.add(
                    "portfolio",
                    [make_snapshot_row(1, uen="U1", day=day(offset), recon_24h=1)],
                )
                expected, deadline = [
                    ("U1", day(offset), day(offset))
                ], time.monotonic() + 120
                while not spark.streams.active:
                    assert not future.done() and time.monotonic() < deadline
                    time.sleep(0.2)
                spark.streams.active[0].processAllAvailable()
                assert (
                    collect_sorted_rows(
                        spark.read.parquet(f"{output}/numbers").drop("bucket")
                    )
                    == expected
                )
        finally:
            for query in spark.streams.active:
                query.stop()
    assert collect_sorted_rows(future.result()) == expected


def test_processes_restored_file_with_old_modification_time(spark, source, output):
    JOBS["stream_current_portfolio"](spark, source.path, output)
    source.add("portfolio", [make_snapshot_row(1)])
    os.utime(
        max(Path(source.path).glob("portfolio.parquet/*")),
        (make_timestamp(-400).timestamp(),) * 2,
    )
    assert JOBS["stream_current_portfolio"](spark, source.path, output).count() == 1


def test_alert_stays_open_across_batches_and_ignores_older_days(spark, source, output):
    def make_backlog_rows(*readings: tuple[int, int, int]) -> list[dict]:
        return [
            make_snapshot_row(
                1,
                loaded_at=make_timestamp(hours=hour),
                day=day(offset),
                sb_stock_l_3mos=backlog,
            )
            for hour, offset, backlog in readings
        ]

    source.add("portfolio", make_backlog_rows((1, -3, 99), (2, -2, 100)))
    alerts_df = stream_backlog_alerts(spark, source.path, output)
    assert collect_sorted_rows(alerts_df) == [
        (1, 1, make_timestamp(hours=2), None, 100)
    ]
    source.add("portfolio", make_backlog_rows((3, -2, 180), (4, -1, 50), (5, -3, 0)))
    source.add(
        "portfolio",
        make_backlog_rows((2, -2, 100), (6, -2, 900), (7, -1, 49), (8, 0, 120)),
    )
    assert collect_sorted_rows(
        stream_backlog_alerts(spark, source.path, output, Pace(files_per_batch=1))
    ) == [
        (1, 1, make_timestamp(hours=2), make_timestamp(hours=7), 180),
        (1, 2, make_timestamp(hours=8), None, 120),
    ]


@pytest.mark.parametrize("order", [(2, 1, 0), (0, 2, 1)])
def test_alerts_are_independent_of_file_order(spark, source, order):
    for hour in order:
        backlog = (150, 10, 120)[hour]
        source.add(
            "portfolio",
            [
                make_snapshot_row(
                    1, loaded_at=make_timestamp(hours=hour), sb_stock_l_3mos=backlog
                )
            ],
        )
    assert collect_sorted_rows(
        stream_backlog_alerts(spark, source.path, pace=Pace(files_per_batch=1))
    ) == [
        (1, 1, make_timestamp(hours=0), make_timestamp(hours=1), 150),
        (1, 2, make_timestamp(hours=2), None, 120),
    ]


def test_late_event_merges_two_sessions(spark, source, output):
    def collect_sessions() -> list[tuple]:
        sessions_df = stream_registry_sessions(spark, source.path, output)
        return collect_sorted_rows(
            sessions_df, "session_start", "session_end", "event_count"
        )

    first, middle, last = (
        make_webhook_event(n, 1, None, modified_at=make_timestamp(minutes=30 * n))
        for n in range(3)
    )
    source.add("registry_events", [first, last])
    assert collect_sessions() == [
        (make_timestamp(), make_timestamp(), 1),
        (make_timestamp(hours=1), make_timestamp(hours=1), 1),
    ]
    source.add("registry_events", [middle | {"received_at": make_timestamp(99)}])
    assert collect_sessions() == [(make_timestamp(), make_timestamp(hours=1), 3)]


def test_late_cancellation_matches_all_notices_in_preceding_week(spark, source, output):
    def make_notice(event_id: int, days: int) -> dict:
        return make_webhook_event(
            event_id,
            1,
            '{"cessation_date": "2025-06-30"}',
            modified_at=make_timestamp(days),
        )

    def make_cancellation(event_id: int, days: int) -> dict:
        return make_subscription_event(
            event_id,
            event_id,
            1,
            original_status="discontinued",
            updated_at=make_timestamp(days),
        )

    source.add(
        "registry_events",
        [make_notice(1, -8), make_notice(2, -7), make_notice(3, 0), make_notice(4, 1)],
    )
    source.add(
        "subscription_events",
        [make_cancellation(1, -8), make_cancellation(2, 7), make_cancellation(3, 8)],
    )
    stream_cessation_cancellations(spark, source.path, output)
    source.add("subscription_events", [make_cancellation(4, 0)])
    matched_df = stream_cessation_cancellations(spark, source.path, output)
    assert collect_sorted_rows(
        matched_df, "notice_id", "cancellations", "first_cancelled_at"
    ) == [
        (1, 1, make_timestamp(-8)),
        (2, 1, make_timestamp(0)),
        (3, 2, make_timestamp(0)),
        (4, 2, make_timestamp(7)),
    ]


def test_invalid_replies_are_deduplicated_and_stored_with_raw_text(
    spark, source, output
):
    # These replies are synthetic test data.
    source.add(
        "replies",
        [make_reply_row(1, " Sorry, too long. "), make_reply_row(2, "[]")] * 2,
    )
    health_df = stream_reply_health(spark, source.path, output)
    assert collect_sorted_rows(health_df, "reply_count", "other_json", "invalid") == [
        (2, 1, 1)
    ]
    invalid_df = spark.read.parquet(f"{output}/invalid")
    assert collect_sorted_rows(invalid_df, "reply_id", "reply") == [
        (1, " Sorry, too long. ")
    ]
