"""Tests that loads produce the same table regardless of batching, order or interruptions."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import udf

from duetide.catalog import JOBS
from duetide.operators.skew import HOT_KEY_MIN_ROWS
from duetide.plans.loading.change_feed import merge_change_feed
from duetide.plans.loading.deliveries import load_delivery
from duetide.plans.loading.versions import merge_into_history
from duetide.plans.loading.webhooks import replay_events
from duetide.sources.outputs import Update
from duetide.sources.partitions import PartitionedTable
from duetide.sources.tables import read_table
from tests import awkward
from tests.support import (
    Stopped,
    assert_matches_spec,
    make_timestamp,
    list_data_files,
    day,
    get_final_plan,
    create_source_df,
    collect_sorted_rows,
    measure_shuffle_bytes,
    make_snapshot_row,
    stop_at_publication,
    make_subscription_row,
    make_subscription_event,
    make_webhook_event,
)


@pytest.mark.parametrize("order", [(0, 1, 0), (1, 0)])
def test_snapshot_merge_is_order_independent_and_idempotent(spark, output, order):
    deliveries = [
        [
            make_snapshot_row(1, next_fye_to_file="TBC"),
            make_snapshot_row(2, day=day(-1), next_fye_to_file=""),
        ],
        [
            make_snapshot_row(1, loaded_at=make_timestamp(2)),
            make_snapshot_row(3, next_fye_to_file=None),
        ]
        * 2,
    ]
    for index in order:
        load_delivery(create_source_df(spark, "portfolio", deliveries[index]), output)
    snapshot_df = spark.read.parquet(f"{output}/snapshot")
    assert collect_sorted_rows(snapshot_df, "companyid", "day", "next_fye_to_file") == [
        (1, day(0), date(2024, 12, 31)),
        (2, day(-1), None),
        (3, day(0), None),
    ]
    unparseable_df = spark.read.parquet(f"{output}/unreadable_year_ends")
    assert collect_sorted_rows(unparseable_df, "companyid", "unreadable_year_end") == [
        (2, "")
    ]


def test_snapshot_load_preserves_other_partitions_and_recovers_from_interruption(
    spark, output
):
    def read_company_ids(table: str) -> list[tuple]:
        return collect_sorted_rows(spark.read.parquet(f"{output}/{table}"), "companyid")

    load_delivery(
        create_source_df(
            spark,
            "portfolio",
            [make_snapshot_row(1, day=day(-1)), make_snapshot_row(1)],
        ),
        output,
    )
    previous_day_files = list_data_files(f"{output}/snapshot/day=2025-04-27")
    late_df = create_source_df(
        spark, "portfolio", [make_snapshot_row(2, next_fye_to_file="TBC")]
    )
    for completed, expected_ids in ((False, [(1,), (1,)]), (True, [(1,), (1,), (2,)])):
        with stop_at_publication(1, completed=completed), pytest.raises(Stopped):
            load_delivery(late_df, output)
        assert read_company_ids("snapshot") == expected_ids
    load_delivery(late_df, output)
    assert read_company_ids("snapshot") == [(1,), (1,), (2,)]
    assert read_company_ids("unreadable_year_ends") == [(2,)]
    assert previous_day_files and previous_day_files < list_data_files(
        f"{output}/snapshot"
    )


def test_large_partition_merge_shuffles_only_rows_with_duplicate_keys(
    spark, source, output, monkeypatch
):
    shuffle_bytes = {}
    original_write = Update.partitions

    def record_shuffle_and_write(update, name, df, *args, **kwargs):
        shuffle_bytes[name] = measure_shuffle_bytes(df)
        original_write(update, name, df, *args, **kwargs)

    row_count = 6000
    corrected_row = make_snapshot_row(
        1, loaded_at=make_timestamp(2), next_fye_to_file="TBC"
    )
    source.add("portfolio", [make_snapshot_row(n) for n in range(row_count)])
    source.add("portfolio", [make_snapshot_row(0), corrected_row])
    with monkeypatch.context() as patch:
        patch.setattr(Update, "partitions", record_shuffle_and_write)
        counts_df = JOBS["snapshot_load"](spark, source.path, output)
    assert collect_sorted_rows(counts_df) == [
        (day(0), row_count + 2, 1, 1, row_count, 1, 1)
    ]
    assert 0 < shuffle_bytes["snapshot"] < 100 * row_count

    late_rows = [
        make_snapshot_row(n, loaded_at=make_timestamp(1)) for n in (1, 2, row_count)
    ]
    load_delivery(create_source_df(spark, "portfolio", late_rows).coalesce(1), output)
    expected = dict.fromkeys(range(row_count), make_timestamp(hours=1)) | {
        1: make_timestamp(2),
        2: make_timestamp(1),
        row_count: make_timestamp(1),
    }
    snapshot_df = spark.read.parquet(f"{output}/snapshot")
    assert collect_sorted_rows(snapshot_df, "companyid", "loaded_at") == sorted(
        expected.items()
    )


def test_initial_load_scans_source_at_most_three_times_and_leaves_nothing_cached(
    spark, source, output
):
    row_count, sc = 6000, spark.sparkContext
    rows_read = sc.accumulator(0)
    initial_cached_count = sc._jsc.getPersistentRDDs().size()

    @udf("boolean")
    def count_row(_):
        rows_read.add(1)
        return True

    source.add(
        "portfolio", [make_snapshot_row(n % (row_count - 10)) for n in range(row_count)]
    )
    instrumented_df = read_table(spark, source.path, "portfolio").where(
        count_row("companyid")
    )
    instrumented_df.createGlobalTempView("portfolio")
    try:
        counts_df = JOBS["snapshot_load"](spark, "catalog:global_temp", output)
        assert sc._jsc.getPersistentRDDs().size() <= initial_cached_count
    finally:
        spark.catalog.dropGlobalTempView("portfolio")
    assert collect_sorted_rows(counts_df) == [
        (day(0), row_count, 10, 0, row_count - 10, 0, 0)
    ]
    assert row_count <= rows_read.value <= 3 * row_count


@pytest.mark.parametrize("plain", [0, 6000])
def test_initial_load_and_rerun_handle_null_keys_consistently(
    spark, source, output, plain
):
    edge_case_rows = [
        make_snapshot_row(None, next_fye_to_file="TBC"),
        make_snapshot_row(-1, loaded_at=None, next_fye_to_file=""),
        make_snapshot_row(-2, day=None, loaded_at=make_timestamp(5)),
        *[make_snapshot_row(-3, next_fye_to_file="TBC")] * 2,
        make_snapshot_row(-3, loaded_at=make_timestamp(1)),
        make_snapshot_row(-4),
        *[
            make_snapshot_row(
                -4, loaded_at=make_timestamp(2), next_fye_to_file="2024-02-30"
            )
        ]
        * 2,
    ]
    source.add(
        "portfolio", edge_case_rows + [make_snapshot_row(n) for n in range(plain)]
    )
    for _ in range(2):
        counts_df = JOBS["snapshot_load"](spark, source.path, output)
        assert collect_sorted_rows(counts_df) == [
            (day(0), plain + 8, 4, 0, plain + 4, 3, 2)
        ]
        unparseable_df = spark.read.parquet(f"{output}/unreadable_year_ends")
        assert collect_sorted_rows(unparseable_df) == [
            (-4, make_timestamp(2), "2024-02-30", day(0))
        ]
        assert spark.read.parquet(f"{output}/snapshot").count() == plain + 5
        assert Path(output, "_loaded_through").read_text() == day(5).isoformat()


def test_empty_load_returns_no_counts_and_writes_no_watermark(spark, source, output):
    assert collect_sorted_rows(JOBS["snapshot_load"](spark, source.path, output)) == []
    assert not Path(output, "_loaded_through").exists()


def test_small_input_files_for_one_day_are_compacted_into_one_file(
    spark, source, output
):
    for company_id in range(4):
        source.add("portfolio", [make_snapshot_row(company_id)])
    JOBS["snapshot_load"](spark, source.path, output)
    assert len(list_data_files(f"{output}/snapshot")) == 1


@pytest.mark.parametrize("job", ["snapshot_load", "company_history"])
def test_incremental_run_with_loaded_since_matches_spec(spark, source, output, job):
    source.add(
        "portfolio",
        [
            make_snapshot_row(1, day=day(n), loaded_at=make_timestamp(n))
            for n in (-3, -2, -1)
        ],
    )
    JOBS[job](spark, source.path, output)
    source.add(
        "portfolio",
        [
            make_snapshot_row(1),
            make_snapshot_row(1, day=day(-2), loaded_at=make_timestamp(), tier="new"),
        ],
    )
    assert_matches_spec(JOBS[job](spark, source.path, output, day(0)), job, source.path)
    assert_matches_spec(
        JOBS[job](spark, source.path, loaded_since=day(0)), job, source.path
    )


def test_incremental_load_recounts_only_affected_days_and_leaves_no_gap(
    spark, source, output
):
    def make_row(
        company_id: int, day_offset: int, delay_days: int = 0, **overrides: object
    ) -> dict:
        return make_snapshot_row(
            company_id,
            day=day(day_offset),
            loaded_at=make_timestamp(day_offset + delay_days),
            **overrides,
        )

    source.add(
        "portfolio",
        [make_row(1, -9), make_row(1, -8), make_row(1, -8), make_row(1, -5)],
    )
    JOBS["snapshot_load"](spark, source.path, output)
    source.add(
        "portfolio",
        [
            make_row(1, -8, 8, next_fye_to_file="TBC"),
            make_row(2, -8, 6),
            make_row(1, 0),
        ],
    )
    # This duplicate of an old row would change the counts if its day were reprocessed.
    source.add("portfolio", [make_row(1, -9)])
    assert collect_sorted_rows(
        JOBS["snapshot_load"](spark, source.path, output, loaded_since=day(0))
    ) == [
        (day(-9), 1, 0, 0, 1, 0, 0),
        (day(-8), 4, 1, 1, 2, 1, 2),
        (day(-5), 1, 0, 0, 1, 0, 0),
        (day(0), 1, 0, 0, 1, 0, 0),
    ]


def test_incremental_history_with_late_and_replayed_rows_matches_full_build(
    spark, source, output
):
    rows = awkward.tables(seed=2)["portfolio"]
    source.add("portfolio", rows)
    late_rows = [row for row in rows[:400] if row["day"] > day(-20)]
    on_time_rows = [row for row in rows if row not in late_rows]
    deliveries = [
        [row for row in on_time_rows if row["day"] < day(-5)],
        [row for row in on_time_rows if row["day"] >= day(-5)],
        late_rows[:3],
        [],
    ]
    for delivery in deliveries:
        merge_into_history(create_source_df(spark, "portfolio", delivery), output)
    with stop_at_publication(1, completed=False), pytest.raises(Stopped):
        merge_into_history(create_source_df(spark, "portfolio", late_rows), output)
    merged_df = merge_into_history(
        create_source_df(spark, "portfolio", late_rows), output
    )
    assert_matches_spec(merged_df, "company_history", source.path)


def test_initial_history_load_writes_both_tables_from_one_cached_aggregation(
    spark, output, monkeypatch
):
    plans = {}
    original_overwrite = PartitionedTable.overwrite

    def record_plan_and_overwrite(table, update, df):
        plans[table.name] = get_final_plan(df).partition("InMemoryRelation")
        return original_overwrite(table, update, df)

    monkeypatch.setattr(PartitionedTable, "overwrite", record_plan_and_overwrite)
    base_df = create_source_df(
        spark,
        "portfolio",
        [make_snapshot_row(1, day=day(-1), tier="old"), make_snapshot_row(2)],
    )
    hot_key_df = (
        spark.range(3 * HOT_KEY_MIN_ROWS)
        .crossJoin(create_source_df(spark, "portfolio", [make_snapshot_row(1)]))
        .drop("id")
    )
    versions_df = merge_into_history(base_df.union(hot_key_df), output)
    assert collect_sorted_rows(versions_df, "company_id", "version_no") == [
        (1, 1),
        (1, 2),
        (2, 1),
    ]
    assert plans.keys() == {"days", "versions"}
    for downstream_plan, _, cached_plan in plans.values():
        assert "Exchange" not in downstream_plan
        assert "Partial" in cached_plan


def test_initial_history_load_handles_nulls_duplicates_and_empty_input(spark, output):
    rows = [
        *[make_snapshot_row(1, day=day(-3))] * 2,
        make_snapshot_row(1, day=day(-2), tier="", loaded_at=None),
        make_snapshot_row(1, day=day(-1), tier="overruled", loaded_at=None),
        make_snapshot_row(1, day=day(-1)),
        make_snapshot_row(1),
        make_snapshot_row(2, day=None, tier="undated"),
        make_snapshot_row(2),
        make_snapshot_row(None, tier="overruled"),
        make_snapshot_row(None, tier="nameless", loaded_at=make_timestamp(1)),
    ]
    expected = [
        (None, 1, "nameless", day(0), None, day(0)),
        (1, 1, None, day(-3), day(-2), day(-3)),
        (1, 2, "", day(-2), day(-1), day(-2)),
        (1, 3, None, day(-1), None, day(0)),
        (2, 1, "undated", None, day(0), None),
        (2, 2, None, day(0), None, day(0)),
    ]
    columns = (
        "company_id",
        "version_no",
        "tier",
        "valid_from",
        "valid_to",
        "last_seen",
    )
    versions_df = merge_into_history(create_source_df(spark, "portfolio", rows), output)
    assert collect_sorted_rows(versions_df, *columns) == expected
    assert spark.read.parquet(f"{output}/days").count() == 7
    assert merge_into_history(
        create_source_df(spark, "portfolio", []), f"{output}-empty"
    ).isEmpty()


def test_delete_supersedes_older_upsert_from_later_batch(spark, output):
    def merge_events(*events, base_df=None):
        merged_df = merge_change_feed(
            create_source_df(spark, "subscription_events", events), output, base_df
        )
        return collect_sorted_rows(merged_df, "subscription_id", "last_event_id")

    base_df = create_source_df(
        spark,
        "subscriptions",
        [make_subscription_row(1, 1), make_subscription_row(2, 1)],
    )
    deletes = [
        make_subscription_event(5, 1, 1, event_kind="delete"),
        make_subscription_event(6, 9, 1, event_kind="delete"),
    ]
    assert merge_events(*deletes, base_df=base_df) == [(2, None)]
    unknown_kind_event = make_subscription_event(7, 2, 1, event_kind="UPSERT")
    assert merge_events(
        make_subscription_event(4, 1, 1), unknown_kind_event, unknown_kind_event
    ) == [(2, None)]

    newer_upsert = make_subscription_event(3, 1, 1, updated_at=make_timestamp(1))
    with stop_at_publication(1, completed=False), pytest.raises(Stopped):
        merge_events(newer_upsert, unknown_kind_event)
    assert merge_events() == [(2, None)]
    assert merge_events(newer_upsert, unknown_kind_event) == [(1, 3), (2, None)]
    rejected_df = spark.read.parquet(f"{output}/rejected")
    assert collect_sorted_rows(rejected_df, "event_id") == [(7,)]


def test_replay_applies_partial_updates_and_quarantines_invalid_events(spark, output):
    # All payloads, including the malformed ones, are synthetic.
    events = [
        make_webhook_event(1, 1, '{"reason_exemption": "forgotten"}'),
        make_webhook_event(2, 1, "{", event_kind="delete"),
        make_webhook_event(
            3, 1, '{"exemption": "No", "exemption": "Yes", "is_core_client": "Yes"}'
        ),
        make_webhook_event(
            4, 1, '{"is_core_client": null, "origin": {"exemption": "No"}}'
        ),
        make_webhook_event(5, 1, "{}", event_kind=None),
        make_webhook_event(6, 1, None),
        make_webhook_event(7, 1, '{"exemption": "No"} and more'),
        make_webhook_event(8, 1, "[]"),
    ]
    records_df = replay_events(
        create_source_df(spark, "registry_events", events * 2), output
    )
    assert collect_sorted_rows(records_df) == [
        (1, "FIRM_SG", "Yes", None, None, None, 2, make_timestamp())
    ]
    quarantine_df = spark.read.parquet(f"{output}/quarantine")
    assert collect_sorted_rows(quarantine_df, "event_id", "payload", "reason") == [
        (5, "{}", "unknown_kind"),
        (6, None, "missing_payload"),
        (7, '{"exemption": "No"} and more', "invalid_json"),
        (8, "[]", "not_an_object"),
    ]
