"""Tests for source readers, scratch storage and output publishing."""

import itertools
from contextlib import suppress
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql.functions import col, lit, to_date

from duetide.plans.priority.lists import priority_list
from duetide.sources import files
from duetide.sources.outputs import Output
from duetide.sources.partitions import PartitionedTable
from duetide.sources.scratch import materialize, scratch_scope, shared_folder
from duetide.sources.tables import (
    MissingColumnError,
    conform_to_schema,
    read_table,
    stream_table,
)
from duetide.streaming.snapshots import stream_last_reconciliation
from tests.support import (
    Stopped,
    list_data_files,
    day,
    get_final_plan,
    create_source_df,
    collect_sorted_rows,
    make_snapshot_row,
    stop_at_publication,
)


@pytest.mark.parametrize("read", [read_table, stream_table])
def test_missing_column_error_includes_column_name(spark, tmp_path, read):
    incomplete_df = create_source_df(spark, "portfolio", [make_snapshot_row(1)]).drop(
        "tier"
    )
    incomplete_df.write.parquet(f"{tmp_path}/portfolio.parquet")
    with pytest.raises(MissingColumnError, match="tier"):
        read(spark, str(tmp_path), "portfolio")


def test_conform_to_schema_accepts_case_differences_narrower_types_and_extra_columns(
    spark,
):
    expected_df = create_source_df(spark, "portfolio", [make_snapshot_row(1)])
    input_df = expected_df.withColumns(
        {
            "CompanyID": col("companyid").cast("int"),
            "next_fye_to_file": to_date("next_fye_to_file"),
            "remark": lit("new"),
        }
    )
    assert conform_to_schema(input_df, "portfolio").dtypes == expected_df.dtypes
    assert collect_sorted_rows(
        conform_to_schema(input_df, "portfolio")
    ) == collect_sorted_rows(expected_df)


def test_day_partitioned_snapshot_supports_partition_pruning_and_streaming(
    spark, tmp_path
):
    df = create_source_df(
        spark,
        "portfolio",
        [make_snapshot_row(1, day=day(-1), recon_24h=1), make_snapshot_row(2)],
    )
    df.write.partitionBy("day").parquet(f"{tmp_path}/portfolio.parquet")
    priority_df = priority_list(spark, str(tmp_path))
    assert "PartitionFilters: [isnotnull(day" in get_final_plan(priority_df)
    assert collect_sorted_rows(priority_df, "company_id") == [(2,)]
    assert collect_sorted_rows(stream_last_reconciliation(spark, str(tmp_path))) == [
        (None, day(-1), day(0))
    ]


def test_reads_tables_from_catalog(spark):
    create_source_df(spark, "portfolio", [make_snapshot_row(1)]).createGlobalTempView(
        "portfolio"
    )
    try:
        assert collect_sorted_rows(
            priority_list(spark, "catalog:global_temp"), "company_id"
        ) == [(1,)]
    finally:
        spark.catalog.dropGlobalTempView("portfolio")


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    session = mock.Mock(conf={"spark.checkpoint.dir": "hdfs:///shared"})
    session.sparkContext.configure_mock(
        master="yarn", **{"getCheckpointDir.return_value": None}
    )
    assert shared_folder(session) == "hdfs:///shared"
    session.conf = {}
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(session)


def test_scratch_scope_removes_only_its_own_tables(spark):
    unscoped_df = materialize(spark.range(3), "outside")
    with scratch_scope(spark):
        scoped_files = materialize(spark.range(3), "inside").inputFiles()
    assert scoped_files and not any(files.exists(spark, path) for path in scoped_files)
    assert unscoped_df.count() == 3


def test_interrupted_write_preserves_previous_table_and_rerun_archives_it(
    spark, output
):
    def write_table(num_rows: int) -> None:
        with Output(spark, output).update() as update:
            update.table("numbers", spark.range(num_rows))

    write_table(2)
    Path(output, "notes.txt").write_text("not the job's")
    with stop_at_publication(1, completed=False), pytest.raises(Stopped):
        write_table(5)
    assert spark.read.parquet(f"{output}/numbers").count() == 2
    write_table(3)
    assert spark.read.parquet(f"{output}/numbers").count() == 3
    (archived_path,) = Path(output).glob("_replaced/*/numbers")
    assert spark.read.parquet(str(archived_path)).count() == 2
    assert Path(output, "notes.txt").exists()


def test_update_is_atomic_when_interrupted_at_any_file_move(spark, tmp_path):
    def publish(output_dir: str, text: str) -> None:
        with Output(spark, output_dir).update() as update:
            update.text("one", text)
            update.text("other", text)

    original_move, outcomes = files.move, []
    for fail_at in range(8):
        output_dir, move_counter = str(tmp_path / str(fail_at)), itertools.count()

        def move_or_fail(*args: object) -> None:
            if next(move_counter) == fail_at:
                raise Stopped
            original_move(*args)

        publish(output_dir, "old")
        with mock.patch.object(files, "move", move_or_fail), suppress(Stopped):
            publish(output_dir, "new")
        outcomes.append(tuple(map(Output(spark, output_dir).text, ("one", "other"))))
    assert outcomes == 3 * [("old", "old")] + 5 * [("new", "new")]


def test_upsert_matches_dict_semantics_and_can_delete_all_rows(spark, output):
    steps = [
        ({"a": 1, "b": 1, None: 1}, []),
        ({"a": 2}, ["a", "b"]),
        ({None: None}, ["unknown"]),
        ({"b": 4}, ["a"]),
        ({}, [None, "b"]),
    ]
    expected = {}
    for upserts, deleted_keys in steps:
        table = PartitionedTable(Output(spark, output), "values", bucket_key=["key"])
        upserts_df = spark.createDataFrame(
            list(upserts.items()), "key string, value int"
        )
        deletes_df = spark.createDataFrame(
            [(key,) for key in deleted_keys], "key string"
        )
        with table.output.update() as update:
            table.upsert(update, upserts_df, ["key"], remove=deletes_df)
        expected = {
            key: value for key, value in expected.items() if key not in deleted_keys
        } | upserts
        stored_rows = collect_sorted_rows(table.read())
        assert dict(stored_rows) == expected and len(stored_rows) == len(expected)
    assert table.read().dtypes == upserts_df.dtypes


def test_small_upsert_touches_one_bucket_and_leaves_no_orphan_files(spark, output):
    table = PartitionedTable(Output(spark, output), "numbers", bucket_key=["id"])

    def upsert(df) -> set[Path]:
        with table.output.update() as update:
            table.upsert(update, df, ["id"])
        return list_data_files(output)

    initial_files = upsert(spark.range(1000))
    entry_count = len(list(Path(output).rglob("*")))
    untouched_files = initial_files & upsert(spark.range(1))
    assert len(untouched_files) == len(initial_files) - 1 == 7
    # Deliberately corrupt the other buckets to verify that they are never read.
    for file in untouched_files:
        file.write_bytes(b"spoiled")
    for _ in range(3):
        upsert(spark.range(1))
    assert collect_sorted_rows(table.matching(spark.range(1), ["id"])) == [(0,)]
    assert len(list(Path(output).rglob("*"))) == entry_count
