"""Tests for physical plan properties that jobs rely on with large tables and skewed keys."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    date_from_unix_date,
    left,
    lit,
    sha1,
    spark_partition_id,
    timestamp_seconds,
    when,
)

from duetide.catalog import JOBS
from duetide.operators import similarity
from duetide.operators.joins import (
    skew_safe_left_join,
    lookup_join,
    repeat_rows,
    salted_lookup_join,
)
from duetide.operators.running import SLICE_COLUMN, assign_range_slices
from duetide.operators.skew import HOT_KEY_MIN_ROWS, find_hot_keys
from duetide.plans.identity import names
from duetide.plans.portfolio.snapshot import company_days, company_timelines
from duetide.session import configured
from duetide.sources.scratch import materialize
from tests.support import (
    CLUSTER_LIKE_CONF,
    assert_same_rows,
    get_final_plan,
    make_snapshot_row,
)

NUM_ROWS = 60_000


@pytest.fixture(autouse=True)
def large_table_settings(spark):
    small_thresholds = {
        "spark.sql.shuffle.partitions": "24",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.maxMetadataStringLength": "2000",
    }
    with configured(spark, CLUSTER_LIKE_CONF | small_thresholds):
        yield


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    key = when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("key")
    text = sha1(col("id").cast("string")).alias("text")
    return spark.range(0, NUM_ROWS, 1, 8).select("id", key, text)


def largest_task_share(df) -> float:
    partition_ids = df.withColumn("task", spark_partition_id()).toPandas().task
    return partition_ids.value_counts(normalize=True).max()


def test_lookup_join_on_aggregate_splits_hot_key_unlike_plain_join(skewed):
    lookup_df = skewed.groupBy("key").count()
    assert "skew=true" not in get_final_plan(skewed.join(lookup_df, "key", "left"))
    assert "skew=true" in get_final_plan(lookup_join(skewed, lookup_df, ["key"]))


def test_salted_join_distributes_hot_and_null_keys_without_aqe(spark, skewed):
    df = skewed.withColumn("key", when(col("id") % 3 < 2, col("key") * 2**33))
    lookup_df = df.groupBy("key").count()
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = salted_lookup_join(
            df, lookup_df, ["key"], find_hot_keys(df, "key", hot_rows=1000)
        )
        assert largest_task_share(joined_df) < 0.12
        assert_same_rows(
            joined_df, df.join(lookup_df, "key", "left").select(*joined_df.columns)
        )


def test_salted_join_distributes_identical_rows_across_partitions(spark):
    duplicates_df = spark.range(0, NUM_ROWS, 1, 2).select((col("id") * 0).alias("key"))
    lookup_df = spark.range(5).select(
        col("id").alias("key"), lit("known").alias("fact")
    )
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = salted_lookup_join(
            duplicates_df, lookup_df, ["key"], {0: 16}, scanned=True
        )
        assert largest_task_share(joined_df) < 0.3
        assert joined_df.where("fact = 'known'").count() == NUM_ROWS


def test_skew_safe_left_join_splits_right_side_hot_key(spark, skewed):
    keys_df = spark.range(NUM_ROWS).toDF("key")
    assert "skew=true" not in get_final_plan(keys_df.join(skewed, "key", "left"))
    assert "skew=true" in get_final_plan(
        skew_safe_left_join(keys_df, skewed, "key", hot_rows=1000)
    )


def test_range_slices_split_hot_key(skewed):
    slice_sizes_df = (
        assign_range_slices(skewed, ["key", "id"]).groupBy(SLICE_COLUMN).count()
    )
    assert slice_sizes_df.agg(F.max("count")).first()[0] < NUM_ROWS / 10


def test_timelines_deduplicate_before_shuffle_only_for_hot_keys(spark):
    raw_df = spark.range(3 * HOT_KEY_MIN_ROWS).select(
        when(col("id") < 1000, col("id")).otherwise(0).alias("companyid"),
        date_from_unix_date((col("id") % 50).cast("int")).alias("day"),
        timestamp_seconds("id").alias("loaded_at"),
        "id",
    )
    assert find_hot_keys(raw_df, "companyid").keys() == {0}
    timelines_df = company_timelines(raw_df, "id")
    assert_same_rows(timelines_df, company_days(raw_df, "id"))
    assert "Partial" in get_final_plan(timelines_df)
    assert "Partial" not in get_final_plan(
        company_timelines(raw_df.where("companyid > 0"), "id")
    )


def test_repeat_rows_distributes_copies_across_partitions(spark):
    assert (
        largest_task_share(repeat_rows(spark.range(1), lit(NUM_ROWS), chunk=100)) < 0.1
    )


def test_pairs_for_frequent_name_are_distributed_across_partitions(
    spark, source, monkeypatch
):
    monkeypatch.setattr(names, "BLOCK_SIZE", 5)
    source.add(
        "portfolio",
        [make_snapshot_row(n, companyname="SHELF COMPANY") for n in range(300)],
    )
    pairs_df = names.similar_company_names(spark, source.path)
    assert pairs_df.distinct().count() == pairs_df.count() == 300 * 299 // 2
    assert largest_task_share(pairs_df) < 0.2


def test_similarity_intermediate_rows_stay_bounded_with_long_common_suffix(
    spark, monkeypatch
):
    row_counts = []

    def materialize_and_count(df, label):
        materialized_df = materialize(df, label)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(similarity, "materialize", materialize_and_count)
    unique_prefix = left(sha1(col("id").cast("string")), lit(12))
    names_df = spark.range(500).select(concat(unique_prefix, lit("andassociates" * 5)))
    assert similarity.find_similar_texts(names_df, None, 2).isEmpty()
    assert len(row_counts) > 3 and max(row_counts) <= 2 * 500


def test_priority_list_prunes_scan_and_limits_groups_before_each_shuffle(spark, sample):
    plan = get_final_plan(JOBS["priority_list"](spark, sample))
    ((pushed_filters, read_schema),) = re.findall(
        r"PushedFilters: (.*), ReadSchema: (.*)", plan
    )
    assert "EqualTo(day,2025-04-28)" in pushed_filters
    assert "EqualTo(entity_code,FIRM_SG)" in pushed_filters
    assert "In(staff_grouping" in pushed_filters
    assert read_schema.count(":") == 11
    limited_shuffles = re.findall(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)
    assert len(limited_shuffles) == plan.count("Exchange") == 2


@pytest.mark.parametrize(
    "job", ["snapshot_gaps", "snapshot_changes", "inactive_spells", "backlog_spikes"]
)
def test_company_timeline_jobs_shuffle_once(spark, sample, job):
    assert get_final_plan(JOBS[job](spark, sample)).count("Exchange") == 1


def test_portfolio_prepared_skips_registry_and_pushes_down_extension_filter(
    spark, sample
):
    plan = get_final_plan(JOBS["portfolio_prepared"](spark, sample))
    assert "registry" not in plan
    assert "EqualTo(internalname,extension_of_time_agm)" in plan


@pytest.mark.parametrize(
    "job", ["reply_entries", "reply_rule_audit", "core_client_as_of"]
)
def test_json_is_parsed_once_in_jvm(spark, sample, job):
    plan = get_final_plan(JOBS[job](spark, sample))
    assert plan.count("parseJson") == 1
    assert "Python" not in plan


@pytest.mark.parametrize(
    ("job", "scans", "shuffles"),
    [
        ("portfolio_wide", 3, 5),
        ("priority_ranking_full", 2, 5),
        ("group_prompts", 2, 3),
    ],
)
def test_scan_and_shuffle_counts_stay_within_limits(
    spark, sample, job, scans, shuffles
):
    plan = get_final_plan(JOBS[job](spark, sample))
    assert plan.count("FileScan") <= scans
    assert len(re.findall(r"\bExchange", plan)) <= shuffles


def test_splitting_large_buckets_preserves_similarity_matches(spark, monkeypatch):
    names_df = spark.range(200).select(concat(lit("shelfcompany"), col("id") * 7))
    expected = similarity.find_similar_texts(names_df, None, 2).toArrow()
    monkeypatch.setattr(similarity, "TEXTS_PER_PART", 3)
    assert_same_rows(similarity.find_similar_texts(names_df, None, 2), expected)
