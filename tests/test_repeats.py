"""Tests that deduplication finds every duplicate while avoiding a shuffle of unique rows."""

import re

import pytest
from pyspark.sql.functions import col, rpad

from duetide.operators import repeats
from duetide.operators.cleaning import clean_by_type, fill_by_type
from duetide.plans.portfolio.extract import portfolio_clean_by_type
from duetide.session import configured
from tests.support import (
    assert_same_rows,
    get_final_plan,
    collect_sorted_rows,
    measure_shuffle_bytes,
    make_snapshot_row,
)


def test_deduplication_shuffles_only_duplicate_rows(spark):
    num_rows, row_width = 5000, 1000
    text = rpad((col("id") % (num_rows - 50)).cast("string"), row_width, "x")
    cleaned_df = clean_by_type(spark.range(num_rows).select(text.alias("text")))
    assert 0 < measure_shuffle_bytes(cleaned_df) < num_rows * row_width / 5
    assert cleaned_df.count() == num_rows - 50


@pytest.mark.parametrize("words", [1, repeats.FILTER_WORDS])
def test_deduplication_is_exact_with_hash_collisions_and_saturated_filter(
    spark, monkeypatch, words
):
    monkeypatch.setattr(repeats, "FILTER_WORDS", words)
    # Spark's hash function skips nulls, so these two rows collide.
    colliding_rows = [(1, None, None), (None, 1, None)]
    duplicate_rows = [
        (None, None, None),
        (2, 2, float("nan")),
        *((n, n, 0.5) for n in range(100)),
    ] * 2
    signed_zero_rows = [(3, 3, 0.0), (3, 3, -0.0)]
    unique_rows = [(n, 0, 1.5) for n in range(100)]
    df = spark.createDataFrame(
        colliding_rows + duplicate_rows + signed_zero_rows + unique_rows,
        "count int, b int, rate double",
    )
    assert_same_rows(clean_by_type(df), fill_by_type(df.distinct()))


def test_snapshot_duplicate_detection_scans_only_key_columns(spark, source):
    source.add(
        "portfolio", [make_snapshot_row(1), make_snapshot_row(1), make_snapshot_row(2)]
    )
    with configured(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = get_final_plan(portfolio_clean_by_type(spark, source.path))
    read_schemas = re.findall(r"ReadSchema: (.*)", plan)
    assert "struct<day:date,companyid:bigint,loaded_at:timestamp>" in read_schemas
    assert sum("companyname" in schema for schema in read_schemas) <= 2


def test_rows_with_same_key_are_compared_on_all_columns(spark, source):
    assert portfolio_clean_by_type(spark, source.path).isEmpty()
    null_keys = {"companyid": None, "day": None, "loaded_at": None}
    tiers = (None, "", "0", "gold")
    rows = [
        make_snapshot_row(1, tier=tier) | keys
        for tier in tiers
        for keys in ({}, null_keys)
    ]
    for _ in range(2):
        source.add("portfolio", rows)
    cleaned_df = portfolio_clean_by_type(spark, source.path)
    assert collect_sorted_rows(cleaned_df, "tier") == sorted(
        [("",), ("0",), ("0",), ("gold",)] * 2
    )
