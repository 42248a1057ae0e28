"""Tests for portfolio extraction, cleaning and CSV export."""

import csv
from datetime import date
from decimal import Decimal
from functools import reduce
from pathlib import Path

from pyspark.sql import DataFrame

from duetide import Settings
from duetide.operators.cleaning import clean_by_type
from duetide.plans.chat.export import group_csv_export
from duetide.plans.portfolio.extract import portfolio_extract, portfolio_prepared
from tests.support import (
    assert_same_rows,
    make_timestamp,
    collect_sorted_rows,
    make_snapshot_row,
    make_subscription_row,
)


def test_joins_fan_out_extract_but_prepared_rows_are_deduplicated(spark, source):
    source.add("portfolio", [make_snapshot_row(1, sb_stock_l_3mos=5)] * 2)
    entities = ["FIRM_SG"] * 3 + ["FIRM_HK"]
    source.add(
        "registry", [{"companyid": 1, "entitycode": entity} for entity in entities]
    )
    source.add(
        "subscriptions",
        [
            make_subscription_row(1, 1),
            make_subscription_row(2, 1),
            make_subscription_row(3, 1, company_status=None),
        ],
    )
    columns = ("unreconciled_statements_firmbooks", "accountant", "next_fye_to_file")
    extract_df = portfolio_extract(spark, source.path)
    assert collect_sorted_rows(extract_df, *columns) == [(None, None, "2024-12-31")] * (
        2 * 3 * 2
    )
    prepared_df = portfolio_prepared(spark, source.path)
    assert collect_sorted_rows(prepared_df, *columns) == [(0, "0", date(2025, 8, 30))]


def test_extract_matches_union_of_per_group_extracts(spark, sample):
    group_settings = [
        Settings(staff_groups=(group,)) for group in Settings().staff_groups
    ]
    group_dfs = [
        portfolio_extract(spark, sample, settings) for settings in group_settings
    ]
    assert_same_rows(
        portfolio_extract(spark, sample), reduce(DataFrame.union, group_dfs)
    )


def test_flagged_policy_extends_deadline_only_for_flagged_companies(spark, source):
    source.add(
        "portfolio",
        [make_snapshot_row(n, next_fye_to_file="2023-08-31") for n in (1, 2)],
    )
    source.add("subscriptions", [make_subscription_row(1, 1)])
    prepared_df = portfolio_prepared(
        spark, source.path, Settings(extension_policy="flagged")
    )
    assert collect_sorted_rows(
        prepared_df, "company_id", "next_fye_to_file", "eot_extension"
    ) == [
        (1, date(2024, 4, 29), "extension_of_time_agm"),
        (2, date(2024, 2, 29), "0"),
    ]


def test_clean_by_type_supports_arbitrary_schema(spark):
    schema = "n int, `rate.net` double, price decimal(5,2), note string, flag boolean, since date"
    null_row = (None,) * 6
    df = spark.createDataFrame(
        [null_row, null_row, (0, float("nan"), None, "0", None, None)], schema
    )
    cleaned_df = clean_by_type(df, drop=["companyid"])
    assert cleaned_df.dtypes == df.dtypes
    assert (
        collect_sorted_rows(cleaned_df) == [(0, 0.0, Decimal(0), "0", None, None)] * 2
    )


def test_csv_export_round_trips_special_characters_and_overwrites_on_rerun(
    spark, source, output
):
    names = ["#1", " a ", "a,b", 'say "hi"', '"', "a\\", 'a\\"b', "岚🌿", ""]
    names += ["a\nb", "a\rb", "a\r\nb", "\n"]
    upload_fields = {"r_max_createdat": make_timestamp(hours=13, seconds=1.9)}
    source.add(
        "portfolio",
        [
            make_snapshot_row(n, companyname=x, **upload_fields)
            for n, x in enumerate(names)
        ],
    )
    source.add("portfolio", [make_snapshot_row(99, staff_grouping="ampoc 2")])
    group_csv_export(spark, source.path, output=output)
    records_df = group_csv_export(
        spark, source.path, Settings(staff_groups=("ampoc 1",)), output
    )

    assert collect_sorted_rows(records_df, "company_id", "csv_record")[0] == (
        0,
        "#1,0,0,None,2025-08-30,0,No Software,2025-04-28 13:00:01+00:00,,0,0,0",
    )
    export_dir = Path(output, "export")
    assert [path.name for path in export_dir.glob("staff_grouping=*")] == [
        "staff_grouping=ampoc 1"
    ]
    parsed_rows = []
    for file in export_dir.glob("*/*.csv"):
        with file.open(encoding="utf-8", newline="") as csv_file:
            parsed_rows += csv.DictReader(csv_file)
    parsed_rows.sort(key=lambda row: int(row["company_id"]))
    assert [row["company_name"] for row in parsed_rows] == names
    csv_text = b"".join(
        file.read_bytes() for file in export_dir.glob("*/*.csv")
    ).decode("utf-8")
    returned_records = [
        record for (record,) in collect_sorted_rows(records_df, "csv_record")
    ]
    assert len(returned_records) == len(names)
    assert all(f"\n{record}\n" in csv_text for record in returned_records)
