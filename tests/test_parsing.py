"""Tests for parsing dates, name keys, code fences and JSON. All malformed input is synthetic."""

import itertools
import json
import random
from datetime import date

import pytest
from pyspark.sql.functions import col, isnotnull, lit

from duetide.functions.dates import filing_deadline, parse_date, utc_date, utc_hour
from duetide.functions.json_values import string_or_digits, with_parsed_json
from duetide.functions.text import name_key, unfence
from duetide.session import configured
from tests.support import make_timestamp, collect_sorted_rows


def create_text_df(spark, values):
    return spark.createDataFrame([(value,) for value in values], "text string")


def apply_column_function(spark, function, values) -> dict:
    return dict(
        collect_sorted_rows(
            create_text_df(spark, values).select("text", function(col("text")))
        )
    )


def test_parse_date_accepts_only_valid_dates_in_exact_format(spark):
    invalid_dates = [
        "2023-02-29",
        "2024-2-29",
        "2024-02-29 ",
        "2024-02-29\n",
        "0000-01-01",
        "TBC",
        "",
    ]
    expected = dict.fromkeys([*invalid_dates, None]) | {"2024-02-29": date(2024, 2, 29)}
    assert apply_column_function(spark, parse_date, expected) == expected


def test_filing_deadline_clamps_to_month_end_after_each_offset(spark):
    year_end = lit(date(2023, 8, 31))
    deadlines = [
        filing_deadline(year_end, flag) for flag in (None, lit(True), lit(False))
    ]
    assert tuple(spark.range(1).select(*deadlines).first()) == (
        date(2024, 4, 29),
        date(2024, 4, 29),
        date(2024, 2, 29),
    )


def test_utc_date_and_hour_ignore_session_timezone_and_handle_pre_epoch_timestamps(
    spark,
):
    timestamps = [
        make_timestamp(-30000, microseconds=-1),
        make_timestamp(microseconds=-1),
        make_timestamp(),
    ]
    with configured(spark, {"spark.sql.session.timeZone": "Asia/Kathmandu"}):
        df = spark.createDataFrame([(ts,) for ts in timestamps], "at timestamp")
        assert collect_sorted_rows(df.select(utc_date("at"), utc_hour("at"))) == [
            (ts.date(), ts.replace(minute=0, second=0, microsecond=0))
            for ts in timestamps
        ]


def test_name_keys_ignore_case_and_punctuation_but_not_accents(spark):
    expected = {" Café-24 岚 Pte. Ltd. 🌿": "café24岚pteltd", "A_b\nC": "abc"}
    expected |= dict.fromkeys(["...", None])
    assert apply_column_function(spark, name_key, expected) == expected


def test_unfence_matches_reference_for_fence_and_whitespace_combinations(spark):
    tokens = ["```", "`", "json", "x", "\n", "\xa0"]
    replies = {
        "".join(sequence)
        for n in range(6)
        for sequence in itertools.product(tokens, repeat=n)
    }

    def strip_code_fences(reply: str) -> str:
        reply = reply.strip()
        if reply.startswith("```"):
            reply = reply[3:].removeprefix("json")
        return reply.removesuffix("```").strip()

    assert apply_column_function(spark, unfence, replies) == {
        reply: strip_code_fences(reply) for reply in replies
    }


def test_json_parsing_accepts_standard_json_and_rejects_other_input(spark):
    tokens = [*'[]{},:"', '"a"', '"a":', "1", "-", "0", "1.5e3", "null"]
    tokens += ["NaN", "'a'", "\\", " ", "\n", "x"]
    rng = random.Random(0)
    candidates = {
        "".join(rng.choices(tokens, k=rng.randint(0, 6))) for _ in range(8000)
    }
    candidates |= {
        '{"a":1,"a":2}',
        '{"a":[1]}]',
        '{"a":1} thanks',
        "{},0]",
        '"\\u12"',
        '"a\tb"',
    }

    def is_valid_json(text: str) -> bool:
        try:
            json.loads(text, parse_constant=int)
        except ValueError:
            return False
        return True

    parsed_df = with_parsed_json(
        create_text_df(spark, candidates), "text", "value"
    ).where(isnotnull("value"))
    assert {text for (text,) in collect_sorted_rows(parsed_df.select("text"))} == {
        text for text in candidates if is_valid_json(text)
    }


def test_string_or_digits_accepts_only_strings_and_integers(spark):
    expected = {'" a\\n\\u00e9"': " a\né", "-7": "-7", "9" * 30: "9" * 30}
    expected |= dict.fromkeys(["1.0", "1e2", "true", "null", "[1]", "{}"])
    parsed_df = with_parsed_json(create_text_df(spark, expected), "text", "value")
    assert (
        dict(
            collect_sorted_rows(
                parsed_df.select("text", string_or_digits(col("value")))
            )
        )
        == expected
    )


def test_json_parsing_raises_on_conflicting_config_and_logs_config_changes(
    spark, caplog
):
    session = spark.newSession()
    conf_key = "spark.sql.variant.allowDuplicateKeys"
    session.conf.set(conf_key, "false")
    with pytest.raises(RuntimeError, match=conf_key):
        with_parsed_json(create_text_df(session, []), "text", "value")
    session.conf.unset(conf_key)
    with_parsed_json(create_text_df(session, []), "text", "value")
    assert conf_key in caplog.text
