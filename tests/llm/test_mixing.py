import math
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from duetide.llm.mixing import MixConfig, mix_sources, plan_mix
from duetide.llm.queries import source_mix
from tests.llm.corpus import (
    assert_no_python_or_cross_join,
    read_sample_texts,
    with_conflicting_columns,
    words,
)
from tests.support import collect_sorted_rows

DOCUMENT_SCHEMA = "doc_id bigint, source string, n bigint, q double"


def build_mix_plan(session, rows, config):
    return plan_mix(
        session.createDataFrame(rows, DOCUMENT_SCHEMA), config, col("n"), col("q")
    )


def test_excess_budget_is_redistributed_until_no_source_exceeds_its_cap(session):
    sizes = {"B": 1, "a": 10, "z": 0, "é": 2000, None: 989}
    rows = [
        (doc_id, source, 1, 1.0)
        for source, size in sizes.items()
        for doc_id in range(size)
    ]
    plan_df = build_mix_plan(session, rows, MixConfig(weights=(5, 2, 1)))
    assert_no_python_or_cross_join(plan_df)
    totals_df = plan_df.groupBy("source", "source_size", "target").agg(
        F.sum("taken").alias("taken"),
        F.min("copies").alias("least"),
        F.max("copies").alias("most"),
    )
    assert {row[0]: row[1:] for row in collect_sorted_rows(totals_df)} == {
        "B": (1, 3, 3, 3, 3),
        "a": (10, 30, 30, 3, 3),
        "é": (2000, pytest.approx(2967 / 6), 494, 0, 1),
        None: (989, pytest.approx(2967 * 5 / 6), 2472, 2, 3),
    }


def test_sampling_is_quality_weighted_and_independent_of_partitioning(session):
    rows = [(doc_id, "web", 1, 4.0 if doc_id % 2 else 1.0) for doc_id in range(20_000)]
    config = MixConfig({"web": 1}, budget=0.05)
    sampled = collect_sorted_rows(
        build_mix_plan(session, rows, config).where("copies = 1"), "doc_id"
    )
    assert len(sampled) == 1000
    assert sum(doc_id % 2 for (doc_id,) in sampled) == pytest.approx(795, abs=45)
    assert (
        collect_sorted_rows(
            build_mix_plan(session, rows[::-1], config).where("copies = 1"), "doc_id"
        )
        == sampled
    )


def test_plan_handles_edge_case_rows_and_mix_matches_plan(session):
    valid_rows = [(doc_id, "a", 10, 1.0) for doc_id in range(5)] + [
        (None, "a", 10, 1.0),
        (0, "a", 10, 1.0),
    ]
    invalid_quality_rows = [
        (10, "a", 10, None),
        (11, "a", 10, math.nan),
        (12, "a", 10, -1.0),
    ]
    excluded_rows = [
        (20, "a", None, 1.0),
        (21, "a", -5, 1.0),
        (22, "unnamed", 100, 1.0),
    ]
    config = MixConfig({"a": 1}, budget=0.85)
    rows = valid_rows + invalid_quality_rows + excluded_rows
    expected = Counter(row[0] for row in 2 * valid_rows + invalid_quality_rows)
    plan_rows = collect_sorted_rows(
        build_mix_plan(session, rows, config), "doc_id", "copies"
    )
    assert len(plan_rows) == len(rows)
    assert (
        Counter(doc_id for doc_id, copies in plan_rows for _ in range(copies))
        == expected
    )

    docs_df = with_conflicting_columns(
        session.createDataFrame(rows, DOCUMENT_SCHEMA),
        "size",
        "copies",
        "row",
        "target",
    )
    mixed_df = mix_sources(docs_df, config, col("n"), col("q"))
    assert mixed_df.dtypes == docs_df.dtypes
    assert Counter(row.doc_id for row in mixed_df.collect()) == expected


def test_empty_input_returns_empty_plan(session):
    assert collect_sorted_rows(build_mix_plan(session, [], MixConfig())) == []


def test_source_mix_query_meets_targets_within_tolerance(session, sample):
    plan_pdf = source_mix(session, sample).toPandas()
    sizes = {
        doc_id: len(words(text)) for doc_id, text in read_sample_texts(sample).items()
    }
    assert dict(zip(plan_pdf["doc_id"], plan_pdf["size"])) == sizes
    assert (plan_pdf["taken"] <= 3 * plan_pdf["size"]).all()
    assert plan_pdf.groupby("source")["target"].first().sum() == pytest.approx(
        sum(sizes.values())
    )
    for _, source_pdf in plan_pdf.groupby("source"):
        assert (
            abs(source_pdf["taken"].sum() - source_pdf["target"].iloc[0])
            <= source_pdf["size"].max() / 2
        )
