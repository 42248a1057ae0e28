"""Tests for model accuracy on the holdout period, data leakage and reproducibility."""

import numpy as np
import pandas as pd
import pytest

from duetide import Settings
from duetide.models.forecasts import (
    backlog_forecast,
    churn_risk,
    client_outlook,
    filing_likelihood,
)
from duetide.models.segments import company_segments
from duetide.session import configured
from duetide.specs import spec_sql
from tests import awkward
from tests.support import (
    CLUSTER_LIKE_CONF,
    assert_same_rows,
    day,
    collect_sorted_rows,
    run_sql,
    make_snapshot_row,
)

CUTOFF_DATE = day(-28)


def compute_roc_auc(y_true: pd.Series, y_score: pd.Series) -> float:
    n_pos, n_neg = y_true.sum(), (~y_true).sum()
    return (y_score.rank()[y_true].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def test_filing_likelihood_meets_auc_and_calibration_thresholds(spark, large_sample):
    predictions = filing_likelihood(spark, large_sample).toPandas()
    assert compute_roc_auc(predictions.filed, predictions.probability) >= 0.85
    assert predictions.probability.mean() == pytest.approx(
        predictions.filed.mean(), abs=0.03
    )


def test_churn_risk_meets_auc_threshold(spark, large_sample):
    predictions = churn_risk(spark, large_sample).toPandas()
    assert compute_roc_auc(predictions.gave_notice, predictions.risk) >= 0.68


def test_backlog_forecast_outperforms_naive_baseline(spark, large_sample):
    log_values = np.log1p(backlog_forecast(spark, large_sample).toPandas())
    rmsle = log_values.sub(log_values.backlog_after, axis=0).pow(2).mean() ** 0.5
    assert rmsle.forecast <= 0.97 * rmsle.backlog_before


def test_outcomes_match_sql_and_forecasts_do_not_leak_future_data(
    spark, awkward_source, source
):
    days_cte = f"WITH d AS ({spec_sql('company_days')}), a AS (FROM d WHERE day = DATE '{CUTOFF_DATE}')"
    join_today_sql = "FROM a JOIN d z USING (company_id) WHERE z.is_today"
    churn_predicate = (
        "regexp_matches(coalesce(companystatus, ''), '(?i)churn_requested|strikng_off')"
    )
    outcomes = {
        filing_likelihood: (
            "filing_probability",
            f"coalesce(z.last_filed_fye > a.last_filed_fye, z.last_filed_fye NOT NULL) {join_today_sql}",
        ),
        churn_risk: (
            "churn_risk",
            f"""EXISTS (
                FROM d
                WHERE company_id = a.company_id AND day - a.day BETWEEN 1 AND 28 AND {churn_predicate}
            ) FROM a WHERE NOT {churn_predicate}""",
        ),
        backlog_forecast: (
            "backlog_forecast",
            f"greatest(a.backlog, 0), greatest(z.backlog, 0) {join_today_sql}",
        ),
    }
    all_rows = awkward.tables(seed=1)["portfolio"]
    source.add("portfolio", [row for row in all_rows if row["day"] <= CUTOFF_DATE])
    with configured(spark, CLUSTER_LIKE_CONF):
        cutoff_outlook = client_outlook(
            spark, source.path, Settings(as_of=CUTOFF_DATE)
        ).toArrow()

    for job, (outlook_column, outcome_sql) in outcomes.items():
        actual = job(spark, awkward_source).toArrow()
        *observed_columns, forecast_column = actual.column_names
        expected = run_sql(
            awkward_source, f"{days_cte} SELECT company_id, {outcome_sql}"
        )
        assert_same_rows(actual.select(observed_columns), expected)
        forecasts = collect_sorted_rows(actual, "company_id", forecast_column)
        assert len({value for _, value in forecasts}) > 5
        assert all(0 <= value < float("inf") for _, value in forecasts)
        assert set(forecasts) <= set(
            collect_sorted_rows(cutoff_outlook, "company_id", outlook_column)
        )


def test_forecasts_default_to_baseline_without_history(spark, source):
    source.add(
        "portfolio", [make_snapshot_row(1, next_fye_to_file="TBC", sb_stock_l_3mos=7)]
    )
    assert collect_sorted_rows(client_outlook(spark, source.path)) == [
        (1, 0.5, 0.5, 7, pytest.approx(7))
    ]


def test_segmentation_yields_six_compact_clusters_regardless_of_partitioning(
    spark, large_sample
):
    segments = company_segments(spark, large_sample).toArrow()
    assert set(segments["segment"].to_pylist()) == {1, 2, 3, 4, 5, 6}
    assert segments["squared_distance"].to_numpy().mean() <= 1.5
    with configured(spark, CLUSTER_LIKE_CONF | {"spark.sql.shuffle.partitions": "5"}):
        assert_same_rows(company_segments(spark, large_sample), segments)


def test_segment_distances_match_pandas_reference(spark, awkward_source):
    current_snapshot = run_sql(
        awkward_source, f"FROM ({spec_sql('company_days')}) WHERE is_today"
    ).to_pandas()
    inputs = (
        current_snapshot.set_index("company_id")
        .select_dtypes("number")
        .fillna(0)
        .clip(lower=0)
    )
    patterns = ["_stock_", "doc_count", "receipts_in_inbox", "invoice_amount_re$"]
    log_features = np.log1p(
        pd.concat([inputs.filter(regex=p).sum(axis=1) for p in patterns], axis=1)
    )
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)

    actual = company_segments(spark, awkward_source).toPandas().set_index("company_id")
    expected = (
        (scaled_features - scaled_features.groupby(actual.segment).transform("mean"))
        .pow(2)
        .sum(axis=1)
    )
    assert actual.squared_distance.to_dict() == pytest.approx(expected.to_dict())


def test_identical_companies_share_one_segment(spark, source):
    source.add(
        "portfolio",
        [make_snapshot_row(n, doc_count=3, invoice_amount_re=0.1) for n in range(30)],
    )
    segments_df = company_segments(spark, source.path)
    assert set(collect_sorted_rows(segments_df, "segment", "squared_distance")) == {
        (1, 0.0)
    }


@pytest.mark.parametrize(
    ("companies", "fees"),
    [
        (0, []),
        (3, [10, 10.5, 900]),
        (600, [100, 101, 102, 500, 501, 502, 2000, 2001, 2002]),
        (600, [1, 2, 3, 5, 8, 13, 100, 101, 102, 5000]),
    ],
)
def test_segment_count_equals_distinct_point_count_up_to_six(
    spark, source, companies, fees
):
    rows = [
        make_snapshot_row(n, invoice_amount_re=fees[n % len(fees)])
        for n in range(companies)
    ]
    source.add("portfolio", rows)
    assignments = collect_sorted_rows(
        company_segments(spark, source.path), "company_id", "segment"
    )
    assert len(assignments) == companies
    assert {segment for _, segment in assignments} == set(
        range(1, min(6, len(fees)) + 1)
    )
    assert len({(n % len(fees), segment) for n, segment in assignments}) == len(fees)


def test_training_includes_earliest_rows_of_long_history(spark, source):
    filing_fields = {"last_filed_fye": day(-500)}
    source.add(
        "portfolio",
        [
            make_snapshot_row(1, day=day(-399)),
            make_snapshot_row(1, day=day(-371), **filing_fields),
        ],
    )
    source.add("portfolio", [make_snapshot_row(2)])
    assert client_outlook(
        spark, source.path
    ).first().filing_probability == pytest.approx(2 / 3)
