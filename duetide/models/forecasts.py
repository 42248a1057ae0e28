"""Four-week filing, churn and backlog forecasts per company.

Backtests predict from a cutoff date four weeks before ``as_of`` and return predictions alongside
actuals. Training origins are spaced ``origin_spacing`` days apart across the full history, and
only those whose horizon ends by the cutoff are used, which prevents data leakage.
``client_outlook`` makes the same forecasts for the four weeks after ``as_of``.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expm1,
    greatest,
    isnotnull,
    isnull,
    lit,
    log1p,
    when,
)

from duetide.config import Settings
from duetide.models.examples import HORIZON_DAYS, build_examples
from duetide.models.linear import (
    fit_logistic_regression,
    fit_ridge_regression,
    indicator,
    piecewise_linear_features,
)
from duetide.sources.scratch import materialize
from duetide.sources.tables import read_table

# Default number of days between training origins. Consecutive days are so similar that closer
# spacing adds runtime with little gain in accuracy; 1 makes every day an origin.
ORIGIN_SPACING_DAYS = 7

# Filings peak between the standard and extended deadlines, six and eight months after year end.
YEAR_END_KNOTS = (0, 60, 90, 120, 150, 180, 210, 240, 270, 300, 360, 450)
IDLE_KNOTS = (0, 7, 14, 30, 60, 120)
LOG_COUNT_KNOTS = (0, 1.5, 3, 4.5, 7)


def filing_likelihood(
    spark: SparkSession,
    source: str,
    settings: Settings | None = None,
    origin_spacing: int = ORIGIN_SPACING_DAYS,
) -> DataFrame:
    """Return each company's four-week filing probability at the cutoff and the actual outcome."""
    settings = settings or Settings()
    training_df, scoring_df = _load_training_and_scoring_examples(
        spark, source, _cutoff_date(settings), origin_spacing
    )
    labeled_df = scoring_df.where(isnotnull("filed"))
    return labeled_df.select(
        "company_id", "filed", _fit_filing_probability(training_df).alias("probability")
    )


def churn_risk(
    spark: SparkSession,
    source: str,
    settings: Settings | None = None,
    origin_spacing: int = ORIGIN_SPACING_DAYS,
) -> DataFrame:
    """Return each client's four-week churn probability at the cutoff and whether it gave notice."""
    settings = settings or Settings()
    training_df, scoring_df = _load_training_and_scoring_examples(
        spark, source, _cutoff_date(settings), origin_spacing
    )
    retained_df = scoring_df.where(~col("leaving"))
    return retained_df.select(
        "company_id", "gave_notice", _fit_notice_probability(training_df).alias("risk")
    )


def backlog_forecast(
    spark: SparkSession,
    source: str,
    settings: Settings | None = None,
    origin_spacing: int = ORIGIN_SPACING_DAYS,
) -> DataFrame:
    """Return each company's predicted and actual backlog four weeks after the cutoff."""
    settings = settings or Settings()
    training_df, scoring_df = _load_training_and_scoring_examples(
        spark, source, _cutoff_date(settings), origin_spacing
    )
    return scoring_df.where(isnotnull("backlog_after")).select(
        "company_id",
        col("backlog").alias("backlog_before"),
        "backlog_after",
        _fit_expected_backlog(training_df).alias("forecast"),
    )


def client_outlook(
    spark: SparkSession,
    source: str,
    settings: Settings | None = None,
    origin_spacing: int = ORIGIN_SPACING_DAYS,
) -> DataFrame:
    """Forecast each company's four-week filing probability, churn risk and backlog from ``as_of``.

    The churn risk is null for a client that has already given notice.
    """
    settings = settings or Settings()
    training_df, scoring_df = _load_training_and_scoring_examples(
        spark, source, settings.as_of, origin_spacing
    )
    return scoring_df.select(
        "company_id",
        _fit_filing_probability(training_df).alias("filing_probability"),
        when(~col("leaving"), _fit_notice_probability(training_df)).alias("churn_risk"),
        "backlog",
        _fit_expected_backlog(training_df).alias("backlog_forecast"),
    )


def _cutoff_date(settings: Settings) -> date:
    return settings.as_of - timedelta(HORIZON_DAYS)


def training_origins(first_day: date, cutoff: date, spacing: int) -> list[date]:
    """Return the origin dates, back to ``first_day``, whose outcomes are known by ``cutoff``."""
    offsets = range(HORIZON_DAYS, (cutoff - first_day).days + 1, spacing)
    return [cutoff - timedelta(offset) for offset in offsets]


def _load_training_and_scoring_examples(
    spark: SparkSession, source: str, cutoff: date, spacing: int
) -> tuple[DataFrame, DataFrame]:
    portfolio = read_table(spark, source, "portfolio")
    first_day = portfolio.agg(F.min("day")).first()[0] or cutoff
    origins = [cutoff, *training_origins(first_day, cutoff, spacing)]
    examples_df = materialize(build_examples(portfolio, origins), "examples")
    return examples_df.where(col("origin") < cutoff), examples_df.where(
        col("origin") == cutoff
    )


def _inactivity_features() -> Sequence[Column]:
    """Build features that indicate a client's bookkeeping inactivity."""
    return [
        *piecewise_linear_features(col("idle_days"), IDLE_KNOTS),
        indicator(isnull("idle_days")),
        *piecewise_linear_features(log1p("backlog"), LOG_COUNT_KNOTS),
        *piecewise_linear_features(log1p("documents"), LOG_COUNT_KNOTS),
        col("old_backlog") / (col("backlog") + 1),
    ]


def _fit_filing_probability(training_df: DataFrame) -> Column:
    days_since_year_end = col("days_since_year_end")
    # A temporarily null filed year end looks like a new filing once it is populated again.
    is_filing_date_missing = isnull("last_filed") & isnotnull("ever_filed")
    features = [
        *piecewise_linear_features(days_since_year_end, YEAR_END_KNOTS),
        indicator(days_since_year_end.isNull()),
        indicator(is_filing_date_missing),
        *_inactivity_features(),
    ]
    return fit_logistic_regression(
        training_df.where(isnotnull("filed")), features, col("filed")
    )


def _fit_notice_probability(training_df: DataFrame) -> Column:
    return fit_logistic_regression(
        training_df.where(~col("leaving")), _inactivity_features(), col("gave_notice")
    )


def _fit_expected_backlog(training_df: DataFrame) -> Column:
    """Fit a mean-reverting backlog forecast, since backlogs build up and are cleared in cycles."""
    log_backlog = log1p("backlog")
    lookback_cols = (
        "mean_backlog",
        "lowest_backlog",
        "highest_backlog",
        "first_backlog",
    )
    features = [
        *[log1p(name) - log_backlog for name in lookback_cols],
        indicator(col("highest_backlog") == 0),
        indicator(col("resting")),
        indicator(col("onboarding")),
        *_inactivity_features(),
    ]
    labeled_df = training_df.where(isnotnull("backlog_after"))
    log_growth = fit_ridge_regression(
        labeled_df, features, log1p("backlog_after") - log_backlog
    )
    return expm1(greatest(log_backlog + log_growth, lit(0.0)))
