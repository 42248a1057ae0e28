"""Additive models fitted with MLlib and scored as native column expressions."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    count,
    count_if,
    exp,
    greatest,
    least,
    lit,
    when,
)

# Round coefficients to remove floating-point noise caused by task completion order.
_COEFFICIENT_DIGITS = 4


def piecewise_linear_features(value: Column, knots: Sequence[float]) -> list[Column]:
    """Build piecewise linear basis features, each ramping from 0 to 1 between adjacent ``knots``.

    A null value yields 0 for every feature.
    """
    return [
        least(greatest((value - low) / (high - low), lit(0.0)), lit(1.0))
        for low, high in pairwise(knots)
    ]


def indicator(condition: Column) -> Column:
    return when(condition, 1.0).otherwise(0.0)


def fit_logistic_regression(
    training_df: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Fit a logistic regression on a boolean ``label`` and return the probability column."""
    score = _fit_glm(training_df, features, indicator(label), "binomial")
    if score is not None:
        return 1 / (1 + exp(-score))
    num_positives, num_examples = training_df.agg(count_if(label), count("*")).first()
    return lit((num_positives + 1) / (num_examples + 2))


def fit_ridge_regression(
    training_df: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Fit a ridge regression on ``label`` and return the prediction column."""
    score = _fit_glm(training_df, features, label, "gaussian")
    if score is not None:
        return score
    return lit(
        round(training_df.agg(avg(label)).first()[0] or 0.0, _COEFFICIENT_DIGITS)
    )


def _fit_glm(
    training_df: DataFrame, features: Sequence[Column], label: Column, family: str
) -> Column | None:
    """Fit a GLM and return its linear predictor, or None if the label or all features are constant.

    Iteratively reweighted least squares needs about ten passes over the data, versus a hundred for
    a gradient method.
    """
    num_examples, label_varies, *feature_varies = training_df.agg(
        count("*"), *[F.min(column) < F.max(column) for column in (label, *features)]
    ).first()
    selected_features = [
        feature for feature, varies in zip(features, feature_varies) if varies
    ]
    if not label_varies or not selected_features:
        return None
    vectors = training_df.select(
        label, array_to_vector(array(*selected_features))
    ).toDF("label", "features")
    # L2 regularization stabilizes rare features and weakens as the training set grows.
    model = GeneralizedLinearRegression(
        family=family, regParam=1 / num_examples, tol=1e-4
    ).fit(vectors)
    weights = [
        round(float(weight), _COEFFICIENT_DIGITS) for weight in model.coefficients
    ]
    terms = (feature * weight for feature, weight in zip(selected_features, weights))
    return sum(terms, lit(round(model.intercept, _COEFFICIENT_DIGITS)))
