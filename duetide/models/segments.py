"""Client segmentation by k-means clustering on backlog, pending documents and fee."""

import math
import sys
from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    broadcast,
    col,
    greatest,
    least,
    lit,
    log,
    log1p,
    min_by,
    shiftrightunsigned,
    stddev_pop,
    struct,
    try_divide,
    when,
    xxhash64,
)

from duetide.config import Settings
from duetide.functions.evaluation import evaluate_once
from duetide.functions.measures import (
    INBOX_COLUMNS,
    LEDGER_BACKLOG_COLUMNS,
    amount_or_zero,
    total,
)
from duetide.plans.portfolio.snapshot import companies_on
from duetide.sources.scratch import materialize
from duetide.sources.tables import read_table

NUM_SEGMENTS = 6
FEATURE_COLUMNS = ("backlog", "documents", "receipts", "fee")

MAX_ITERATIONS = 30
# Convergence threshold: stop once no centroid moves further than this, in standard deviations.
TOLERANCE = 0.02

# Round centroids to remove floating-point noise caused by task completion order.
_CENTROID_DIGITS = 6


def company_segments(
    spark: SparkSession,
    source: str,
    settings: Settings | None = None,
    segments: int = NUM_SEGMENTS,
) -> DataFrame:
    """Return each current company's k-means segment and squared distance from the segment mean."""
    settings = settings or Settings()
    points = _build_scaled_features(read_table(spark, source, "portfolio"), settings)
    assignments = _assign_segments(points, _fit_centroids(points, segments))
    means = assignments.groupBy("segment").agg(
        array(*map(avg, FEATURE_COLUMNS)).alias("mean")
    )
    squared_distance = _squared_distance(
        [col("mean")[axis] for axis in range(len(FEATURE_COLUMNS))]
    )
    # Safe to broadcast: one row per segment.
    return assignments.join(broadcast(means), "segment").select(
        "company_id", "segment", squared_distance.alias("squared_distance")
    )


def _build_scaled_features(portfolio: DataFrame, settings: Settings) -> DataFrame:
    """Log-transform the long-tailed features, then standardize them to mean 0 and variance 1."""
    finite_fee = least(amount_or_zero("invoice_amount_re"), lit(sys.float_info.max))
    inputs = (LEDGER_BACKLOG_COLUMNS, ["doc_count"], INBOX_COLUMNS, [finite_fee])
    log_features = [
        log1p(total(greatest(column, lit(0)) for column in columns)).alias(feature)
        for feature, columns in zip(FEATURE_COLUMNS, inputs)
    ]
    companies = materialize(
        companies_on(portfolio, settings.as_of, *log_features), "measures"
    )
    # Detect constant features by range, since their computed stddev may not be exactly 0.
    stats = [
        struct(avg(c), when(F.min(c) < F.max(c), stddev_pop(c)))
        for c in FEATURE_COLUMNS
    ]
    return companies.withColumns(
        {
            feature: (col(feature) - mean) / stddev if stddev else lit(0.0)
            for feature, (mean, stddev) in zip(
                FEATURE_COLUMNS, companies.agg(*stats).first()
            )
        }
    )


def _fit_centroids(points: DataFrame, segments: int) -> list[list[float]]:
    """Run Lloyd's algorithm on all points, stopping before any step that would empty a segment."""
    accepted_centroids = centroids = _init_centroids(points, segments)
    for _ in range(MAX_ITERATIONS):
        mean = array(
            *[F.round(avg(feature), _CENTROID_DIGITS) for feature in FEATURE_COLUMNS]
        )
        means = dict(
            _assign_segments(points, centroids).groupBy("segment").agg(mean).collect()
        )
        if len(means) < len(centroids):
            break
        accepted_centroids = centroids
        centroids = [means[segment] for segment in sorted(means)]
        if max(map(math.dist, accepted_centroids, centroids)) <= TOLERANCE:
            break
    return accepted_centroids


def _init_centroids(points: DataFrame, segments: int) -> list[list[float]]:
    """Sample up to ``segments`` distinct points as initial centroids using k-means++.

    Weighted sampling uses hash-based exponential keys, so it is independent of partitioning.
    """
    centroids, weight = [], lit(1.0)
    while len(centroids) < segments:
        hash_bits = shiftrightunsigned(xxhash64("company_id", lit(len(centroids))), 12)
        sampling_key = try_divide(-log((hash_bits + 0.5) / 2**52), weight)
        sampled_point = points.agg(
            min_by(array(*FEATURE_COLUMNS), sampling_key)
        ).first()[0]
        if sampled_point is None:
            break
        centroids.append(sampled_point)
        weight = array_min(array(*map(_squared_distance, centroids)))
    return sorted(centroids) or [[0.0] * len(FEATURE_COLUMNS)]


def _assign_segments(points: DataFrame, centroids: list[list[float]]) -> DataFrame:
    distances = points.withColumn(
        "distances", array(*map(_squared_distance, centroids))
    )
    nearest_segment = array_position("distances", array_min("distances")).cast("int")
    return distances.withColumn("segment", evaluate_once(nearest_segment)).drop(
        "distances"
    )


def _squared_distance(centre: Sequence[Column | float]) -> Column:
    return reduce(
        add,
        [
            F.pow(col(feature) - coord, 2)
            for feature, coord in zip(FEATURE_COLUMNS, centre)
        ],
    )
