"""Build and configure a Spark session with the recommended settings for these jobs."""

import logging
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Above 2000 partitions Spark reports averaged block sizes, which would hide skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Use JVM case mappings, since loading ICU takes seconds on every executor.
    "spark.sql.icu.caseMappings.enabled": "false",
    # Keep the last value of a duplicate JSON key instead of rejecting the document.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Recording a Python call site for every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_log = logging.getLogger(__name__)


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one set by ``spark-submit``."""
    builder = SparkSession.builder.appName("duetide")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(overrides or {})}
    ).getOrCreate()


def require_setting(spark: SparkSession, key: str) -> None:
    """Ensure that a setting that affects results has its recommended value.

    Spark reads the setting at execution time, so it cannot be scoped to one call. If it is unset,
    set it for the session and log a warning. If it has a different value, raise ``RuntimeError``.
    """
    current_value = spark.conf.get(key, None)
    if current_value is None:
        _log.warning(
            "Setting %s to %s for the rest of this session",
            key,
            RECOMMENDED_SETTINGS[key],
        )
        spark.conf.set(key, RECOMMENDED_SETTINGS[key])
    elif current_value.lower() != RECOMMENDED_SETTINGS[key]:
        raise RuntimeError(f"this job needs {key} to be {RECOMMENDED_SETTINGS[key]}")


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply session ``settings`` to actions run in the block, then restore the previous values."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
