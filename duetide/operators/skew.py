"""Detect hot keys and mitigate data skew across tasks."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, isnotnull

HOT_KEY_MIN_ROWS = 100_000

_HITS_IN_SAMPLE = 20
# Any key outside the 1,000 most frequent accounts for less than 0.1% of the rows.
_MAX_HOT_KEYS = 1000


def find_hot_keys(
    df: DataFrame, key: str, hot_rows: int = HOT_KEY_MIN_ROWS
) -> dict[object, int]:
    """Map each ``key`` value with at least ``hot_rows`` rows to the number of tasks it needs.

    Sampling the key column is enough: a wrong estimate affects performance, never correctness.
    """
    sample = (
        df.select(key).dropna().sample(min(1.0, _HITS_IN_SAMPLE / hot_rows), seed=0)
    )
    frequent_keys = sample.groupBy(key).count().where(col("count") >= _HITS_IN_SAMPLE)
    top_keys = frequent_keys.orderBy(desc("count")).take(_MAX_HOT_KEYS)
    return {
        value: min(count // _HITS_IN_SAMPLE + 1, _num_shuffle_partitions(df))
        for value, count in top_keys
    }


def reduce_hot_keys(
    df: DataFrame,
    key: str,
    reducer: Callable[[DataFrame], DataFrame],
    hot_rows: int = HOT_KEY_MIN_ROWS,
    among: DataFrame | None = None,
) -> DataFrame:
    """Apply ``reducer`` to hot-key rows only, to avoid skew in a later shuffle by ``key``.

    Reducing every key first would shuffle the whole table twice, and reducing none would send all
    raw rows of a hot key to one task. If ``df`` is expensive to compute, pass its upstream
    DataFrame as ``among`` to detect the hot keys there instead.
    """
    hot_keys = find_hot_keys(df if among is None else among, key, hot_rows)
    if not hot_keys:
        return df
    is_hot = isnotnull(key) & col(key).isin(list(hot_keys))
    return df.where(~is_hot).unionByName(reducer(df.where(is_hot)))


def repartition_for_parallelism(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by ``keys`` ahead of a fan-out or an expensive transformation.

    The partition count is explicit because Spark would otherwise coalesce small partitions.
    """
    return df.repartition(_num_shuffle_partitions(df), *keys)


def _num_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
