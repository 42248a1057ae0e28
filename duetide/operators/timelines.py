"""Window operations over each key's rows in time order.

Callers first aggregate each key to one row per day or other time unit. The date range then bounds
the size of every window partition, regardless of how many raw rows the key had.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lag, last, lead, lit, row_number


def find_run_boundaries(
    df: DataFrame, keys: Sequence[str], order_by: str, state: Column, run_col: str
) -> DataFrame:
    """Return the first and last row of each run of consecutive rows with the same ``state``.

    ``run_col`` numbers a key's runs and ``position`` its rows, both starting at 1. The state must
    not be null, but a struct may have null fields, which compare as equal.
    """
    window = Window.partitionBy(*keys).orderBy(order_by)
    flagged_df = df.withColumn("_state", state).withColumns(
        {
            "position": row_number().over(window).cast("bigint"),
            "_starts": ~lag("_state").over(window).eqNullSafe(col("_state")),
            "_ends": ~lead("_state").over(window).eqNullSafe(col("_state")),
        }
    )
    return (
        flagged_df.where(col("_starts") | col("_ends"))
        .withColumn(run_col, count_if("_starts").over(window))
        .drop("_state", "_starts", "_ends")
    )


def merge_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    reach: int,
    sums: Sequence[str],
) -> DataFrame:
    """Merge each key's intervals that overlap or are at most ``reach`` apart.

    ``start`` and ``end`` name integer columns, such as days or microseconds. The columns in
    ``sums`` are summed over each merged interval.
    """
    window = Window.partitionBy(*keys).orderBy(start)
    previous_max_end = F.max(end).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn("_detached", col(start) - previous_max_end > reach)
        .withColumn("_period", count_if("_detached").over(window))
        .groupBy(*keys, "_period")
        .agg(
            F.min(start).alias(start),
            F.max(end).alias(end),
            *[F.sum(c).alias(c) for c in sums]
        )
        .drop("_period")
    )


def join_as_of(
    df: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    date_col: str,
    value_col: str,
) -> DataFrame:
    """Add ``value_col`` to each row from its key's latest change on or before ``date_col``.

    Both sides must have at most one row per key and day, which bounds the window partition size.
    Rows and changes are unioned and forward-filled, avoiding a range join.
    """
    timeline = df.withColumn("_is_row", lit(True)).unionByName(
        changes.select(*keys, date_col, value_col, lit(False).alias("_is_row")),
        allowMissingColumns=True,
    )
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(date_col, "_is_row")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    filled_df = timeline.withColumn(
        value_col, last(value_col, ignorenulls=True).over(running_window)
    )
    return filled_df.where("_is_row").drop("_is_row")
