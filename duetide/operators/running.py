"""Running aggregates over groups too large for one task.

A window partitioned by a hot key sorts all of that key's rows in a single task. Here the rows are
first range-partitioned into evenly sized slices along the sort order. Each slice computes its own
running values, which are then combined with the aggregate of the group's preceding slices.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    greatest,
    least,
    spark_partition_id,
    struct,
)

from duetide.sources.scratch import materialize

SLICE_COLUMN = "_slice"


class RunningAggregate(NamedTuple):
    """An aggregate of a SQL expression, with a function to combine two partial results."""

    expression: str
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(expression: str) -> RunningAggregate:
    return RunningAggregate(expression, F.sum, lambda a, b: coalesce(a + b, a, b))


def running_max(expression: str) -> RunningAggregate:
    return RunningAggregate(expression, F.max, greatest)


def running_min(expression: str) -> RunningAggregate:
    return RunningAggregate(expression, F.min, least)


ROW_NUMBER = running_sum("1")


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Add ``aggregates``, each computed over the group's rows up to and including the current row."""
    return accumulate_over_slices(
        assign_range_slices(df, [*keys, *order_by]), keys, order_by, aggregates
    ).drop(SLICE_COLUMN)


def assign_range_slices(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition by ``order_by`` and tag each row with its partition id.

    Range bounds are sampled and differ between evaluations, so the result is materialized.
    """
    sliced_df = df.repartitionByRange(*order_by).withColumn(
        SLICE_COLUMN, spark_partition_id()
    )
    return materialize(sliced_df, "slices")


def accumulate_over_slices(
    sliced_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Like ``with_running_aggregates``, but for pre-sliced rows, so passes can reuse the slices.

    The slices must be ordered by ``keys`` and then ``order_by``. Only a slice's first group can
    then start in an earlier slice, so the broadcast holds at most one row per slice. They may also
    be ordered by ``order_by`` alone if the groups come from a fixed list, which bounds the
    broadcast at slices times groups.
    """
    partial_aggs = {
        name: spec.aggregate(expr(spec.expression)) for name, spec in aggregates.items()
    }
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_aggs = [
        spec.aggregate(col(name)).over(preceding_window).alias(name)
        for name, spec in aggregates.items()
    ]
    prefix_df = (
        sliced_df.groupBy(*keys, SLICE_COLUMN)
        .agg(*[agg.alias(name) for name, agg in partial_aggs.items()])
        .select(
            struct(*keys, SLICE_COLUMN).alias("_into"),
            struct(*prefix_aggs).alias("_carry"),
            count("*").over(preceding_window).alias("_earlier_slices"),
        )
        .where(col("_earlier_slices") > 0)
    )
    running_window = (
        Window.partitionBy(*keys, SLICE_COLUMN)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    combined_aggs = {
        name: spec.combine(col(name), col("_carry")[name])
        for name, spec in aggregates.items()
    }
    return (
        sliced_df.withColumns(
            {name: agg.over(running_window) for name, agg in partial_aggs.items()}
        )
        # Struct equality treats null fields as equal, so null group keys also match.
        .join(broadcast(prefix_df), struct(*keys, SLICE_COLUMN) == col("_into"), "left")
        .withColumns(combined_aggs)
        .drop(*prefix_df.columns)
    )
