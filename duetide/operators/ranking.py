"""Top-N selection and row numbering within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc_nulls_last,
    monotonically_increasing_id,
    spark_partition_id,
    zeroifnull,
)

from duetide.operators.running import ROW_NUMBER, SLICE_COLUMN, with_running_aggregates
from duetide.sources.scratch import materialize

# Up to this rank, Spark applies the per-group limit within each task before the shuffle.
_WINDOW_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def first_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return each group's first row. Each task emits one row per group, whatever the group size."""
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("_place", row_number).where(col("_place") == 1).drop("_place")


def latest_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return each group's row with the greatest ``order_by`` values, treating null as smallest."""
    return first_per_group(
        df, group_by, [desc_nulls_last(column) for column in order_by]
    )


def top_n_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    output_col: str,
) -> DataFrame:
    """Return each group's first ``limit`` rows, with a 1-based row number in ``output_col``."""
    if limit >= int(df.sparkSession.conf.get(_WINDOW_GROUP_LIMIT_SETTING)):
        return add_row_number(df, group_by, order_by, output_col).where(
            col(output_col) <= limit
        )
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    top_df = df.withColumn(output_col, row_number).where(col(output_col) <= limit)
    return top_df.withColumn(output_col, col(output_col).cast("bigint"))


def add_row_number(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add a 1-based row number within each group, without sending a whole group to one task."""
    return with_running_aggregates(df, group_by, order_by, {output_col: ROW_NUMBER})


def add_row_number_low_cardinality(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Single-shuffle ``add_row_number`` for a fixed set of non-null group keys.

    A group's rows are contiguous in each sorted slice, so the row number is the position in the
    slice plus an offset per slice and group. The offsets are broadcast.
    """
    sliced_df, slice_stats = _sorted_slices(df, group_by, [*group_by, *order_by])
    offsets = slice_stats.select(
        *group_by,
        SLICE_COLUMN,
        (_slice_offset(group_by) - col("_first") + 1).alias("_offset"),
    )
    joined = sliced_df.join(broadcast(offsets), [*group_by, SLICE_COLUMN])
    return joined.select(
        *df.columns, (col("_position") + col("_offset")).alias(output_col)
    )


def add_group_and_global_row_numbers(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    group_rank_col: str,
    global_rank_col: str,
) -> DataFrame:
    """Add per-group and global row numbers, for a fixed set of non-null group keys.

    Both offsets are derived from one count per slice and group, and are broadcast.
    """
    sliced_df, slice_stats = _sorted_slices(df, group_by, order_by)
    slice_start = F.min("_first").over(Window.partitionBy(SLICE_COLUMN))
    offsets = slice_stats.select(
        *group_by,
        SLICE_COLUMN,
        _slice_offset(group_by).alias(group_rank_col),
        (_slice_offset([]) - slice_start).alias(global_rank_col),
    )
    local_row_number = F.row_number().over(
        Window.partitionBy(*group_by, SLICE_COLUMN).orderBy("_position")
    )
    return sliced_df.join(broadcast(offsets), [*group_by, SLICE_COLUMN]).select(
        *df.columns,
        (col(group_rank_col) + local_row_number).alias(group_rank_col),
        (col(global_rank_col) + col("_position") + 1).alias(global_rank_col),
    )


def _sorted_slices(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str]
) -> tuple[DataFrame, DataFrame]:
    """Return materialized sorted slices with row positions, and counts by slice and group."""
    position_cols = {
        SLICE_COLUMN: spark_partition_id(),
        "_position": monotonically_increasing_id(),
    }
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    sliced_df = materialize(sorted_df.withColumns(position_cols), "slices")
    aggregates = [count("*").alias("_rows"), F.min("_position").alias("_first")]
    return sliced_df, sliced_df.groupBy(*group_by, SLICE_COLUMN).agg(*aggregates)


def _slice_offset(group_by: Sequence[str]) -> Column:
    preceding_slices = (
        Window.partitionBy(*group_by)
        .orderBy(SLICE_COLUMN)
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    return zeroifnull(F.sum("_rows").over(preceding_slices))
