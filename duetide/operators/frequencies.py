"""Find a table's most frequent values in one pass, shuffling sketches instead of raw values."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    inline,
    isnotnull,
    lit,
    spark_partition_id,
)

# Pre-merge the per-task sketches into this many groups, so that no single task merges them all.
_MERGE_GROUPS = 256


def frequent_values(
    df: DataFrame, columns: Sequence[str], min_share: float
) -> DataFrame:
    """Find each column's non-null values estimated to occur in at least ``min_share`` of the rows.

    Returns ``column``, ``value`` as a string, ``approx_rows`` and the exact ``table_rows``. The
    estimation error is at most ``min_share / 8`` of the row count.
    """
    top_k = lit(math.ceil(2 / min_share))
    max_items_tracked = lit(math.ceil(28 / min_share))
    sketches = df.groupBy(spark_partition_id() % _MERGE_GROUPS).agg(
        count("*").alias("table_rows"),
        *[
            call_function(
                "approx_top_k_accumulate", col(c).cast("string"), max_items_tracked
            ).alias(c)
            for c in columns
        ],
    )
    merged = {
        c: call_function("approx_top_k_combine", col(c), max_items_tracked)
        for c in columns
    }
    estimates = sketches.groupBy(lit("all")).agg(
        F.sum("table_rows").alias("table_rows"),
        *[
            call_function("approx_top_k_estimate", merged[c], top_k).alias(c)
            for c in columns
        ],
    )
    return (
        estimates.unpivot("table_rows", list(columns), "column", "top")
        .select("column", inline("top").alias("value", "approx_rows"), "table_rows")
        .where(
            isnotnull("value") & (col("approx_rows") >= col("table_rows") * min_share)
        )
    )
