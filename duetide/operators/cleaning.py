"""Deduplicate any table and fill its nulls by column type."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from duetide.operators.repeats import flag_possible_duplicates

# Fill values for null numbers and strings. Both appear as 0 in exports.
NUMERIC_FILL_VALUE = 0
STRING_FILL_VALUE = "0"


def fill_by_type(rows: DataFrame) -> DataFrame:
    """Fill null or NaN numbers and null strings. Other types keep their nulls."""
    return rows.na.fill(NUMERIC_FILL_VALUE).na.fill(STRING_FILL_VALUE)


def clean_by_type(
    rows: DataFrame, drop: Sequence[str] = (), screen_by: Sequence[str] = ("*",)
) -> DataFrame:
    """Deduplicate rows, remove any ``drop`` columns that exist, then fill nulls by type.

    Duplicates created by the last two steps are kept. ``rows`` is scanned three times, so
    materialize it first if it is expensive to compute or nondeterministic.

    The first scan reads only the ``screen_by`` columns (all by default) to find candidate
    duplicates. Candidates are then compared in full, so the choice does not affect the result.
    Prefer a few high-cardinality columns.
    """
    return fill_by_type(_deduplicate(rows, screen_by).drop(*drop))


def _deduplicate(rows: DataFrame, screen_by: Sequence[str]) -> DataFrame:
    """Deduplicate rows, buffering and comparing only candidate duplicates."""
    if rows.isStreaming:
        return rows.distinct()
    flagged_df = flag_possible_duplicates(rows, screen_by, "_may_repeat")
    unique_df = flagged_df.where(~col("_may_repeat")).drop("_may_repeat")
    return unique_df.union(
        flagged_df.where("_may_repeat").drop("_may_repeat").distinct()
    )
