"""Track each job's high-water mark so that incremental runs never leave a gap."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from duetide.functions.dates import utc_date, utc_midnight
from duetide.sources.outputs import Output, Update

_LOADED_THROUGH = "_loaded_through"


def resume_date(output: Output, loaded_since: date | None) -> date | None:
    """Return the UTC date to read from: the earlier of ``loaded_since`` and the high-water mark.

    Returns None, meaning a full load, if either is missing.
    """
    high_water_mark = output.text(_LOADED_THROUGH)
    if loaded_since is None or high_water_mark is None:
        return None
    return min(loaded_since, date.fromisoformat(high_water_mark))


def filter_unprocessed_rows(
    rows: DataFrame,
    output: Output,
    loaded_since: date | None,
    timestamp_col: str = "loaded_at",
) -> DataFrame:
    """Return rows with ``timestamp_col`` on or after ``resume_date``, or all rows if it is None."""
    start_date = resume_date(output, loaded_since)
    return (
        rows
        if start_date is None
        else rows.where(col(timestamp_col) >= utc_midnight(lit(start_date)))
    )


def record_progress(
    update: Update, rows: DataFrame, timestamp_col: str = "loaded_at"
) -> None:
    """Record the high-water mark of ``rows`` (from ``filter_unprocessed_rows``) in ``update``."""
    high_water_mark = rows.agg(utc_date(F.max(timestamp_col))).first()[0]
    if high_water_mark:
        update.text(_LOADED_THROUGH, high_water_mark.isoformat())
