"""Date and timestamp arithmetic. Results do not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    call_function,
    col,
    date_from_unix_date,
    datediff,
    lit,
    pmod,
    timestamp_micros,
    unix_date,
    unix_micros,
    when,
)

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# Accounts are due six months after the year end; an extension adds two more.
FILING_MONTHS = 6
EXTENSION_MONTHS = 2
DUE_SOON_DAYS = 30


def parse_date(text: Column) -> Column:
    """Parse ``text`` strictly as yyyy-MM-dd, returning null for invalid input."""
    return when(
        text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )


def epoch_period_index(timestamp: Column | str, period_micros: int) -> Column:
    """Return the index of the fixed-length period containing ``timestamp``, from the Unix epoch."""
    micros = unix_micros(timestamp)
    return call_function(
        "div", micros - pmod(micros, period_micros), lit(period_micros)
    )


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(
        epoch_period_index(timestamp, MICROS_PER_DAY).cast("int")
    )


def utc_hour(timestamp: Column | str) -> Column:
    return timestamp_micros(
        epoch_period_index(timestamp, MICROS_PER_HOUR) * MICROS_PER_HOUR
    )


def utc_midnight(day: Column) -> Column:
    return timestamp_micros(unix_date(day).cast("bigint") * MICROS_PER_DAY)


def days_between(start: Column | str, end: Column | str) -> Column:
    return datediff(end, start).cast("bigint")


def filing_deadline(year_end: Column, extended: Column | None = None) -> Column:
    """Return the filing deadline for ``year_end``. Omitting ``extended`` extends every row.

    The two offsets are applied sequentially, each clamped to the end of the month, which is not
    the same as adding eight months: 2023-08-31 becomes 2024-02-29 and then 2024-04-29.
    """
    extra_months = lit(EXTENSION_MONTHS)
    if extended is not None:
        extra_months = when(extended, extra_months).otherwise(0)
    return add_months(add_months(year_end, FILING_MONTHS), extra_months)


def next_deadline(extended: Column | None = None) -> Column:
    """Return a snapshot row's next filing deadline, or null if its year end cannot be parsed."""
    return filing_deadline(parse_date(col("next_fye_to_file")), extended)
