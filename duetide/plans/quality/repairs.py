"""Report source records that need correction, with the most likely correct value for each."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    max_by,
    min_by,
    regexp_replace,
    struct,
    trim,
    when,
)

from duetide.config import Settings
from duetide.functions.dates import filing_deadline, parse_date, utc_date
from duetide.plans.loading.webhooks import RECORD_FIELDS, RECORD_KEY
from duetide.plans.portfolio.snapshot import companies_on, company_id
from duetide.sources.tables import read_table


def year_end_repairs(
    spark: SparkSession, source: str, settings: Settings | None = None
) -> DataFrame:
    """Suggest a year end for each company that lacks a parseable one and cannot be ranked today.

    ``basis`` names the first fallback that yields a date after the last filed year end: the raw
    value parsed leniently (``respelled``), the company's latest parseable value (``history``), or
    the last filed year end plus one year (``last_filed``). It is null if none qualifies.
    """
    settings = settings or Settings()
    portfolio = read_table(spark, source, "portfolio")
    raw_year_end = col("next_fye_to_file")
    current_snapshot = companies_on(
        portfolio, settings.as_of, "staff_grouping", raw_year_end, "last_filed_fye"
    )
    latest_valid_year_ends = (
        portfolio.where(
            (col("day") <= settings.as_of) & parse_date(raw_year_end).isNotNull()
        )
        .groupBy(company_id())
        .agg(
            max_by(raw_year_end, struct("day", "loaded_at"))
            .cast("date")
            .alias("remembered")
        )
    )
    fallbacks = {
        "respelled": parse_date(_to_iso_date_string(trim(raw_year_end))),
        "history": col("remembered"),
        "last_filed": add_months("last_filed_fye", 12),
    }
    suggestions = [
        when(
            coalesce(year_end > col("last_filed_fye"), year_end.isNotNull()),
            struct(year_end.alias("year_end"), lit(basis).alias("basis")),
        )
        for basis, year_end in fallbacks.items()
    ]
    return (
        current_snapshot.where(parse_date(raw_year_end).isNull())
        .join(latest_valid_year_ends, "company_id", "left")
        .withColumn("best", coalesce(*suggestions))
        .select("company_id", "staff_grouping", raw_year_end, "best.*")
        .withColumn("deadline", filing_deadline(col("year_end")))
    )


def registry_conflicts(spark: SparkSession, source: str) -> DataFrame:
    """Find fields that conflict across a client's registry records, with the most frequent value.

    These clients have conflicting rows in the full client view. Nulls are ignored, and ties are
    broken by ascending value.
    """
    registry = read_table(spark, source, "registry")
    return (
        registry.withColumn("cessation_date", utc_date("cessation_date").cast("string"))
        .unpivot(list(RECORD_KEY), list(RECORD_FIELDS), "field", "value")
        .where(isnotnull("value"))
        .groupBy(*RECORD_KEY, "field", "value")
        .agg(count("*").alias("holders"))
        .groupBy(*RECORD_KEY, "field")
        .agg(
            F.sum("holders").alias("records"),
            count("*").alias("distinct_values"),
            min_by("value", struct(-col("holders"), "value")).alias("usual_value"),
            F.max("holders").alias("usual_records"),
        )
        .where(col("distinct_values") > 1)
    )


def _to_iso_date_string(date_string: Column) -> Column:
    """Convert dd/MM/yyyy strings to yyyy-MM-dd, leaving other values unchanged."""
    return regexp_replace(
        date_string, r"\A([0-9]{2})/([0-9]{2})/([0-9]{4})\z", "$3-$2-$1"
    )
