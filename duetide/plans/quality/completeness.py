"""Snapshot completeness checks: missing days, missing values and backlog masked by nulls."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    inline,
    isnan,
    isnull,
    lead,
    lit,
    ltrim,
    struct,
)
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    NumericType,
    StringType,
    StructField,
)

from duetide.functions.dates import days_between
from duetide.functions.measures import (
    BACKLOG_COLUMNS_BY_LEDGER,
    LEDGER_BACKLOG_COLUMNS,
    or_zero,
    reported_stock,
    total,
)
from duetide.plans.portfolio.snapshot import (
    company_days,
    company_timelines,
    timeline_window,
)
from duetide.sources.tables import read_table


def snapshot_gaps(spark: SparkSession, source: str) -> DataFrame:
    """Find date ranges in which a company was missing from the snapshot and could not be ranked."""
    timelines = company_timelines(read_table(spark, source, "portfolio"), "entity_code")
    gaps = timelines.withColumn("back_on", lead("day").over(timeline_window())).select(
        "company_id",
        date_add("day", 1).alias("gap_start"),
        date_sub("back_on", 1).alias("gap_end"),
        (days_between("day", "back_on") - 1).alias("missing_days"),
        "entity_code",
    )
    return gaps.where(col("missing_days") > 0)


def null_profile(df: DataFrame, group_col: str) -> DataFrame:
    """Group by ``group_col`` and count the null, blank and zero values in each remaining column.

    All columns are profiled in a single aggregation, so only the small result is unpivoted.
    """
    profiles = array(
        *[_profile_column(field) for field in df.schema if field.name != group_col]
    )
    return (
        df.groupBy(group_col)
        .agg(profiles.alias("profiles"))
        .select(group_col, inline("profiles"))
        .withColumn("null_share", col("null_count") / col("row_count"))
    )


def snapshot_null_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile missing values per column and day, before cleaning fills them with zeros."""
    return null_profile(read_table(spark, source, "portfolio"), "day")


def hidden_backlog(spark: SparkSession, source: str) -> DataFrame:
    """Count the statements the ranking misses because a null count propagates to a ledger's sum."""
    ledger_aggs = [
        struct(
            lit(ledger).alias("ledger"),
            count_if(isnull(recent_col) != isnull(aged_col)).alias(
                "half_null_companies"
            ),
            or_zero(F.sum(reported_stock(ledger))).alias("reported"),
            F.sum(total([recent_col, aged_col])).alias("actual"),
        )
        for ledger, (recent_col, aged_col) in BACKLOG_COLUMNS_BY_LEDGER.items()
    ]
    return (
        company_days(
            read_table(spark, source, "portfolio"),
            "staff_grouping",
            *LEDGER_BACKLOG_COLUMNS
        )
        .groupBy("day", "staff_grouping")
        .agg(array(*ledger_aggs).alias("ledgers"))
        .select("day", "staff_grouping", inline("ledgers"))
        .withColumn("hidden", col("actual") - col("reported"))
    )


def _profile_column(field: StructField) -> Column:
    column = col(field.name)
    data_type = field.dataType
    is_missing = column.isNull()
    if isinstance(data_type, (DoubleType, FloatType)):
        is_missing = is_missing | isnan(column)
    default_count = lit(0).cast("bigint")
    blank_count = (
        count_if(ltrim(column) == "")
        if isinstance(data_type, StringType)
        else default_count
    )
    zero_count = (
        count_if(column == 0) if isinstance(data_type, NumericType) else default_count
    )
    return struct(
        lit(field.name).alias("column_name"),
        count("*").alias("row_count"),
        count_if(is_missing).alias("null_count"),
        blank_count.alias("blank_count"),
        zero_count.alias("zero_count"),
    )
