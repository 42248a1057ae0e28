"""Workload reports by staff group, accountant and portfolio lead."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lag,
    lit,
    percentile,
    sequence,
    struct,
    trunc,
    try_divide,
    when,
)

from duetide.config import Settings
from duetide.functions import labels
from duetide.functions.dates import DUE_SOON_DAYS, next_deadline
from duetide.functions.measures import (
    AGE_BUCKETS,
    INBOX_COLUMNS,
    backlog,
    or_zero,
    total,
)
from duetide.plans.loading.progress import record_progress, filter_unprocessed_rows
from duetide.plans.portfolio.reconciliation import is_reconciled
from duetide.plans.portfolio.snapshot import (
    accountant,
    companies_on,
    company_days,
    is_served,
)
from duetide.sources.outputs import job_output
from duetide.sources.partitions import PartitionedTable
from duetide.sources.scratch import materialize
from duetide.sources.tables import read_table

DUE_COLUMNS = {
    "monthly_due": labels.MONTHLY,
    "yearly_due": labels.YEARLY,
    "both_due": labels.BOTH_PLANS,
    "none_due": labels.NO_PLAN,
}
PAPERWORK_FAMILIES = {"age": AGE_BUCKETS, "inbox": INBOX_COLUMNS}

# 2^14 registers give a standard error below 1%, in at most 16 kB.
SKETCH_PRECISION = 14


def deadline_calendar(
    spark: SparkSession, source: str, settings: Settings | None = None
) -> DataFrame:
    """Count upcoming filings by staff group, month and plan, including months with no filings."""
    settings = settings or Settings()
    companies = companies_on(
        read_table(spark, source, "portfolio"),
        settings.as_of,
        "entity_code",
        "staff_grouping",
        labels.plan_label().alias("plan"),
        next_deadline().alias("deadline"),
        backlog().alias("backlog"),
    )
    group_window = Window.partitionBy("staff_grouping")
    gap_start = add_months(lag("month").over(group_window.orderBy("month")), 1)
    monthly_filings = (
        companies.where(is_served(settings) & (col("deadline") >= settings.as_of))
        .groupBy("staff_grouping", trunc("deadline", "month").alias("month"))
        .agg(
            *[
                count_if(col("plan") == plan).alias(name)
                for name, plan in DUE_COLUMNS.items()
            ],
            F.sum("backlog").alias("backlog"),
        )
        .withColumn(
            "quiet_from", coalesce(gap_start, lit(settings.as_of.replace(day=1)))
        )
    )
    # Fill gaps by expanding each month with filings to include the empty months before it.
    months = sequence("quiet_from", "month", expr("INTERVAL 1 MONTH"))
    has_filings = col("month_start") == col("month")
    calendar = monthly_filings.withColumn("month_start", explode(months)).select(
        "staff_grouping",
        "month_start",
        *[
            when(has_filings, col(c)).otherwise(0).alias(c)
            for c in (*DUE_COLUMNS, "backlog")
        ],
    )
    cumulative_due = F.sum(total(DUE_COLUMNS)).over(group_window.orderBy("month_start"))
    return calendar.withColumn("due_so_far", cumulative_due)


def accountant_workload(
    spark: SparkSession, source: str, settings: Settings | None = None
) -> DataFrame:
    """Summarize each accountant's current companies, deadlines, backlog and next company due.

    The exact median is computed from a histogram of backlog values rather than from company rows.
    Backlogs are integers, so their cardinality grows only with the square root of their sum.
    """
    settings = settings or Settings()
    companies = companies_on(
        read_table(spark, source, "portfolio"),
        settings.as_of,
        "staff_grouping",
        accountant(),
        datediff(next_deadline(), lit(settings.as_of)).alias("days_left"),
        backlog().alias("level"),
    )
    days_left = col("days_left")
    histogram = companies.groupBy("staff_grouping", "accountant", "level").agg(
        count("*").alias("companies"),
        count_if(days_left < 0).alias("overdue"),
        count_if(days_left.between(0, DUE_SOON_DAYS)).alias("due_soon"),
        F.min(when(days_left >= 0, struct(days_left, "company_id"))).alias("next"),
    )
    count_columns = ("companies", "overdue", "due_soon")
    workloads = histogram.groupBy("staff_grouping", "accountant").agg(
        *[F.sum(column).alias(column) for column in count_columns],
        F.sum(col("level") * col("companies")).alias("backlog"),
        percentile("level", 0.5, col("companies")).alias("median_backlog"),
        F.min("next").alias("next"),
    )
    group_backlog = F.sum("backlog").over(Window.partitionBy("staff_grouping"))
    return workloads.withColumns(
        {
            "group_share": try_divide("backlog", group_backlog),
            "next_company_id": col("next").company_id,
        }
    ).drop("next")


def document_aging(spark: SparkSession, source: str) -> DataFrame:
    """Count pending documents by age and pending receipts by inbox, per portfolio lead and day."""
    measures = [
        struct(
            lit(measure).alias("measure"),
            lit(family).alias("family"),
            or_zero(F.sum(measure)).alias("waiting"),
            count_if(col(measure) > 0).alias("companies"),
            total(map(F.sum, family_columns)).alias("family_total"),
        )
        for family, family_columns in PAPERWORK_FAMILIES.items()
        for measure in family_columns
    ]
    portfolio = read_table(spark, source, "portfolio")
    return (
        company_days(portfolio, "ptf_lead_name", *AGE_BUCKETS, *INBOX_COLUMNS)
        .groupBy("day", "ptf_lead_name")
        .agg(array(*measures).alias("measures"))
        .select("day", "ptf_lead_name", inline("measures"))
        .withColumn("family_share", try_divide("waiting", "family_total"))
        .drop("family_total")
    )


def daily_reach_summaries(portfolio: DataFrame) -> DataFrame:
    """Build mergeable HLL sketches of served and reconciled companies per staff group and day."""
    reconciled_id = when(is_reconciled(), col("companyid"))
    return portfolio.groupBy("day", "staff_grouping").agg(
        hll_sketch_agg("companyid", SKETCH_PRECISION).alias("served"),
        hll_sketch_agg(reconciled_id, SKETCH_PRECISION).alias("reconciled"),
    )


def reach_by_period(summaries: DataFrame) -> DataFrame:
    """Estimate distinct companies per day, week and month using only the daily summaries."""
    sketch_columns = ("served", "reconciled")
    grains = ("week", "month")
    periods = summaries.withColumns(
        {grain: trunc("day", grain) for grain in grains}
    ).unpivot(
        ["staff_grouping", *sketch_columns], ["day", *grains], "grain", "period_start"
    )
    return periods.groupBy("grain", "period_start", "staff_grouping").agg(
        *[hll_sketch_estimate(hll_union_agg(c)).alias(c) for c in sketch_columns]
    )


def approx_distinct_companies(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    loaded_since: date | None = None,
) -> DataFrame:
    """Estimate the companies each staff group served and reconciled per day, week and month.

    With ``loaded_since``, only rows loaded since that date are read. They are merged into the
    stored summaries for their days, no matter how late they arrive.
    """
    sink = job_output(spark, output, "approx_distinct_companies")
    new_rows = filter_unprocessed_rows(
        read_table(spark, source, "portfolio"), sink, loaded_since
    )
    summaries = PartitionedTable(sink, "summaries", by="month")
    new_summaries = daily_reach_summaries(new_rows).withColumn(
        "month", trunc("day", "month")
    )
    with sink.update() as update:
        summaries.merge(
            update, materialize(new_summaries, "summaries"), _union_sketches
        )
        record_progress(update, new_rows)
    return reach_by_period(summaries.read())


def _union_sketches(summaries: DataFrame) -> DataFrame:
    unions = [
        hll_union_agg(sketch).alias(sketch) for sketch in ("served", "reconciled")
    ]
    return summaries.groupBy("month", "day", "staff_grouping").agg(*unions)
