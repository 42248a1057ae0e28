"""Reports on the distribution and trends of the unreconciled statement backlog."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    col,
    collect_list,
    count,
    desc,
    get,
    percentile_approx,
    shiftright,
    sort_array,
    trunc,
    unix_date,
)

from duetide.config import Settings
from duetide.functions.measures import backlog, or_zero
from duetide.operators.joins import lookup_join
from duetide.operators.running import (
    ROW_NUMBER,
    assign_range_slices,
    accumulate_over_slices,
    running_sum,
)
from duetide.plans.portfolio.snapshot import (
    accountant,
    companies_on,
    company_days,
    company_timelines,
)
from duetide.sources.scratch import materialize
from duetide.sources.tables import read_table

HEAD_PERCENT = 80

# A spike is at least SPIKE_FACTOR times the median of the preceding days, plus SPIKE_MARGIN.
SPIKE_LOOKBACK_DAYS = 28
SPIKE_MIN_HISTORY = 14
SPIKE_FACTOR = 3
SPIKE_MARGIN = 20

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def backlog_concentration(
    spark: SparkSession, source: str, settings: Settings | None = None
) -> DataFrame:
    """Rank each entity's companies by backlog and flag the top ones that account for 80% of it."""
    settings = settings or Settings()
    portfolio = read_table(spark, source, "portfolio")
    companies = companies_on(
        portfolio, settings.as_of, "entity_code", backlog().alias("backlog")
    )
    group_cols = ["entity_code"]
    sort_cols = [desc("backlog"), "company_id"]
    sliced = assign_range_slices(
        companies.where(col("backlog") > 0), [*group_cols, *sort_cols]
    )
    running_aggs = {"place": ROW_NUMBER, "running_backlog": running_sum("backlog")}
    totals = materialize(
        sliced.groupBy(*group_cols).agg(F.sum("backlog").alias("total")), "totals"
    )
    preceding_backlog = col("running_backlog") - col("backlog")
    return lookup_join(
        accumulate_over_slices(sliced, group_cols, sort_cols, running_aggs),
        totals,
        group_cols,
    ).select(
        *companies.columns,
        *running_aggs,
        (col("running_backlog") / col("total")).alias("running_share"),
        (preceding_backlog * 100 < col("total") * HEAD_PERCENT).alias("in_head"),
    )


def backlog_trend(spark: SparkSession, source: str) -> DataFrame:
    """Compute each accountant's daily backlog and reconciliations, with 7-day rolling metrics."""
    portfolio = read_table(spark, source, "portfolio")
    daily = (
        company_days(portfolio, accountant(), backlog().alias("backlog"), "recon_24h")
        .groupBy("accountant", "day")
        .agg(
            F.sum("backlog").alias("backlog"),
            or_zero(F.sum("recon_24h")).alias("reconciled"),
        )
    )
    accountant_window = Window.partitionBy("accountant").orderBy("day_no")
    rolling_7d = accountant_window.rangeBetween(-6, 0)
    lag_7d = accountant_window.rangeBetween(-7, -7)
    return daily.withColumn("day_no", unix_date("day")).select(
        *daily.columns,
        avg("backlog").over(rolling_7d).alias("backlog_avg_7d"),
        F.sum("reconciled").over(rolling_7d).alias("reconciled_7d"),
        (col("backlog") - F.max("backlog").over(lag_7d)).alias("change_7d"),
    )


def backlog_spikes(spark: SparkSession, source: str) -> DataFrame:
    """Detect days on which a company's backlog spikes relative to its trailing median."""
    timelines = company_timelines(
        read_table(spark, source, "portfolio"), backlog().alias("backlog")
    )
    company_window = Window.partitionBy("company_id")
    # The minimum is a lower bound on any median, so use it to skip companies that cannot spike.
    can_spike = F.max("backlog").over(company_window) >= (
        F.min("backlog").over(company_window) * SPIKE_FACTOR + SPIKE_MARGIN
    )
    lookback_window = company_window.orderBy(unix_date("day")).rangeBetween(
        -SPIKE_LOOKBACK_DAYS, -1
    )
    history_size = array_size("history")
    lower, upper = (
        get(sort_array("history"), shiftright(n, 1))
        for n in (history_size - 1, history_size)
    )
    return (
        timelines.withColumn("can_spike", can_spike)
        .where("can_spike")
        .withColumn("history", collect_list("backlog").over(lookback_window))
        .where(history_size >= SPIKE_MIN_HISTORY)
        .select(
            *timelines.columns,
            ((lower + upper) / 2).alias("usual_backlog"),
            history_size.cast("bigint").alias("history_days"),
        )
        .where(col("backlog") >= col("usual_backlog") * SPIKE_FACTOR + SPIKE_MARGIN)
    )


def approx_backlog_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Compute the approximate p50, p90 and p99 of company backlog per week and entity."""
    portfolio = read_table(spark, source, "portfolio")
    estimates = percentile_approx(
        "backlog", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        company_days(portfolio, "entity_code", backlog().alias("backlog"))
        .groupBy(trunc("day", "week").alias("week_start"), "entity_code")
        .agg(
            count("*").alias("company_days"),
            *[estimates[index].alias(name) for index, name in enumerate(QUANTILES)],
        )
    )
