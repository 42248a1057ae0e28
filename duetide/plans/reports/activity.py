"""Reports on client bookkeeping activity, activity state transitions and onboarding."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    array_repeat,
    bit_count,
    coalesce,
    col,
    collect_list,
    count_distinct,
    count_if,
    date_add,
    datediff,
    grouping_id,
    isnotnull,
    lead,
    lit,
    map_from_entries,
    map_values,
    max_by,
    median,
    min_by,
    posexplode,
    struct,
    transform,
    trunc,
    try_divide,
    when,
)

from duetide.config import Settings
from duetide.functions import labels
from duetide.functions.dates import utc_date
from duetide.functions.measures import backlog, or_zero, total
from duetide.operators.timelines import find_run_boundaries
from duetide.plans.portfolio.snapshot import (
    accountant,
    company_days,
    company_timelines,
    timeline_window,
)
from duetide.sources.tables import read_table

ROLLUP_LEVELS = (
    "entity_code",
    "staff_grouping",
    "company_accounting_status",
    "breakdown",
)
OUTLOOK_DAYS = 60

_STATE_INDICES = range(len(labels.BREAKDOWNS))


def activity_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Build the daily health report: a rollup of companies by entity, group, scope and activity.

    ``depth`` is a row's number of grouping levels, which distinguishes subtotals from null groups.
    """
    daily_snapshots = company_days(
        read_table(spark, source, "portfolio"),
        "entity_code",
        "staff_grouping",
        labels.scope_status().alias("company_accounting_status"),
        labels.breakdown().alias("breakdown"),
        backlog().alias("backlog"),
    )
    # Rollup replicates its input for each grouping set, so pre-aggregate at the finest grain.
    pre_aggregated = daily_snapshots.groupBy("day", *ROLLUP_LEVELS).agg(
        F.count("*").alias("companies"),
        count_if(col("breakdown").isin(*labels.ACTIVE_BREAKDOWNS)).alias(
            "active_companies"
        ),
        F.sum("backlog").alias("backlog"),
    )
    measures = ("companies", "active_companies", "backlog")
    depth = len(ROLLUP_LEVELS) - bit_count(grouping_id())
    totals = pre_aggregated.rollup("day", *ROLLUP_LEVELS).agg(
        depth.alias("depth"), *[F.sum(measure).alias(measure) for measure in measures]
    )
    return totals.where(col("depth") >= 0).select(
        "day", "depth", *ROLLUP_LEVELS, *measures
    )


def activity_transitions(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate companies' day-to-day transitions between activity states by month."""
    transitions = _state_transitions(read_table(spark, source, "portfolio")).where(
        isnotnull("next_state")
    )
    group_cols = ["month_start", "state", "next_state"]
    transition_counts = (
        transitions.withColumn("month_start", trunc(date_add("day", 1), "month"))
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("transitions"),
            count_distinct("company_id").alias("companies"),
        )
    )
    from_state_total = F.sum("transitions").over(
        Window.partitionBy("month_start", "state")
    )
    return transition_counts.select(
        "month_start",
        _state_name(col("state")).alias("from_state"),
        _state_name(col("next_state")).alias("to_state"),
        "transitions",
        "companies",
        (col("transitions") / from_state_total).alias("share"),
    )


def activity_outlook(
    spark: SparkSession,
    source: str,
    settings: Settings | None = None,
    days: int = OUTLOOK_DAYS,
) -> DataFrame:
    """Forecast each accountant's company count per activity state, 60 days ahead by default.

    A Markov chain is estimated from each accountant's historical daily transitions. A state with
    no observed outgoing transitions or self-transitions is treated as absorbing.
    """
    settings = settings or Settings()
    transition_counts = [
        count_if(col("next_state") == to_state) for to_state in _STATE_INDICES
    ]
    probabilities = array(
        *[try_divide(count, F.count("next_state")) for count in transition_counts]
    )
    markov_chains = (
        _state_transitions(read_table(spark, source, "portfolio"), accountant())
        .groupBy("accountant", "state")
        .agg(
            count_if(col("day") == settings.as_of).alias("now"),
            probabilities.alias("chances"),
        )
        .groupBy("accountant")
        .agg(_map_by_state("now"), _map_by_state("chances"))
        .where(array_max(map_values("now")) > 0)
    )
    states = lit(list(_STATE_INDICES))

    def transition_probability(from_state: int, to_state: Column) -> Column:
        return coalesce(
            col("chances")[from_state][to_state],
            (to_state == from_state).cast("double"),
        )

    def advance_one_day(counts: Column, _: Column) -> Column:
        def expected_count(to_state: Column) -> Column:
            return total(
                counts[state] * transition_probability(state, to_state)
                for state in _STATE_INDICES
            )

        return transform(states, expected_count)

    initial_counts = transform(
        states, lambda state: or_zero(col("now")[state]).cast("double")
    )
    forecast = aggregate(array_repeat(lit(0), days), initial_counts, advance_one_day)
    return markov_chains.select(
        "*", posexplode(forecast).alias("state", "companies_expected")
    ).select(
        "accountant",
        _state_name(col("state")).alias("state"),
        or_zero(col("now")[col("state")]).alias("companies_now"),
        "companies_expected",
    )


def inactive_spells(spark: SparkSession, source: str) -> DataFrame:
    """Find each period of bookkeeping inactivity for in-scope companies, and how it ended."""
    in_scope = (labels.scope_status() == labels.IN_SCOPE).alias("in_scope")
    timelines = company_timelines(
        read_table(spark, source, "portfolio"), in_scope, _state_index()
    )
    is_inactive = col("in_scope") & ~_is_active_state(col("state"))
    with_next_state = timelines.withColumn(
        "next_state", lead("state").over(timeline_window())
    )
    state_after_period = max_by("next_state", "day")
    outcome = (
        when(state_after_period.isNull(), "open")
        .when(_is_active_state(state_after_period), "reactivated")
        .otherwise("left_scope")
    )
    return (
        find_run_boundaries(
            with_next_state, ["company_id"], "day", is_inactive, "spell"
        )
        .where(is_inactive)
        .groupBy("company_id", "spell")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            (F.max("position") - F.min("position") + 1).alias("snapshots"),
            _state_name(min_by("state", "day")).alias("reason"),
            outcome.alias("ending"),
        )
        .drop("spell")
    )


def onboarding_cohorts(spark: SparkSession, source: str) -> DataFrame:
    """Track weekly cohorts of new companies through sign-up, go-live and first receipt."""
    portfolio = read_table(spark, source, "portfolio")
    is_live = (col("companystatus") == labels.LIVE_STATUS).alias("is_live")
    companies = (
        company_timelines(portfolio, is_live, "r_max_createdat")
        .groupBy("company_id")
        .agg(
            F.min("day").alias("joined"),
            F.min(when(col("is_live"), col("day"))).alias("live_from"),
            utc_date(F.max("r_max_createdat")).alias("last_receipt"),
        )
    )
    # The exact median stores one count per distinct duration, so the date range bounds its memory.
    return (
        companies.where(col("joined") > portfolio.agg(F.min("day")).scalar())
        .groupBy(trunc("joined", "week").alias("cohort_week"))
        .agg(
            F.count("*").alias("companies"),
            F.count("live_from").alias("went_live"),
            count_if(col("last_receipt") >= col("live_from")).alias("sent_receipt"),
            median(datediff("live_from", "joined")).alias("median_days_to_live"),
        )
    )


def _state_index() -> Column:
    """Encode a row's breakdown as an index, which is cheaper to shuffle and compare than a label."""
    position = array_position(lit(list(labels.BREAKDOWNS)), labels.breakdown())
    return (position - 1).cast("int").alias("state")


def _state_name(state: Column) -> Column:
    return lit(list(labels.BREAKDOWNS))[state]


def _map_by_state(column: str) -> Column:
    """Aggregate ``column`` into a map keyed by state. Expects one row per state (at most five)."""
    return map_from_entries(collect_list(struct("state", column))).alias(column)


def _is_active_state(state: Column) -> Column:
    return state.isin(
        [labels.BREAKDOWNS.index(label) for label in labels.ACTIVE_BREAKDOWNS]
    )


def _state_transitions(portfolio: DataFrame, *extra_cols: Column) -> DataFrame:
    """Return each company's daily ``state`` and its state on the next calendar day, if present."""
    has_next_day = lead("day").over(timeline_window()) == date_add("day", 1)
    timelines = company_timelines(portfolio, _state_index(), *extra_cols)
    return timelines.withColumn(
        "next_state", when(has_next_day, lead("state").over(timeline_window()))
    )
