"""Propose company reassignments that balance the workload within each staff group."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    desc,
    greatest,
    isnotnull,
    isnull,
    lit,
    min_by,
    row_number,
    struct,
    when,
)

from duetide.config import Settings
from duetide.functions.dates import DUE_SOON_DAYS, next_deadline
from duetide.functions.measures import backlog
from duetide.functions.text import name_key
from duetide.operators.balancing import balance_loads
from duetide.operators.joins import lookup_join
from duetide.operators.ranking import add_row_number
from duetide.plans.portfolio.snapshot import accountant, companies_on
from duetide.sources.scratch import materialize
from duetide.sources.tables import read_table

# A backlog up to this fraction above the group mean does not justify a reassignment.
BACKLOG_TOLERANCE = 0.1
# Minimum ratio of an accountant's company count in a group to the count in their main group. Below
# it, they are treated as a helper rather than a member.
MEMBER_SHARE = 0.2

_MEMBER = ["staff_grouping", "owner"]


def workload_rebalance(
    spark: SparkSession,
    source: str,
    settings: Settings | None = None,
    tolerance: float = BACKLOG_TOLERANCE,
    member_share: float = MEMBER_SHARE,
) -> DataFrame:
    """Propose a small set of reassignments to balance urgent filings and backlog within each group.

    Urgent filings (overdue or due soon) are balanced first. Backlog is then balanced using only
    non-urgent companies, so no company is reassigned twice. Accountant names are matched ignoring
    differences in case and spacing.

    Returns one row per served company. ``action`` is ``stays``, ``moves`` (with a ``reason``), or
    ``assigned`` if it had no accountant. It is ``unassigned`` if the group has no member to take it,
    and ``with_helper`` if its accountant has fewer than ``member_share`` times as many companies in
    this group as in their main group. Helpers are excluded from rebalancing; ``member_share=0``
    treats every accountant as a member.
    """
    settings = settings or Settings()
    is_urgent = datediff(next_deadline(), lit(settings.as_of)) <= DUE_SOON_DAYS
    current_snapshot = companies_on(
        read_table(spark, source, "portfolio"),
        settings.as_of,
        "entity_code",
        "staff_grouping",
        accountant(),
        name_key("a_tl_name").alias("owner"),
        next_deadline().alias("deadline"),
        is_urgent.eqNullSafe(True).alias("urgent"),
        greatest(backlog(), lit(0)).alias("backlog"),
    )
    entity_companies = materialize(
        current_snapshot.where(col("entity_code") == settings.entity), "companies"
    )
    is_served = col("staff_grouping").isin(*settings.staff_groups)
    members = materialize(
        _find_team_members(entity_companies, member_share).where(is_served), "members"
    )
    companies = materialize(
        _assign_initial_owners(entity_companies.where(is_served), members), "companies"
    )
    moves = _propose_moves(
        lookup_join(companies, members, _MEMBER, "left_semi"), tolerance
    )
    with_moves = companies.join(
        moves.toDF("company_id", "receiver"), "company_id", "left"
    )
    rebalanced = lookup_join(
        with_moves.withColumn("owner", coalesce("receiver", "owner")), members, _MEMBER
    )
    action = (
        when(isnull("owner"), "unassigned")
        .when(~col("has_accountant"), "assigned")
        .when(isnull("usual_spelling"), "with_helper")
        .when(isnull("receiver"), "stays")
        .otherwise("moves")
    )
    new_accountant = when(action.isin("moves", "assigned"), col("usual_spelling"))
    reason = when(col("urgent"), "urgent_filing").otherwise("backlog")
    return rebalanced.select(
        "staff_grouping",
        "company_id",
        action.alias("action"),
        col("accountant").alias("from_accountant"),
        new_accountant.otherwise(col("accountant")).alias("to_accountant"),
        when(action == "moves", reason).alias("reason"),
        "deadline",
        "backlog",
    )


def _assign_initial_owners(companies: DataFrame, members: DataFrame) -> DataFrame:
    """Distribute unassigned companies round-robin, starting with the member who has the fewest."""
    group_window = Window.partitionBy("staff_grouping")
    slot = row_number().over(group_window.orderBy("companies", "owner")) - 1
    member_slots = members.select(*_MEMBER, slot.alias("seat"))
    flagged = companies.withColumn("has_accountant", isnotnull("owner"))
    sort_cols = [desc("urgent"), desc("backlog"), "company_id"]
    unassigned = flagged.where(isnull("owner")).drop("owner")
    numbered = add_row_number(unassigned, ["staff_grouping"], sort_cols, "seat")
    with_team_size = lookup_join(
        numbered, members.groupBy("staff_grouping").count(), ["staff_grouping"]
    )
    with_slot = with_team_size.withColumn("seat", (col("seat") - 1) % col("count"))
    assigned = lookup_join(with_slot, member_slots, ["staff_grouping", "seat"]).select(
        *flagged.columns
    )
    return flagged.where("has_accountant").union(assigned)


def _find_team_members(companies: DataFrame, member_share: float) -> DataFrame:
    canonical_name = min_by("accountant", struct(-col("count"), "accountant"))
    main_group_count = F.max("companies").over(Window.partitionBy("owner"))
    return (
        companies.where(isnotnull("owner"))
        .groupBy(*_MEMBER, "accountant")
        .count()
        .groupBy(*_MEMBER)
        .agg(F.sum("count").alias("companies"), canonical_name.alias("usual_spelling"))
        .withColumn("share", col("companies") / main_group_count)
        .where(col("share") >= member_share)
    )


def _propose_moves(companies: DataFrame, tolerance: float) -> DataFrame:
    """Return the ``company_id`` and new ``owner`` of each reassigned company."""
    is_urgent = col("urgent")
    filing_moves = balance_loads(
        _to_balancing_items(companies, is_urgent.cast("int"), is_urgent)
    )
    after_filing_moves = companies.join(
        filing_moves, col("company_id") == col("item"), "left"
    )
    after_filing_moves = after_filing_moves.withColumn(
        "owner", coalesce("receiver", "owner")
    )
    backlog_moves = balance_loads(
        _to_balancing_items(after_filing_moves, col("backlog"), ~is_urgent), tolerance
    )
    return filing_moves.unionByName(backlog_moves).toDF("company_id", "owner")


def _to_balancing_items(
    companies: DataFrame, weight: Column, is_movable: Column
) -> DataFrame:
    return companies.select(
        col("staff_grouping").alias("team"),
        "owner",
        col("company_id").alias("item"),
        weight.alias("weight"),
        is_movable.alias("movable"),
        when(col("has_accountant"), col("backlog")).otherwise(-1).alias("effort"),
    )
