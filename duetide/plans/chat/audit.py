"""Validate a chat model's lists against the portfolio, the ranking rules and each other.

Replies identify companies only by name, so names are matched on a normalized key that ignores
case, whitespace and punctuation.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_position,
    array_size,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    isnotnull,
    lit,
    posexplode_outer,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
)

from duetide.config import Settings
from duetide.functions.evaluation import evaluate_once
from duetide.functions.json_values import string_or_digits
from duetide.functions.measures import or_zero
from duetide.functions.text import name_key
from duetide.operators.joins import lookup_join
from duetide.operators.ranking import top_n_per_group
from duetide.plans.chat.replies import read_raw_replies, read_replies, reply_entries
from duetide.plans.priority.history import read_daily_lists
from duetide.sources.scratch import materialize
from duetide.sources.tables import read_table

_LIST_KEY = ["day", "staff_grouping"]


def resolve_names(entries: DataFrame, portfolio: DataFrame, entity: str) -> DataFrame:
    """Add ``candidates``, ``outcome`` and ``company_id`` by matching names per day and group."""
    keyed_entries = materialize(
        entries.withColumn("name_key", name_key("company_name")), "entries"
    )
    join_keys = ["day", "name_key"]
    companies = portfolio.select(
        "day",
        evaluate_once(name_key("companyname")).alias("name_key"),
        when(col("entity_code") == entity, col("staff_grouping")).alias(
            "staff_grouping"
        ),
        "companyid",
    )
    candidates = lookup_join(
        companies, keyed_entries.select(*join_keys).distinct(), join_keys, "left_semi"
    )
    group_matches = materialize(
        candidates.groupBy(*join_keys, "staff_grouping").agg(
            count_distinct("companyid").alias("bearers"),
            F.min("companyid").alias("bearer"),
        ),
        "bearers",
    )
    known_names = group_matches.select(*join_keys, lit(True).alias("known")).distinct()
    joined_df = lookup_join(
        lookup_join(keyed_entries, group_matches, [*join_keys, "staff_grouping"]),
        known_names,
        join_keys,
    )
    outcome = (
        when(col("bearers") == 1, "unique")
        .when(col("bearers") > 1, "ambiguous")
        .when(col("known"), "elsewhere")
        .otherwise("unknown")
    )
    return joined_df.select(
        *entries.columns,
        or_zero("bearers").alias("candidates"),
        outcome.alias("outcome"),
        when(col("bearers") == 1, col("bearer")).alias("company_id"),
    )


def reply_name_resolution(
    spark: SparkSession,
    source: str,
    settings: Settings | None = None,
    replies_table: str | None = None,
) -> DataFrame:
    """Resolve names in replies to company ids, flagging ambiguous, out-of-group and unknown ones."""
    settings = settings or Settings()
    entries = reply_entries(spark, source, replies_table)
    entry_names = entries.select("reply_id", "entry_no", "company_name", *_LIST_KEY)
    portfolio = read_table(spark, source, "portfolio")
    return resolve_names(entry_names, portfolio, settings.entity).drop(*_LIST_KEY)


def reply_rule_audit(
    spark: SparkSession,
    source: str,
    settings: Settings | None = None,
    replies_table: str | None = None,
    backfill: str | None = None,
) -> DataFrame:
    """Score each reply against the rule-based list for its day and group.

    There is only one short list per calendar day and configured group, so the lists are broadcast
    as arrays to avoid shuffling the replies.
    """
    settings = settings or Settings()
    ranked_entry = struct(
        col("priority").cast("int").alias("priority"),
        name_key("company_name").alias("name_key"),
    )
    reply_days_df = (
        read_raw_replies(spark, source, replies_table).select("day").distinct()
    )
    days = [day for (day,) in reply_days_df.collect()]
    rule_lists = read_daily_lists(spark, source, settings, backfill, days).groupBy(
        *_LIST_KEY
    )
    rule_lists = rule_lists.agg(collect_list(ranked_entry).alias("due"))
    reply_lists = read_replies(spark, source, replies_table).where(
        col("outcome") == "list"
    )
    joined_df = reply_lists.join(broadcast(rule_lists), _LIST_KEY, "left").select(
        "reply_id",
        _count_matching("elements", isnotnull).alias("entries"),
        _name_keys(col("elements")).alias("named"),
        coalesce("due", array()).alias("due"),
    )
    expected_count = array_size("due").cast("bigint")
    hit_count = _count_matching(
        "due", lambda entry: array_contains("named", entry.name_key)
    )
    same_rank_count = _count_matching(
        "due", lambda entry: try_element_at("named", entry.priority) == entry.name_key
    )
    matched_entry_count = _count_matching(
        "named", lambda key: array_contains("due.name_key", key)
    )
    return joined_df.select(
        "reply_id",
        "entries",
        expected_count.alias("expected"),
        hit_count.alias("hits"),
        same_rank_count.alias("same_place"),
        (col("entries") - matched_entry_count).alias("extras"),
        try_divide(hit_count, expected_count).alias("recall"),
    )


def reply_consensus(
    spark: SparkSession,
    source: str,
    settings: Settings | None = None,
    replies_table: str | None = None,
) -> DataFrame:
    """Combine the replies for each day and group into one list using a Borda count.

    Only a name's first occurrence in a reply is scored, from ``settings.list_length`` points for
    first place down to one point for last place.
    """
    settings = settings or Settings()
    list_length = settings.list_length
    name_keys = _name_keys(F.slice("elements", 1, list_length))
    ballots = read_replies(spark, source, replies_table).select(
        *_LIST_KEY, name_keys.alias("named")
    )
    choices = array_distinct(array_compact("named"))
    votes = ballots.select("*", posexplode_outer(choices).alias("choice", "name_key"))
    scores = materialize(
        votes.where(isnotnull("name_key"))
        .groupBy(*_LIST_KEY, "name_key")
        .agg(
            F.sum(list_length + 1 - array_position("named", col("name_key"))).alias(
                "points"
            ),
            count("*").alias("votes"),
            count_if(col("choice") == 0).alias("first_choices"),
        ),
        "tallies",
    )
    # Every reply that awards points has exactly one first choice, so their sum is the voter count.
    voter_counts = scores.groupBy(*_LIST_KEY).agg(
        F.sum("first_choices").alias("voters")
    )
    order_by = [desc("points"), desc("votes"), "name_key"]
    top_names = top_n_per_group(scores, _LIST_KEY, order_by, list_length, "place").join(
        voter_counts, _LIST_KEY
    )
    agreement = (col("votes") / col("voters")).alias("agreement")
    return top_names.select(
        *_LIST_KEY, "place", "name_key", "points", "votes", agreement
    )


def _name_keys(elements: Column) -> Column:
    """Map each element of a reply's list to its name key, or null if it has no company name."""
    return transform(
        elements, lambda element: name_key(string_or_digits(element.company_name))
    )


def _count_matching(array_col: str, predicate: Callable[[Column], Column]) -> Column:
    return array_size(F.filter(array_col, predicate)).cast("bigint")
