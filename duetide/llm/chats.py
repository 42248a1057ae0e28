"""Format chat logs as training text using only DataFrame functions.

A service that logs every request stores a conversation again with each new turn. Training on such a
log would repeat the opening turns many times, so only maximal conversations (those that are not a
prefix of another) are rendered. They are identified from hashes alone, before any text is shuffled.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_sort,
    bit_xor,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    floor,
    length,
    lit,
    max_by,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from duetide.llm.runtime import store, workspace
from duetide.operators.joins import lookup_join
from duetide.operators.running import (
    ROW_NUMBER,
    RunningAggregate,
    assign_range_slices,
    accumulate_over_slices,
)

# A turn or a prefix is identified by two independent 64-bit hashes.
_HASH_HALVES = ("high", "low")
_TURN_SORT_COLUMNS = ["turn", "role", "content"]


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``before_role``, role, ``after_role``, text, ``after_text``.

    Defaults to ChatML. The loss mask covers the text and ``after_text`` of ``trained_roles``.
    """

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"
    missing_role: str = "unknown"
    trained_roles: tuple[str, ...] = ("assistant",)


def format_chats(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 1000,
) -> DataFrame:
    """Render the maximal conversations in a log of ``conv_id``, ``turn``, ``role`` and ``text``.

    A conversation is dropped if its roles and texts, in turn order, are a prefix of a longer one.
    Identical conversations are deduplicated, keeping the smallest id. Returns ``conv_id``,
    ``part``, ``n_turns``, ``n_copies`` (the number of identical conversations), ``text`` and
    ``trained_spans`` (zero-based, half-open code point ranges). To bound task memory, each
    conversation is split into one row per ``part`` of ``turns_per_part`` turns, numbered from 0.
    Concatenating the parts' texts gives the full conversation.

    Null text defaults to an empty string, a null role to ``missing_role`` and a null turn number to
    0. Rows with a null id form one conversation. Duplicate rows count once. Distinct rows with the
    same turn number are all kept, ordered by role and then by text hash. Turn numbers are used only
    for ordering, so they may be timestamps. Other columns are ignored. Empty input returns no rows.
    """
    if turns_per_part < 1:
        raise ValueError("a part must hold at least one turn")
    turns_df = _normalize_turns(turns_df, template)
    with workspace(turns_df.sparkSession) as persist:
        distinct_df = store(
            turns_df.select("conversation", *_TURN_SORT_COLUMNS).distinct(), "turns"
        )
        sliced_df = assign_range_slices(
            distinct_df, ["conversation", *_TURN_SORT_COLUMNS]
        )
        prefixes_df = store(_compute_prefix_hashes(sliced_df), "prefixes")
        maximal_df = persist(_find_maximal_conversations(prefixes_df), "maximal")
        is_long = col("length") > turns_per_part
        single_part_df = maximal_df.where(~is_long).withColumn(
            "part", lit(0).cast("bigint")
        )
        grouped_df = _collect_turns(turns_df, single_part_df, ["conversation"])
        if not maximal_df.where(is_long).isEmpty():
            long_turns_df = lookup_join(
                prefixes_df, maximal_df.where(is_long), ["conversation"], "inner"
            )
            part = floor((col("place") - 1) / turns_per_part).alias("part")
            parts_df = persist(
                long_turns_df.select(
                    "conversation", *_TURN_SORT_COLUMNS, part, "n_copies"
                ),
                "parts",
            )
            grouped_df = grouped_df.union(
                _collect_turns(
                    turns_df, parts_df, ["conversation", *_TURN_SORT_COLUMNS]
                )
            )
    return grouped_df.select(
        "conversation.conv_id",
        "part",
        size("turns").cast("bigint").alias("n_turns"),
        "n_copies",
        array_join(
            transform("turns", lambda turn: _render_turn(turn, template)), ""
        ).alias("text"),
        _loss_mask_spans(col("turns"), template).alias("trained_spans"),
    )


def _normalize_turns(turns_df: DataFrame, template: ChatTemplate) -> DataFrame:
    """Fill nulls, hash each turn's content and wrap the id in a struct for null-safe joins."""
    turn = coalesce(col("turn").cast("bigint"), lit(0))
    role = coalesce("role", lit(template.missing_role))
    text = coalesce("text", lit(""))
    content_hashes = [
        xxhash64(lit(half), role, text).alias(half) for half in _HASH_HALVES
    ]
    return turns_df.select(
        struct("conv_id").alias("conversation"),
        turn.alias("turn"),
        role.alias("role"),
        struct(*content_hashes).alias("content"),
        text.alias("text"),
    )


def _compute_prefix_hashes(sliced_df: DataFrame) -> DataFrame:
    """Compute each turn's position (``place``) and its conversation's prefix hashes.

    ``before`` excludes the turn and ``through`` includes it. The rolling hash XORs the hashes of
    each turn's content and position. XOR is associative, so the slices of a long conversation can
    be hashed by different tasks.
    """
    numbered_df = accumulate_over_slices(
        sliced_df, ["conversation"], _TURN_SORT_COLUMNS, {"place": ROW_NUMBER}
    )
    hash_exprs = {half: f"xxhash64(place, content.{half})" for half in _HASH_HALVES}
    rolling_hashes = {
        half: RunningAggregate(
            expr,
            bit_xor,
            lambda current, preceding: current.bitwiseXOR(zeroifnull(preceding)),
        )
        for half, expr in hash_exprs.items()
    }
    previous_hashes = [
        col(half).bitwiseXOR(F.expr(expr)).alias(half)
        for half, expr in hash_exprs.items()
    ]
    return accumulate_over_slices(
        store(numbered_df, "places"),
        ["conversation"],
        _TURN_SORT_COLUMNS,
        rolling_hashes,
    ).select(
        "conversation",
        *_TURN_SORT_COLUMNS,
        "place",
        struct(*previous_hashes).alias("before"),
        struct(*_HASH_HALVES).alias("through"),
    )


def _find_maximal_conversations(prefixes_df: DataFrame) -> DataFrame:
    """Deduplicate conversations and drop those that are a prefix of a longer one.

    Both sides of the anti-join are unique by hash, so common prefixes do not skew the join.
    """
    conversations_df = prefixes_df.groupBy("conversation").agg(
        max_by("through", "place").alias("whole"), F.max("place").alias("length")
    )
    distinct_df = conversations_df.groupBy("whole").agg(
        struct(F.min("conversation.conv_id").alias("conv_id")).alias("conversation"),
        count("*").alias("n_copies"),
        F.max("length").alias("length"),
    )
    proper_prefixes_df = (
        prefixes_df.where(col("place") > 1)
        .select(col("before").alias("whole"))
        .distinct()
    )
    return distinct_df.join(proper_prefixes_df, "whole", "left_anti").drop("whole")


def _collect_turns(
    turns_df: DataFrame, parts_df: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Join turns to parts on ``join_keys`` and collect each part's distinct turns in order."""
    sorted_turns = array_sort(collect_set(struct(*_TURN_SORT_COLUMNS, "text"))).alias(
        "turns"
    )
    return (
        turns_df.join(parts_df, join_keys)
        .groupBy("conversation", "part", "n_copies")
        .agg(sorted_turns)
    )


def _render_header(turn: Column, template: ChatTemplate) -> Column:
    return concat(lit(template.before_role), turn["role"], lit(template.after_role))


def _render_turn(turn: Column, template: ChatTemplate) -> Column:
    return concat(
        _render_header(turn, template), turn["text"], lit(template.after_text)
    )


def _loss_mask_spans(turns: Column, template: ChatTemplate) -> Column:
    def add_turn(acc: Column, turn: Column) -> Column:
        start = acc["length"] + length(_render_header(turn, template))
        end = start + length(turn["text"]) + len(template.after_text)
        extended_spans = array_append(
            acc["spans"], struct(start.alias("start"), end.alias("end"))
        )
        spans = when(
            turn["role"].isin(*template.trained_roles), extended_spans
        ).otherwise(acc["spans"])
        return struct(end.alias("length"), spans.alias("spans"))

    initial_value = struct(
        lit(0).cast("bigint").alias("length"),
        array().cast("array<struct<start: bigint, end: bigint>>").alias("spans"),
    )
    return aggregate(turns, initial_value, add_turn)["spans"]
