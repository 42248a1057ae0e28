"""Mix the sources of a corpus to target weights using only DataFrame functions.

Each source first contributes as many full epochs as fit in its budget. The remainder is filled by
weighted sampling without replacement (Efraimidis and Spirakis, 2006): each document's key is an
exponential variate divided by its quality, and documents are selected in key order until their
sizes add up to the remainder.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    log,
    nanvl,
    octet_length,
    regexp_count,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from duetide.llm.repetition import SYMBOLS
from duetide.llm.runtime import store
from duetide.llm.texts import WORD_PATTERN
from duetide.operators.joins import lookup_join
from duetide.operators.ranking import add_row_number
from duetide.operators.running import running_sum, with_running_aggregates

_MIN_QUALITY = 1e-12


@dataclass(frozen=True)
class MixConfig:
    """Source weights and sampling limits for a corpus mix.

    Attributes:
        weights: Mapping of source name to weight, with unlisted sources defaulting to 0, or a
            sequence assigned round-robin to the sources in code point order, nulls last.
        budget: Size of the mix as a multiple of the corpus size.
        max_epochs: Maximum passes over a source. Excess budget is redistributed to other sources.
        seed: Random seed. The same seed gives the same mix regardless of partitioning.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (1,)
    budget: float = 1.0
    max_epochs: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(weights) < 0 or self.budget < 0 or self.max_epochs < 1:
            raise ValueError(
                "a recipe needs weights and a budget from 0, and at least one epoch"
            )


def word_count(text: Column | str) -> Column:
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("bigint")


def prose_quality(text: Column | str) -> Column:
    """Return a weight of at most 1, penalizing texts under 500 bytes and high symbol density."""
    n_bytes = octet_length(text)
    symbol_density = try_divide(regexp_count(text, lit(f"[{SYMBOLS}]+")), n_bytes)
    return least(n_bytes / 500, lit(1.0)) / (1 + 100 * symbol_density)


def plan_mix(
    docs_df: DataFrame, config: MixConfig, size: Column, quality: Column
) -> DataFrame:
    """Compute the copy count for each row of ``docs_df``, which needs ``doc_id`` and ``source``.

    Returns ``doc_id``, ``size``, its source's ``source_size`` and ``target``, ``taken`` (``copies``
    times ``size``), ``source``, ``quality`` and ``copies``. Documents are never split, so a source
    can miss its target by up to half a document.

    A null or negative size is treated as 0, and the document gets no copies. Documents with null,
    NaN or non-positive quality are sampled last. Null sources and ids are ordinary values. Rows
    with the same id, source, size and quality share a sampling key, so either all or none are
    selected. Other columns are ignored. Empty input returns an empty plan.
    """
    sampling_df = store(
        docs_df.select("doc_id", *_sampling_columns(size, quality, config.seed)), "draw"
    )
    return _with_copy_counts(
        sampling_df, _compute_source_allocations(sampling_df, config)
    ).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (col("copies") * col("size")).alias("taken"),
        col("source.name").alias("source"),
        "quality",
        "copies",
    )


def mix_sources(
    docs_df: DataFrame, config: MixConfig, size: Column, quality: Column
) -> DataFrame:
    """Repeat each row of ``docs_df`` by its ``plan_mix`` copy count, preserving all columns.

    Computing a row's copy count needs only its source's allocation, so texts are shuffled only if
    there are too many sources for Spark to broadcast.
    """
    sampling_columns = _sampling_columns(size, quality, config.seed)
    allocations_df = _compute_source_allocations(
        store(docs_df.select(*sampling_columns), "draw"), config
    )
    plan_df = _with_copy_counts(
        docs_df.select(struct("*").alias("row"), *sampling_columns), allocations_df
    )
    return plan_df.select(inline(array_repeat("row", col("copies").cast("int"))))


def _sampling_columns(size: Column, quality: Column, seed: int) -> list[Column]:
    """Build the sampling columns, wrapping ``source`` in a struct for null-safe joins."""
    hash_bits = shiftrightunsigned(xxhash64(lit(seed), "doc_id", "source"), 12)
    quality = greatest(nanvl(quality.cast("double"), lit(0.0)), lit(_MIN_QUALITY))
    return [
        struct(col("source").alias("name")).alias("source"),
        greatest(size.cast("bigint"), lit(0)).alias("size"),
        quality.alias("quality"),
        (-log((hash_bits + 0.5) / 2**52)).alias("exponential"),
    ]


def _sampling_sort_key() -> Column:
    return struct((col("exponential") / col("quality")).alias("key"), "size")


def _with_copy_counts(sampling_df: DataFrame, allocations_df: DataFrame) -> DataFrame:
    extra_copy = when(_sampling_sort_key() <= col("last_drawn"), 1).otherwise(0)
    copies = when(col("size") > 0, col("epochs") + extra_copy).otherwise(0)
    return lookup_join(sampling_df, allocations_df, ["source"]).withColumn(
        "copies", copies
    )


def _compute_source_allocations(sampling_df: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's size, target, number of full epochs and sampling key cutoff."""
    sizes_df = sampling_df.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets_df = store(
        _allocate_budget(
            _with_source_weights(store(sizes_df, "sources"), config), config
        ),
        "targets",
    )
    size_by_key_df = sampling_df.groupBy(
        "source", _sampling_sort_key().alias("place")
    ).agg(F.sum("size").alias("n"))
    cumulative_df = with_running_aggregates(
        size_by_key_df, ["source"], ["place"], {"so_far": running_sum("n")}
    )
    remainder = col("target") - col("epochs") * col("source_size")
    cutoffs_df = (
        lookup_join(cumulative_df, targets_df, ["source"])
        .where(col("so_far") - col("n") / 2 < remainder)
        .groupBy("source")
        .agg(F.max("place").alias("last_drawn"))
    )
    return store(targets_df.join(cutoffs_df, "source", "left"), "allotments")


def _with_source_weights(sources_df: DataFrame, config: MixConfig) -> DataFrame:
    if isinstance(config.weights, Mapping):
        weight_exprs = [
            when(col("source.name").eqNullSafe(name), float(weight))
            for name, weight in config.weights.items()
        ]
        return sources_df.withColumn("weight", coalesce(*weight_exprs, lit(0.0)))
    weights = lit([float(weight) for weight in config.weights])
    weight_index = ((col("number") - 1) % len(config.weights)).cast("int")
    numbered_df = add_row_number(
        sources_df, [], [asc_nulls_last("source.name")], "number"
    )
    return numbered_df.withColumn("weight", get(weights, weight_index))


def _allocate_budget(sources_df: DataFrame, config: MixConfig) -> DataFrame:
    """Allocate the budget by weight, subject to per-source limits, by single-pass water-filling.

    Sources are ordered by the level at which they saturate. Assuming all preceding sources are
    saturated, the level for the rest is the remaining budget divided by the remaining weight. It
    rises while that assumption holds and falls afterwards, so its maximum is the true level.
    """
    corpus_size, total_weight = sources_df.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()
    weight, limit = col("weight"), col("limit")
    limits_df = sources_df.withColumn(
        "limit", when(weight > 0, col("source_size") * config.max_epochs).otherwise(0)
    )
    running_totals = {"limits": running_sum("limit"), "weights": running_sum("weight")}
    cumulative_df = with_running_aggregates(
        limits_df.where(weight > 0).withColumn("full_at", limit / weight),
        [],
        ["full_at", "source"],
        running_totals,
    )
    level = try_divide(
        config.budget * (corpus_size or 0) - (col("limits") - limit),
        greatest((total_weight or 0) - (col("weights") - weight), weight),
    )
    target = least(
        limit.cast("double"),
        weight * (cumulative_df.agg(F.max(level)).first()[0] or 0.0),
    )
    epochs = coalesce(floor(try_divide(target, "source_size")), lit(0))
    return limits_df.select(
        "source", "source_size", target.alias("target"), epochs.alias("epochs")
    )
