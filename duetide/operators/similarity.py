"""Exact edit-distance similarity join that avoids comparing all pairs.

If a text is split into ``k + 1`` segments, ``k`` edits must leave one segment intact and shift it
by at most ``k`` positions (Li et al., "Pass-Join", 2011). Only texts that share a segment need to
be compared.

Common company name suffixes cause skew: the bucket for such a segment holds a large share of all
names. Removing a shared segment from two texts preserves their similarity, so oversized buckets
are split again on the remaining characters until every bucket has few texts on one side.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    left,
    levenshtein,
    lit,
    overlay,
    pmod,
    right,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from duetide.functions.evaluation import evaluate_once
from duetide.operators.joins import lookup_join
from duetide.sources.scratch import materialize

TEXTS_PER_PART = 50_000


def find_similar_texts(
    probes: DataFrame, targets: DataFrame | None, max_distance: int, crowd: int = 32
) -> DataFrame:
    """Return ``probe``/``target`` pairs with a Levenshtein ``distance`` of 1 to ``max_distance``.

    Both DataFrames must have one column of distinct texts. Without ``targets``, the probes are
    self-joined and each pair is returned once. A bucket with more than ``crowd`` texts on both
    sides is split again; the value trades passes against comparisons and does not affect the result.
    """
    is_self_join = targets is None
    length = F.length("text")
    # Try each probe against every feasible target length. In a self-join, the longer text probes.
    max_length = length if is_self_join else length + max_distance
    target_lengths = sequence(greatest(length - max_distance, lit(0)), max_length)
    probe_df = probes.toDF("text").select(
        "text", lit(True).alias("is_probe"), explode(target_lengths).alias("size")
    )
    target_df = (probes if is_self_join else targets).toDF("text")
    target_df = target_df.select(
        "text", lit(False).alias("is_probe"), length.alias("size")
    )
    pending_df = probe_df.unionByName(target_df).withColumns(
        {"rest": col("text"), "bucket": xxhash64("size")}
    )

    completed_dfs = []
    while not completed_dfs or not pending_df.isEmpty():
        segments_df = _split_buckets(pending_df, max_distance)
        bucketed_df = materialize(
            _filter_candidate_buckets(segments_df, max_distance, crowd), "buckets"
        )
        completed_dfs.append(bucketed_df.where(~col("crowded")))
        pending_df = bucketed_df.where("crowded").drop(
            "crowded", "parts", "on_larger_side"
        )

    # Salt the larger side of each bucket and replicate the smaller side across all salt values.
    hashed_salt = array(pmod(xxhash64("text"), col("parts")))
    salts = when(col("on_larger_side"), hashed_salt).otherwise(
        expr("sequence(0, parts - 1)")
    )
    df = reduce(DataFrame.unionByName, completed_dfs)
    join_keys = ["bucket", "part"]
    df = df.withColumn("part", explode(salts))
    probe_side = df.where("is_probe").select(*join_keys, col("text").alias("probe"))
    target_side = df.where(~col("is_probe")).select(
        *join_keys, col("text").alias("target")
    )
    candidates = probe_side.join(target_side, join_keys)
    if is_self_join:
        probe_is_longer = F.length("probe") > F.length("target")
        candidates = candidates.where(probe_is_longer | (col("probe") > col("target")))
    distance = levenshtein("probe", "target", max_distance)
    pairs = candidates.select(
        "probe", "target", evaluate_once(distance).alias("distance")
    )
    return pairs.where(col("distance") > 0).distinct()


def _split_buckets(df: DataFrame, max_distance: int) -> DataFrame:
    """Move each segment of ``rest`` in turn into the bucket key. ``size`` is the target's length.

    A probe emits a row for every shift allowed by the edits before and after the segment. Texts
    with the same first segment are paired in that segment's bucket, or failing that in the bucket
    of a shared last segment, so a bucket is only needed for texts that differ in both ``head`` and
    ``tail``.
    """
    segment_shifts = [
        struct(lit(segment).alias("piece"), lit(shift).alias("shift"))
        for segment in range(max_distance + 1)
        for shift in range(-segment, segment + 1)
    ]
    segment, shift, size, remainder = map(col, ("piece", "shift", "size", "rest"))

    def segment_offset(index: Column | int) -> Column:
        return floor(size * index / (max_distance + 1)).cast("int")

    start = segment_offset(segment) + shift
    end = segment_offset(segment + 1) + shift
    head = when(segment > 0, left(remainder, segment_offset(1))).otherwise(col("text"))
    tail = when(
        segment.between(1, max_distance - 1),
        right(remainder, size - segment_offset(max_distance)),
    ).otherwise(head)
    is_valid_shift = F.abs(F.length(remainder) - size - shift) <= max_distance - segment
    is_in_bounds = (start >= 0) & (end <= F.length(remainder))
    return (
        df.select("*", inline(array(*segment_shifts)))
        .where(
            when(col("is_probe"), is_valid_shift & is_in_bounds).otherwise(shift == 0)
        )
        .select(
            "text",
            "is_probe",
            (size - (end - start)).alias("size"),
            overlay(remainder, lit(""), start + 1, end - start).alias("rest"),
            xxhash64(
                "bucket", segment, substring(remainder, start + 1, end - start)
            ).alias("bucket"),
            xxhash64(head).alias("head"),
            xxhash64(tail).alias("tail"),
        )
    )


def _filter_candidate_buckets(
    df: DataFrame, max_distance: int, crowd: int
) -> DataFrame:
    """Keep rows in buckets that can yield a new pair, and flag those that need another split."""
    probe_count = count_if("is_probe")
    target_count = count_if(~col("is_probe"))
    both_ends_differ = (F.min("head") != F.max("head")) & (
        F.min("tail") != F.max("tail")
    )
    bucket_stats = (
        df.groupBy("bucket")
        .agg(
            when(both_ends_differ, least(probe_count, target_count)).alias("partners"),
            ceil(greatest(probe_count, target_count) / TEXTS_PER_PART).alias("parts"),
            (probe_count > target_count).alias("more_probes"),
        )
        .where(col("partners") > 0)
    )
    # Splitting cannot separate texts once the remaining length is within the edit distance.
    needs_split = (col("partners") > crowd) & (col("size") > max_distance)
    candidates = lookup_join(df.drop("head", "tail"), bucket_stats, ["bucket"], "inner")
    # Deduplicate: in repetitive text, several shifts yield the same row, multiplying on each split.
    flags = {
        "crowded": needs_split,
        "on_larger_side": col("is_probe") == col("more_probes"),
    }
    return candidates.withColumns(flags).drop("partners", "more_probes").distinct()
