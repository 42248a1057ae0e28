"""Joins that stay parallel when the join key is skewed.

None of them forces a broadcast: Spark chooses one when a side is small enough, and otherwise
shuffles both sides so that adaptive query execution can split the skewed partition. Known hot keys
are also salted.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    element_at,
    explode,
    isnotnull,
    least,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    pmod,
    sequence,
    when,
    xxhash64,
)

from duetide.operators.skew import (
    HOT_KEY_MIN_ROWS,
    find_hot_keys,
    repartition_for_parallelism,
)

_KEY_HASH = "_key_hash"
_SALT = "_salt"


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df``, which may be skewed, to ``lookup_df``, which has one row per join key.

    Spark splits a skewed join only if both sides come directly from a shuffle. Lookup tables are
    usually aggregated on the join key, so the join would reuse that partitioning and leave the hot
    key in one task. Also joining on the key's hash prevents this without changing the result.
    """
    # Cast to a common type, since equal values of different types can hash differently.
    key_schema = df.select(*on).union(lookup_df.select(*on)).schema
    key_hash = xxhash64(*[col(key.name).cast(key.dataType) for key in key_schema])
    joined = df.withColumn(_KEY_HASH, key_hash).join(
        lookup_df.withColumn(_KEY_HASH, key_hash), [*on, _KEY_HASH], how
    )
    lookup_cols = [
        column for column in joined.columns if column not in (*df.columns, _KEY_HASH)
    ]
    return joined.select(*df.columns, *lookup_cols)


def salted_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    hot_keys: Mapping[object, int],
    how: str = "left",
    scanned: bool = False,
) -> DataFrame:
    """Run a ``lookup_join``, salting rows whose first join key is null or in ``hot_keys``.

    ``hot_keys`` maps each value to its number of salt buckets, as returned by ``find_hot_keys``.
    Only the lookup rows for those values are replicated, once per bucket.

    The salt is a hash of the row's values, so rows should be distinct. Set ``scanned`` for rows
    read from files with no intervening shuffle to salt by position, which also spreads duplicates.
    Positions are stable across task retries only in that case.
    """
    key = col(on[0])
    row_hash = (
        xxhash64(monotonically_increasing_id()) if scanned else xxhash64(*df.columns)
    )
    num_buckets = lit(1)
    if hot_keys:
        buckets_by_key = map_from_arrays(
            lit(list(hot_keys)), lit(list(hot_keys.values()))
        )
        num_buckets = when(
            key.isin(list(hot_keys)), element_at(buckets_by_key, key)
        ).otherwise(num_buckets)
    salt = when(key.isNull(), row_hash).otherwise(pmod(row_hash, num_buckets))
    replicated_df = lookup_df.withColumn(
        _SALT, explode(sequence(lit(0), num_buckets - 1))
    )
    return lookup_join(
        df.withColumn(_SALT, salt), replicated_df, [*on, _SALT], how
    ).drop(_SALT)


def skew_safe_left_join(
    left_df: DataFrame, right_df: DataFrame, key: str, hot_rows: int = HOT_KEY_MIN_ROWS
) -> DataFrame:
    """Left join two DataFrames where the right side may also be skewed.

    Spark can split skewed partitions on both sides of an inner join, but not on the right side of a
    left join. Keys that are hot on the right always match, so they use a separate inner join.
    """
    hot_keys = find_hot_keys(right_df, key, hot_rows)
    if not hot_keys:
        return left_df.join(right_df, key, "left")
    is_hot = isnotnull(key) & col(key).isin(list(hot_keys))
    non_skewed_df = left_df.where(~is_hot).join(right_df.where(~is_hot), key, "left")
    return non_skewed_df.unionByName(
        left_df.where(is_hot).join(right_df.where(is_hot), key)
    )


def repeat_rows(df: DataFrame, times: Column, chunk: int = 10_000) -> DataFrame:
    """Repeat each row ``times`` times (at least 1).

    Only rows with more than ``chunk`` copies are shuffled, to spread their expansion across tasks.
    """
    chunk_offset = explode(sequence(lit(0), times - 1, lit(chunk)))
    shuffled_chunks = repartition_for_parallelism(
        df.where(times > chunk).withColumn("_done", chunk_offset),
        [*df.columns, "_done"],
    )
    all_chunks = (
        df.where(times <= chunk)
        .withColumn("_done", lit(0))
        .unionByName(shuffled_chunks)
    )
    copy_index = explode(sequence(lit(1), least(times - col("_done"), lit(chunk))))
    return all_chunks.withColumn("_copy", copy_index).select(*df.columns)
