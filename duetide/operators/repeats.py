"""Flag rows that may have duplicate keys, so that only those need a shuffle."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr, lit, pmod, xxhash64

# Maximum number of 64-bit words in the Bloom filter, which also caps the rows broadcast.
FILTER_WORDS = 1 << 20

_DIGEST = "_repeat_digest"
_WORD = "_repeat_word"
_BITS = "_repeat_bits"


def flag_possible_duplicates(
    df: DataFrame,
    key: Sequence[str],
    output_col: str,
    repeated: DataFrame | None = None,
) -> DataFrame:
    """Add a boolean ``output_col`` that is false only if the row's ``key`` is unique.

    Only key hashes are shuffled. Duplicate hashes go into a bounded Bloom filter, whose false
    positive rate rises as it fills. Nulls compare equal, and ``"*"`` selects all columns. ``df``
    must be deterministic across scans.

    If all duplicate keys are known, pass them as ``repeated``, with matching types, to save a scan.
    """
    hashed_df = df.withColumn(_DIGEST, xxhash64(*key))
    if repeated is None:
        duplicate_hashes = hashed_df.groupBy(_DIGEST).count().where(col("count") > 1)
    else:
        duplicate_hashes = repeated.select(xxhash64(*key).alias(_DIGEST))
    word_index = pmod(_DIGEST, lit(FILTER_WORDS))
    bit_mask = _bloom_bit_mask()
    bloom_filter = duplicate_hashes.groupBy(word_index.alias(_WORD)).agg(
        bit_or(bit_mask).alias(_BITS)
    )
    return (
        hashed_df.join(broadcast(bloom_filter), word_index == col(_WORD), "left")
        .withColumn(output_col, col(_BITS).bitwiseAND(bit_mask).eqNullSafe(bit_mask))
        .drop(_DIGEST, _WORD, _BITS)
    )


def _bloom_bit_mask() -> Column:
    """Build a mask of three bits chosen by the hash's high bits, which the word index ignores."""
    masks = [
        expr(f"shiftleft(1L, int(shiftright({_DIGEST}, {n}) & 63))")
        for n in (46, 52, 58)
    ]
    return reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)
