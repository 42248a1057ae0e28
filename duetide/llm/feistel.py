"""A keyed permutation of mixed-radix digit strings, implemented as a Spark expression."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat_ws,
    conv,
    get,
    lit,
    pmod,
    sha2,
    substring,
    transform,
    when,
)

from duetide.llm.expressions import let

ROUNDS = 10


def permute(
    digits: Column, radices: Column, key: Column, inverse: bool = False
) -> Column:
    """Apply a keyed bijection to an array of ``digits``, each less than its radix.

    Uses an alternating Feistel network whose halves are the even and odd positions. Each round adds
    a SHA-256 hash of the key and one half to each digit of the other, modulo that digit's radix.
    The result is always in range, so no cycle walking is needed. Set ``inverse`` to invert it.
    """

    def apply_round(state: Column, round_index: Column) -> Column:
        other_half = F.filter(
            state, lambda _, position: position % 2 != round_index % 2
        )
        seed = sha2(
            concat_ws("|", key, round_index, other_half.cast("array<string>")), 256
        )
        return let(
            seed, lambda seed: transform(state, make_shift_fn(seed, round_index))
        )

    def make_shift_fn(
        seed: Column, round_index: Column
    ) -> Callable[[Column, Column], Column]:
        def shift_digit(digit: Column, position: Column) -> Column:
            digest = sha2(concat_ws("|", seed, position), 256)
            shift = conv(substring(digest, 1, 15), 16, 10).cast("bigint")
            shifted = pmod(
                digit - shift if inverse else digit + shift, get(radices, position)
            )
            return when(position % 2 == round_index % 2, shifted).otherwise(digit)

        return shift_digit

    rounds = range(ROUNDS)[:: -1 if inverse else 1]
    return aggregate(lit(list(rounds)), digits.cast("array<bigint>"), apply_round)
