"""Size-bounded text batching and word tokenization for Python workers.

Words are delimited by ASCII whitespace. Texts are passed as UTF-8 bytes so that malformed UTF-8
cannot fail a job. Nulls are treated as empty texts.
"""

from collections.abc import Callable, Hashable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit

from duetide.llm.arrays import lengths_to_offsets, run_start_mask, segment_sums

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Fixed per-row overhead, so that empty texts also count towards the batch size.
_ROW_OVERHEAD_BYTES = 64


def to_utf8_bytes(text: Column | str) -> Column:
    return coalesce(text, lit("")).cast("binary")


def batched_text_udf(
    func: Callable[[pa.BinaryArray], pa.Array],
    return_type: str,
    batch_bytes: int = 1 << 20,
) -> Callable[[Column], Column]:
    """Create a UDF that applies ``func`` to binary values in batches of about ``batch_bytes``.

    Values are never split, so an oversized value produces an oversized batch.
    """

    @arrow_udf(return_type)
    def apply(values: pa.Array) -> pa.Array:
        values = values.cast(pa.binary())
        return pa.concat_arrays(
            [func(values[chunk]) for chunk in _batch_slices(values, batch_bytes)]
        )

    # Spark would otherwise re-evaluate the UDF for each filter or projection that uses its result.
    return apply.asNondeterministic()


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, batch_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches with about ``batch_bytes`` in ``column``, preserving row order."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        row_bytes = _estimate_row_bytes(batch[column])
        for chunk in _batch_slices(batch[column], batch_bytes // 16 + 1):
            buffer.append(batch[chunk])
            buffered_bytes += row_bytes[chunk].sum()
            if buffered_bytes >= batch_bytes:
                yield pa.concat_batches(buffer)
                buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def flatten_bytes(texts: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the length of each text."""
    texts = texts.cast(pa.binary())
    _, offsets, content = texts.buffers()
    bounds = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset).astype(
        np.int64
    )
    return np.frombuffer(content or b"", np.uint8)[bounds[0] : bounds[-1]], np.diff(
        bounds
    )


def dictionary_encode_words(
    texts: pa.BinaryArray, lower: bool = False
) -> tuple[np.ndarray, np.ndarray, pa.BinaryArray]:
    """Return each word's dictionary index, each text's word count, and the dictionary.

    The dictionary may contain an unreferenced empty string. ``lower`` lowercases ASCII only.
    """
    strings = texts.cast(pa.binary()).view(pa.string())
    token_lists = pc.ascii_split_whitespace(
        pc.ascii_lower(strings) if lower else strings
    )
    tokens = token_lists.flatten().view(pa.binary())
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.dictionary_encode()
    counts = segment_sums(is_word, token_lists.value_lengths().to_numpy())
    return encoded.indices.to_numpy()[is_word], counts, encoded.dictionary


def hash_words(words: pa.BinaryArray) -> np.ndarray:
    digests = map(xxhash.xxh3_64_intdigest, words.to_numpy(zero_copy_only=False))
    return np.fromiter(digests, np.uint64, len(words))


class BoundedCache(dict):
    """Memoizes ``compute`` for short keys, with the lookup speed of a plain dict.

    When full, it evicts the newest quarter of its entries, since frequent keys tend to come first.
    """

    _LONGEST_KEY = 48

    def __init__(self, compute: Callable[[Hashable], object], capacity: int) -> None:
        super().__init__()
        self._compute, self._capacity = compute, capacity

    def __missing__(self, key: str | bytes | tuple) -> object:
        value = self._compute(key)
        if len(key) <= self._LONGEST_KEY:
            if len(self) >= self._capacity:
                for _ in range(self._capacity // 4 + 1):
                    self.popitem()
            self[key] = value
        return value


def _estimate_row_bytes(values: pa.Array) -> np.ndarray:
    return (
        pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64)
        + _ROW_OVERHEAD_BYTES
    )


def _batch_slices(values: pa.Array, batch_bytes: int) -> list[slice]:
    starts = np.flatnonzero(
        run_start_mask(
            lengths_to_offsets(_estimate_row_bytes(values))[:-1] // batch_bytes
        )
    ).tolist()
    return [slice(start, end) for start, end in zip(starts, [*starts[1:], len(values)])]
