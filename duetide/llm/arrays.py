"""Whole-array building blocks for the work inside a task."""

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of some consecutive stretches starts, followed by the end of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """For every element of some consecutive stretches, the number of its stretch."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of all the given ranges, one range after another."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The sum of each consecutive stretch of ``values``; 0 for an empty one."""
    totals = np.zeros(len(lengths), np.int64 if values.dtype == bool else values.dtype)
    filled = lengths > 0
    totals[filled] = np.add.reduceat(
        values, lengths_to_offsets(lengths)[:-1][filled], dtype=totals.dtype
    )
    return totals


def group_sums(groups: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """The sum of the integer ``values`` in each of ``size`` numbered groups."""
    totals = np.zeros(size, np.int64)
    np.add.at(totals, groups, values)
    return totals


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Whether each row is the first, or differs from the one before it in any column."""
    first = np.zeros(len(columns[0]), bool)
    first[:1] = True
    for values in columns:
        first[1:] |= values[1:] != values[:-1]
    return first


def sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Non-negative integers in ascending order, and where each came from. Ties keep their order."""
    place_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + place_bits > 63:
        order = np.argsort(keys, kind="stable")
        return keys[order], order
    # Sorting plain values is several times faster than sorting indices.
    tagged = keys.astype(np.int64) << place_bits
    tagged |= np.arange(len(keys))
    tagged.sort()
    return tagged >> place_bits, tagged & ((1 << place_bits) - 1)


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The union of half-open spans, as ascending spans that neither overlap nor touch."""
    starts, order = sort_with_indices(starts)
    reach = np.maximum.accumulate(ends[order])
    opens = np.ones(len(starts), bool)
    opens[1:] = starts[1:] > reach[:-1]
    return starts[opens], reach[np.roll(opens, -1)]


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mixing of 64-bit integers, with the constants of SplitMix64. 0 stays 0."""
    mixed = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= factor
    mixed ^= mixed >> 31
    return mixed


def to_struct_array(**columns: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """The bytes of the stretches of ``values`` between consecutive ``offsets``."""
    bounds = pa.py_buffer((offsets * values.itemsize).astype(np.int32))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, bounds, pa.py_buffer(values)]
    )
