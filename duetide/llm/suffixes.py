"""Suffix arrays and longest common prefixes (LCP), computed in memory within a single task."""

import numpy as np

from duetide.llm.arrays import (
    lengths_to_segment_ids,
    concat_ranges,
    sort_with_indices,
    run_start_mask,
)

_COMPARISONS_PER_BATCH = 1 << 20


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return suffix start positions in lexicographic order. The last symbol must be unique.

    Uses prefix doubling: each pass sorts only the suffixes that are still tied, by their own rank
    and the rank of the suffix ``depth`` symbols later.
    """
    size = len(symbols)
    keys, depth = _pack_prefix_keys(symbols)
    suffixes = np.empty(size, np.int64)
    rank = np.empty(size, np.uint32)
    tied = slots = np.arange(size)
    while len(tied):
        keys, order = sort_with_indices(keys)
        suffixes[slots] = tied = tied[order]
        is_run_start = run_start_mask(keys)
        rank[tied] = ranks = np.maximum.accumulate(slots * is_run_start)
        unresolved = np.flatnonzero(~(is_run_start & np.roll(is_run_start, -1)))
        tied, slots = tied[unresolved], slots[unresolved]
        keys = ranks[unresolved] * size + rank[tied + depth]
        depth *= 2
    return suffixes


def maximal_repeats(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return starts and lengths of enough maximal repeat occurrences to cover all repeats.

    Suffixes that share a prefix form an interval of the suffix array. That prefix is a maximal
    repeat if two adjacent suffixes in the interval are preceded by different symbols. Any other
    adjacent pair is the tail of a longer match, so its LCP need not be computed.
    """
    suffixes = suffix_array(symbols)
    bounds = np.flatnonzero(
        run_start_mask(symbols[suffixes - 1]) & ~run_start_mask(symbols[suffixes])
    )
    left = suffixes[bounds - 1]
    right = suffixes[bounds]
    return np.concatenate([left, right]), np.tile(
        _common_prefix_lengths(symbols, left, right), 2
    )


class BurrowsWheeler:
    """Run-length Burrows-Wheeler transform of a sequence that ends in a unique 0 sentinel."""

    def __init__(self, symbols: np.ndarray) -> None:
        self.suffixes = suffix_array(symbols)
        bwt = symbols[self.suffixes - 1]
        self._step_back = np.empty(len(symbols), np.int32)
        self._step_back[sort_with_indices(bwt)[1]] = np.arange(len(symbols))

        is_run_start = run_start_mask(bwt)
        self._run_of = np.cumsum(is_run_start, dtype=np.int32) - 1
        self._run_bounds = np.append(np.flatnonzero(is_run_start), len(symbols))
        run_symbols, run_order = sort_with_indices(bwt[is_run_start])
        repeat_idx = np.flatnonzero(~run_start_mask(run_symbols))
        self._previous_alike = np.full(len(run_order), -1, np.int32)
        self._previous_alike[run_order[repeat_idx]] = run_order[repeat_idx - 1]
        self._next_alike = np.full(len(run_order), len(run_order), np.int32)
        self._next_alike[run_order[repeat_idx - 1]] = run_order[repeat_idx]

    def extend(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Map suffix array intervals of equal-length strings to those of all left extensions."""
        first_run = self._run_of[starts]
        last_run = self._run_of[ends - 1]
        single_run = np.flatnonzero(first_run == last_run)
        multi_run = np.flatnonzero(first_run != last_run)
        counts = last_run[multi_run] - first_run[multi_run] + 1
        runs = concat_ranges(first_run[multi_run], counts)
        interval = multi_run[lengths_to_segment_ids(counts)]
        is_first_for_symbol = self._previous_alike[runs] < first_run[interval]
        is_last_for_symbol = self._next_alike[runs] > last_run[interval]
        symbol_starts = np.maximum(self._run_bounds[runs], starts[interval])[
            is_first_for_symbol
        ]
        symbol_ends = np.minimum(self._run_bounds[runs + 1], ends[interval])[
            is_last_for_symbol
        ]
        # The new intervals are disjoint, so sorting starts and ends independently aligns them.
        return (
            np.sort(
                self._step_back[np.concatenate([starts[single_run], symbol_starts])]
            ),
            np.sort(
                self._step_back[np.concatenate([ends[single_run], symbol_ends]) - 1]
            )
            + 1,
        )

    def common_prefixes(self, limit: int) -> np.ndarray:
        """Return the LCP length of each sorted suffix and its predecessor, capped at ``limit``.

        Uses the breadth-first method of Beller, Gog, Ohlebusch and Schnattinger (2013). Level ``n``
        extends intervals to strings of ``n + 1`` symbols. An unvisited interval end gets the value
        ``n``, and only those intervals are extended further. Entries never visited get ``limit``.
        """
        size = len(self.suffixes)
        lcp = np.full(size + 1, limit, np.int32)
        lcp[0] = 0
        starts, ends = np.array([0]), np.array([size])
        for level in range(limit):
            starts, ends = self.extend(starts, ends)
            unvisited = np.flatnonzero(lcp[ends] == limit)
            if not len(unvisited):
                break
            starts = starts[unvisited].astype(np.int64)
            ends = ends[unvisited].astype(np.int64)
            lcp[ends] = level
        return lcp[:size]


def _pack_prefix_keys(symbols: np.ndarray) -> tuple[np.ndarray, int]:
    """Pack each suffix's leading symbols into a sort key. Return the keys and symbols per key."""
    bit_width = max(1, int(symbols.max(initial=0)).bit_length())
    depth = max(1, (63 - len(symbols).bit_length()) // bit_width)
    keys = symbols.astype(np.int64)
    for offset in range(1, depth):
        keys <<= bit_width
        keys[:-offset] |= symbols[offset:]
    return keys, depth


def _common_prefix_lengths(
    symbols: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the LCP lengths of the suffixes at ``left`` and ``right``, using doubling strides."""
    lengths = np.zeros(len(left), np.int64)
    active = np.arange(len(left))
    stride = 2
    while len(active):
        offsets = lengths[active, None] + np.arange(stride)
        mismatches = symbols.take(
            left[active, None] + offsets, mode="clip"
        ) != symbols.take(right[active, None] + offsets, mode="clip")
        has_mismatch = mismatches.any(axis=1)
        lengths[active] += np.where(has_mismatch, mismatches.argmax(axis=1), stride)
        active = active[~has_mismatch]
        stride = min(2 * stride, _COMPARISONS_PER_BATCH // (len(active) + 1) + 1)
    return lengths
