"""Word shingling, MinHash signatures and per-task comparisons for near-duplicate detection."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from numpy.typing import ArrayLike

from duetide.llm import arrays
from duetide.llm.texts import flatten_bytes, hash_words, dictionary_encode_words

LABEL_BYTES = 2
SKETCH_SCHEMA = "struct<n_shingles: bigint, fingerprint: binary, signature: binary>"
# Candidate pairs are batched as two parallel id arrays plus the two blocks containing their texts.
PAIR_SIDE_COLUMNS = ("ones", "others")
PAIR_BATCH_SCHEMA = "low bigint, high bigint, ones array<bigint>, others array<bigint>"

_SHINGLES_PER_BATCH = 1 << 10
_PAIRS_PER_BATCH = 1 << 15
_MARGIN_STD_DEVS = 5


@dataclass(frozen=True)
class LshForest:
    """Similarity threshold and LSH forest parameters for near-duplicate detection.

    Two texts exactly at the threshold share no region (a false negative) with probability
    ``(1 - threshold ** min_depth) ** trees``: 5 in a million by default, and 5 in 100 million at 80
    percent.

    Attributes:
        shingle_words: Number of words per shingle.
        percent: Minimum Jaccard similarity, as a percentage, for linking two shingle sets.
        trees: Number of trees, each a separate sort order.
        min_depth: Number of leading labels in a tree shared by the texts of a *region* (bucket).
        max_depth: Number of labels (MinHash values) per tree.
        leaf_size: Regions with more texts than this are split at a deeper level of the tree.
        tile_texts: Number of signatures on each side of a pairwise comparison tile.
        block_shingles: Shingles per block. A task holds the full sets of at most two blocks.
    """

    shingle_words: int = 5
    percent: int = 75
    trees: int = 32
    min_depth: int = 4
    max_depth: int = 6
    leaf_size: int = 64
    tile_texts: int = 1024
    block_shingles: int = 1 << 19

    def __post_init__(self) -> None:
        if (
            min(vars(self).values()) < 1
            or self.percent > 100
            or self.min_depth > self.max_depth
        ):
            raise ValueError(
                "need positive parameters, percent to 100 and min_depth to max_depth"
            )

    @property
    def labels(self) -> int:
        return self.trees * self.max_depth

    def shingle_sets(self, texts: pa.BinaryArray) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes.

        A text shorter than ``shingle_words`` has one shingle, and a text with no words has none.
        """
        word_indices, n_words, vocabulary = dictionary_encode_words(texts, lower=True)
        width = self.shingle_words
        offsets = arrays.lengths_to_offsets(n_words + width)
        padded = np.zeros(offsets[-1] + width, np.uint64)
        padded[arrays.concat_ranges(offsets[:-1], n_words)] = hash_words(vocabulary)[
            word_indices
        ]
        multipliers = arrays.mix64(np.arange(1, width + 1)) | 1
        shingles = arrays.mix64(
            sum(
                padded[i : i - width] * multiplier
                for i, multiplier in enumerate(multipliers)
            )
        )
        ends = offsets[:-1] + np.maximum(n_words - width + 1, n_words > 0)
        sorted_shingles = (
            np.sort(shingles[start:end]) for start, end in zip(offsets, ends)
        )
        return [hashes[arrays.run_start_mask(hashes)] for hashes in sorted_shingles]

    def sketch(self, texts: pa.BinaryArray) -> pa.StructArray:
        """Return the size, 128-bit fingerprint and MinHash signature of each text's shingle set."""
        multipliers = (arrays.mix64(np.arange(1, self.labels + 1)) | 1).astype(
            np.uint32
        )
        shingle_sets = self.shingle_sets(texts)
        min_hashes = np.full(
            (len(shingle_sets), self.labels), np.iinfo(np.uint32).max, np.uint32
        )
        for shingles, row in zip(shingle_sets, min_hashes):
            odd_hashes = shingles.astype(np.uint32) | 1
            for start in range(0, len(odd_hashes), _SHINGLES_PER_BATCH):
                permuted = (
                    odd_hashes[start : start + _SHINGLES_PER_BATCH, None] * multipliers
                )
                np.minimum(row, permuted.min(axis=0), out=row)
        labels = (min_hashes >> 1).astype(f"<u{LABEL_BYTES}").ravel()
        return arrays.to_struct_array(
            n_shingles=np.fromiter(map(len, shingle_sets), np.int64),
            fingerprint=pa.array(
                map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()
            ),
            signature=arrays.to_binary_array(
                labels, self.labels * np.arange(len(shingle_sets) + 1)
            ),
        )

    def confirm(self, texts: pa.Table, pairs: pa.Table) -> pa.Table:
        """Return edges linking the ``cluster`` values of pairs that pass an exact Jaccard check.

        Uses union-find to skip pairs that are already connected.
        """
        doc_ids = texts["doc_id"].to_pylist()
        shingle_sets = dict(
            zip(doc_ids, self.shingle_sets(texts["data"].combine_chunks()))
        )
        clusters = dict(zip(doc_ids, texts["cluster"].to_pylist()))
        parents = {cluster: cluster for cluster in clusters.values()}

        def find_root(cluster: int) -> int:
            while parents[cluster] != cluster:
                parents[cluster] = cluster = parents[parents[cluster]]
            return cluster

        batches = (
            zip(a.tolist(), b.tolist())
            for a, b in zip(*(pairs[side].to_numpy() for side in PAIR_SIDE_COLUMNS))
        )
        for left, right in chain.from_iterable(batches):
            low, high = sorted((find_root(clusters[left]), find_root(clusters[right])))
            if low != high:
                overlap = len(
                    np.intersect1d(
                        shingle_sets[left], shingle_sets[right], assume_unique=True
                    )
                )
                if self._similar(
                    overlap, len(shingle_sets[left]), len(shingle_sets[right])
                ):
                    parents[high] = low
        edges = np.array(
            [(node, find_root(node)) for node in parents if find_root(node) != node],
            np.int64,
        )
        return pa.table(dict(zip(("node", "component"), edges.reshape(-1, 2).T.copy())))

    def plausible_pairs(self, tiles: pa.Table) -> pa.Table:
        """Return the cross-cluster candidate pairs in ``tiles`` that need an exact Jaccard check.

        A pair is pruned if ``reach``, an upper bound on the shingles each text can share, is too
        small, or if its signature match count is over five standard deviations below that expected
        at the threshold. Each pair is emitted only from the first tree in which it shares a region.
        """
        tiles = tiles.sort_by(
            [(name, "ascending") for name in ("region", "low", "high", "part")]
        )
        doc_ids, trees, clusters, sizes, max_overlap = (
            tiles[name].to_numpy()
            for name in ("doc_id", "tree", "cluster", "n_shingles", "reach")
        )
        signatures = flatten_bytes(tiles["signature"].combine_chunks())[0]
        signatures = signatures.view(f"<u{LABEL_BYTES}").reshape(-1, self.labels)
        threshold = self.percent / 100
        min_matches = threshold * self.labels - _MARGIN_STD_DEVS * math.sqrt(
            self.labels * threshold * (1 - threshold)
        )

        candidates = [np.zeros((2, 0), np.int64)]
        for a, b in _iter_tile_pairs(tiles):
            can_match = self._similar(
                np.minimum(max_overlap[a], max_overlap[b]), sizes[a], sizes[b]
            )
            a, b = np.stack([a, b])[:, can_match & (clusters[a] != clusters[b])]
            matches = signatures[a] == signatures[b]
            similar_indices = np.flatnonzero(
                matches.sum(axis=1, dtype=np.int32) >= min_matches
            )
            matches_by_tree = matches[similar_indices].reshape(
                -1, self.trees, self.max_depth
            )
            first_tree = (
                matches_by_tree[:, :, : self.min_depth].all(axis=2).argmax(axis=1)
            )
            candidates.append(
                np.stack([a, b])[
                    :, similar_indices[first_tree == trees[a[similar_indices]]]
                ]
            )
        pairs = np.hstack(candidates)
        return _group_pairs_by_tile(doc_ids[pairs], tiles["block"].to_numpy()[pairs])

    def _similar(
        self, overlap: ArrayLike, left_size: ArrayLike, right_size: ArrayLike
    ) -> ArrayLike:
        return 100 * overlap >= self.percent * (left_size + right_size - overlap)


def _iter_tile_pairs(tiles: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield pairs of row indices in bounded batches.

    Rows are paired across a tile's two parts, or within the part if the tile has only one.
    """
    region, low, high, part = (
        tiles[name].to_numpy() for name in ("region", "low", "high", "part")
    )

    def find_run_ends(*columns: np.ndarray) -> np.ndarray:
        is_run_start = arrays.run_start_mask(*columns)
        return np.append(np.flatnonzero(is_run_start), len(is_run_start))[
            np.cumsum(is_run_start)
        ]

    rows = np.arange(len(tiles))
    starts = np.where(low == high, rows + 1, find_run_ends(region, low, high, part))
    counts = find_run_ends(region, low, high) - starts
    is_batch_start = arrays.run_start_mask(
        arrays.lengths_to_offsets(counts)[:-1] // _PAIRS_PER_BATCH
    )
    for batch in np.split(rows, np.flatnonzero(is_batch_start)[1:]):
        yield np.repeat(batch, counts[batch]), arrays.concat_ranges(
            starts[batch], counts[batch]
        )


def _group_pairs_by_tile(pairs: np.ndarray, blocks: np.ndarray) -> pa.Table:
    blocks = np.sort(blocks, axis=0)
    order = np.lexsort(blocks)
    low, high = blocks[:, order]
    starts = np.flatnonzero(
        arrays.run_start_mask(low, high, np.arange(len(order)) // _PAIRS_PER_BATCH)
    )
    sizes = np.diff(starts, append=len(order))
    sides = {
        side: arrays.to_list_array(doc_ids[order], sizes)
        for side, doc_ids in zip(PAIR_SIDE_COLUMNS, pairs)
    }
    return pa.table({"low": low[starts], "high": high[starts], **sides})
