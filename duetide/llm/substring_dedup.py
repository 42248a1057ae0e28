"""Exact substring deduplication: remove every long substring that repeats in a corpus.

This avoids building a corpus-wide suffix array. A *window* is a substring of the minimum length,
and its *anchor* is its minimizer (the shorter substring with the lowest hash), so equal windows
have equal anchors. Consecutive windows with the same anchor form a *piece*. Pieces with a unique
anchor cannot repeat. The rest are partitioned by anchor, and each task finds their repeats by
bounded interval expansion on a local Burrows-Wheeler transform. The result is exact barring hash
collisions: identical pieces are identified by two 64-bit hashes and indexed once.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    get,
    inline,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    substring,
    transform,
    xxhash64,
)

from duetide.llm import arrays
from duetide.llm.expressions import let
from duetide.llm.runtime import store, workspace
from duetide.llm.suffixes import BurrowsWheeler
from duetide.llm.texts import (
    flatten_bytes,
    batched_text_udf,
    rebatch_by_bytes,
    to_utf8_bytes,
)
from duetide.operators.ranking import first_per_group
from duetide.operators.skew import repartition_for_parallelism

# Join key for a text: a document's id and hash, or a piece's anchor and hash.
_TEXT_KEY = ["owner", "digest"]
_SPAN_FIELDS = ("start", "end")
_SPANS_SCHEMA = "array<struct<start: bigint, end: bigint>>"
_PIECES_SCHEMA = (
    "array<struct<start: int, size: int, anchor: bigint, content: bigint, sites: int>>"
)
_RESULT_SCHEMA = f"""doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, spans {_SPANS_SCHEMA},
    kept binary"""

# Anchor length as a fraction of the window: the initial value, then fallbacks for skewed anchors.
_ANCHOR_LENGTH_RATIOS = (0.32, 0.64, 0.88, 1.0)
_WINDOWS_PER_BATCH = 1 << 16
_MAX_PERIODIC_WINDOWS = 1 << 10


def remove_repeated_substrings(
    docs: DataFrame, min_length: int = 200, index_bytes: int = 1 << 18
) -> DataFrame:
    """Remove every byte covered by a repeated substring of at least ``min_length`` bytes.

    For each row, returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``, ``spans`` (the
    maximal removed byte ranges, zero-based and half-open) and ``kept``, the remaining bytes, which
    may begin or end mid-character. All occurrences are removed, including overlapping ones and
    those within a single document. Matches never cross document boundaries.

    Null text is treated as empty. Every row is a document regardless of its id, so duplicate rows
    count as repeats. Other columns are ignored, and empty input returns no rows. Each index covers
    about ``index_bytes``, regardless of document length or passage frequency.
    """
    if min_length < 1:
        raise ValueError("min_length must be at least 1")
    texts = docs.select(
        col("doc_id").cast("bigint"),
        coalesce(col("doc_id").cast("bigint"), lit(0)).alias("owner"),
        xxhash64(to_utf8_bytes("text")).alias("digest"),
        lit(1).alias("copies"),
        to_utf8_bytes("text").alias("data"),
    )
    anchor_lengths = sorted(
        {max(1, round(ratio * min_length)) for ratio in _ANCHOR_LENGTH_RATIOS}
    )
    with workspace(docs.sparkSession) as materialize:
        repeats = materialize(
            _find_repeated_spans(texts, min_length, anchor_lengths, index_bytes),
            "repeats",
        )
    texts_with_spans = texts.join(repeats, _TEXT_KEY, "left").select(
        "doc_id", "data", "spans"
    )
    return texts_with_spans.mapInArrow(_remove_spans, _RESULT_SCHEMA)


def _find_repeated_spans(
    texts: DataFrame, length: int, anchor_lengths: Sequence[int], index_bytes: int
) -> DataFrame:
    """Return the maximal ``spans`` of repeated windows for each text that has any.

    An anchor is skewed if its distinct pieces exceed ``index_bytes``. Those pieces are processed
    recursively as texts, using longer anchors. An anchor as long as the window cannot be skewed.
    """
    occurrences = _find_shared_pieces(texts, length, anchor_lengths[0])
    pieces = store(_deduplicate_pieces(texts, occurrences), "pieces")
    bytes_per_anchor = pieces.groupBy("owner").agg(F.sum("size").alias("load"))
    skewed_keys = store(
        bytes_per_anchor.where(col("load") > index_bytes).select("owner"), "crowded"
    )
    if len(anchor_lengths) == 1 or skewed_keys.isEmpty():
        repeats = _search_pieces_by_shard(pieces, length, index_bytes)
    else:
        skewed_pieces = store(
            pieces.join(skewed_keys, "owner", "left_semi"), "crowded-pieces"
        )
        repeats = _search_pieces_by_shard(
            pieces.join(skewed_keys, "owner", "left_anti"), length, index_bytes
        ).unionByName(
            _find_repeated_spans(skewed_pieces, length, anchor_lengths[1:], index_bytes)
        )
    piece_spans = repeats.withColumnsRenamed({"owner": "anchor", "digest": "content"})
    exploded = occurrences.join(piece_spans, ["anchor", "content"]).withColumn(
        "span", explode("spans")
    )
    bounds = [
        (col("start") + col("span")[field]).alias(field) for field in _SPAN_FIELDS
    ]
    return exploded.groupBy(*_TEXT_KEY).agg(
        _merge_spans(collect_set(struct(*bounds))).alias("spans")
    )


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping and adjacent spans.

    With starts and ends sorted independently, a gap occurs where a start exceeds the previous end.
    """

    def merge(sorted_bounds: Column) -> Column:
        starts, ends = (sorted_bounds[field] for field in _SPAN_FIELDS)
        merged_starts = F.filter(
            starts, lambda x, i: coalesce(x > get(ends, i - 1), lit(True))
        )
        merged_ends = F.filter(
            ends, lambda x, i: coalesce(x < get(starts, i + 1), lit(True))
        )
        return arrays_zip(merged_starts, merged_ends).cast(_SPANS_SCHEMA)

    return let(
        struct(*[sort_array(spans[field]).alias(field) for field in _SPAN_FIELDS]),
        merge,
    )


def _find_shared_pieces(texts: DataFrame, length: int, anchor_length: int) -> DataFrame:
    """Return the locations of pieces whose anchor occurs more than once."""
    split_udf = batched_text_udf(
        partial(_split_into_pieces, length, anchor_length), _PIECES_SCHEMA
    )
    with workspace(texts.sparkSession) as materialize:
        with_pieces = texts.select(
            *_TEXT_KEY, "copies", split_udf(col("data")).alias("pieces")
        )
        occurrences = store(
            with_pieces.select(*_TEXT_KEY, "copies", inline("pieces")), "places"
        )
        counts = occurrences.groupBy("anchor").agg(
            F.sum(col("sites") * col("copies")).alias("sites")
        )
        shared_anchors = store(
            counts.where(col("sites") > 1).select("anchor"), "anchors"
        )
        return materialize(
            occurrences.join(shared_anchors, "anchor", "left_semi").drop("sites"),
            "shared",
        )


def _deduplicate_pieces(texts: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Return one text row per distinct piece, with its ``copies`` and bytes from one occurrence."""
    location = struct(*_TEXT_KEY, "start", "size")
    distinct_pieces = occurrences.groupBy("anchor", "content").agg(
        F.sum("copies").alias("copies"), F.min(location).alias("place")
    )
    piece_struct = struct("anchor", "content", "copies", "place.start", "place.size")
    pieces_by_text = distinct_pieces.groupBy("place.owner", "place.digest").agg(
        collect_list(piece_struct).alias("cuts")
    )

    def extract_piece(data: Column, piece: Column) -> Column:
        return struct(
            piece["anchor"].alias("owner"),
            piece["content"].alias("digest"),
            piece["copies"].alias("copies"),
            piece["size"].alias("size"),
            substring(data, piece["start"] + 1, piece["size"]).alias("data"),
        )

    # Bind the binary column once: each reference copies it, which is quadratic for long texts.
    pieces = let(
        col("data"), lambda data: transform("cuts", lambda x: extract_piece(data, x))
    )
    distinct_texts = first_per_group(
        texts.select(*_TEXT_KEY, "data"), _TEXT_KEY, [octet_length("data")]
    )
    return distinct_texts.join(store(pieces_by_text, "wanted"), _TEXT_KEY).select(
        inline(pieces)
    )


def _search_pieces_by_shard(
    pieces: DataFrame, length: int, index_bytes: int
) -> DataFrame:
    n_shards = (pieces.agg(F.sum("size")).first()[0] or 0) // index_bytes + 1
    sharded = repartition_for_parallelism(
        pieces.withColumn("shard", pmod(xxhash64("owner"), n_shards)), ["shard"]
    )

    def search_shard(shard: pa.Table) -> pa.Table:
        return _find_repeated_windows(shard, length)

    return sharded.groupBy("shard").applyInArrow(
        search_shard, f"owner bigint, digest bigint, spans {_SPANS_SCHEMA}"
    )


def _find_repeated_windows(pieces: pa.Table, length: int) -> pa.Table:
    content, sizes = flatten_bytes(pieces["data"].combine_chunks())
    alphabet = np.cumsum(np.bincount(content) > 0, dtype=np.uint16) + 1
    symbols = np.insert(alphabet[content], np.cumsum(sizes), 1)
    symbols[-1] = 0
    bwt = BurrowsWheeler(symbols)
    matches_previous = bwt.common_prefixes(length) == length
    is_repeated = np.empty(len(symbols), bool)
    is_repeated[bwt.suffixes] = matches_previous | np.roll(matches_previous, -1)

    offsets = arrays.lengths_to_offsets(sizes + 1)[:-1]
    n_windows = sizes - length + 1
    windows = arrays.concat_ranges(offsets, n_windows)
    matches = windows[
        is_repeated[windows] | np.repeat(pieces["copies"].to_numpy() > 1, n_windows)
    ]
    starts, ends = arrays.merge_spans(matches, matches + length)
    piece_idx = np.searchsorted(offsets, starts, "right") - 1
    spans = arrays.to_struct_array(
        start=starts - offsets[piece_idx], end=ends - offsets[piece_idx]
    )
    matched_idx, n_spans = np.unique(piece_idx, return_counts=True)
    return (
        pieces.select(_TEXT_KEY)
        .take(matched_idx)
        .append_column("spans", arrays.to_list_array(spans, n_spans))
    )


def _split_into_pieces(
    length: int, anchor_length: int, texts: pa.BinaryArray
) -> pa.ListArray:
    """Split each text into pieces. ``sites`` counts the anchor's occurrences within a piece."""
    content, sizes = flatten_bytes(texts)
    offsets = arrays.lengths_to_offsets(sizes)[:-1]
    # Alternating start and end of each valid range of window starts. Others overrun their text.
    valid_bounds = np.column_stack(
        [offsets, offsets + np.maximum(sizes - length + 1, 0)]
    ).ravel()
    piece_batches = [
        _split_window_batch(content, offset, valid_bounds, length, anchor_length)
        for offset in range(0, len(content) - length + 1, _WINDOWS_PER_BATCH)
    ]
    text_idx, starts, ends, anchors, anchor_counts = np.hstack(
        [np.zeros((5, 0), np.int64), *piece_batches]
    )
    view = memoryview(content)
    digests = (
        xxhash.xxh3_64_intdigest(view[a:b])
        for a, b in zip(starts.tolist(), ends.tolist())
    )
    pieces = arrays.to_struct_array(
        start=(starts - offsets[text_idx]).astype(np.int32),
        size=(ends - starts).astype(np.int32),
        anchor=anchors,
        content=np.fromiter(digests, np.uint64).view(np.int64),
        sites=anchor_counts.astype(np.int32),
    )
    return arrays.to_list_array(pieces, np.bincount(text_idx, minlength=len(texts)))


def _split_window_batch(
    content: np.ndarray,
    offset: int,
    valid_bounds: np.ndarray,
    length: int,
    anchor_length: int,
) -> np.ndarray:
    """Split the batch of windows starting at ``offset`` into pieces.

    Returns the text index, start, end, anchor and anchor count of each piece.
    """
    chunk = content[offset : offset + _WINDOWS_PER_BATCH + length - 1]
    factors = iter(arrays.mix64(np.arange(1, 40)) | 1)
    hashes = _reduce_sliding_windows(
        chunk * next(factors), anchor_length, lambda a, b: a * next(factors) + b
    )
    # Pack the position into the low 32 bits to locate the minimum and break ties to the left.
    packed = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    minimizers = _reduce_sliding_windows(packed, length - anchor_length + 1, np.minimum)

    changes = arrays.run_start_mask(minimizers)
    changes[
        valid_bounds[
            slice(*np.searchsorted(valid_bounds, [offset, offset + len(minimizers)]))
        ]
        - offset
    ] = True
    changes = np.flatnonzero(changes)
    anchors = hashes[minimizers[changes] & 0xFFFFFFFF].view(np.int64)
    segment_ids = np.searchsorted(valid_bounds, offset + changes, "right")
    run_starts = np.flatnonzero(
        arrays.run_start_mask(anchors, segment_ids, changes // _MAX_PERIODIC_WINDOWS)
    )
    bounds = offset + np.append(changes[run_starts], len(minimizers))
    anchor_counts = np.diff(run_starts, append=len(changes))
    text_idx, is_valid = np.divmod(segment_ids[run_starts], 2)
    pieces = np.stack(
        [
            text_idx,
            bounds[:-1],
            bounds[1:] + length - 1,
            anchors[run_starts],
            anchor_counts,
        ]
    )
    return pieces[:, is_valid == 1]


def _reduce_sliding_windows(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, doubling the covered width in each pass."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches, "data", 1 << 21):
        content, sizes = flatten_bytes(batch["data"])
        n_spans = (
            batch["spans"].value_lengths().fill_null(0).to_numpy().astype(np.int64)
        )
        spans, offsets = batch["spans"].flatten(), arrays.lengths_to_offsets(sizes)[:-1]
        starts, ends = (
            spans.field(f).to_numpy() + np.repeat(offsets, n_spans)
            for f in _SPAN_FIELDS
        )
        n_removed = arrays.segment_sums(ends - starts, n_spans)
        run_lengths = np.diff(
            np.column_stack([starts, ends]).ravel(), prepend=0, append=len(content)
        )
        remaining = content[
            np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": sizes,
                "n_removed": n_removed,
                "n_spans": n_spans,
                "spans": arrays.to_list_array(spans, n_spans),
                "kept": arrays.to_binary_array(
                    remaining, arrays.lengths_to_offsets(sizes - n_removed)
                ),
            }
        )
