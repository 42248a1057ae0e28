"""Exact top-k inner product search using Fagin's threshold algorithm.

The corpus is hash-partitioned into shards and the queries into blocks, both of bounded size. Each
task searches one shard for one query block, and the per-shard results are merged. Nothing is
broadcast or collected.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from duetide.llm.runtime import store
from duetide.operators.ranking import top_n_per_group
from duetide.operators.skew import repartition_for_parallelism

_SCORES_PER_BATCH = 1 << 20
_INT64_INFO = np.iinfo(np.int64)


def quantize(embedding: Column | str, scale: int = 1024) -> Column:
    """Quantize each component to ``floor(scale * x)``. Return null if any is null or non-finite."""
    all_finite = forall(embedding, lambda x: F.abs(x.cast("double")) < math.inf)
    return when(
        all_finite, transform(embedding, lambda x: floor(x.cast("double") * scale))
    )


def top_k(
    queries: DataFrame,
    corpus: DataFrame,
    k: int = 10,
    exclude_own_id: bool = False,
    shard_values: int = 1 << 20,
    block_queries: int = 4096,
) -> DataFrame:
    """Return each query's top ``k`` inner products: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs need ``vec_id`` and an integer ``vector``; other columns are ignored. Ties go to the
    smaller id, and a query with fewer than ``k`` candidates returns them all. Rows with a null id,
    vector or component are dropped, and duplicate rows count once. Different vectors with the same
    query id share one ranking. Shorter vectors are zero-padded, and scores are clamped to the
    int64 range. If either input is empty, the result is empty.

    Each task holds about ``shard_values`` corpus vector components and ``block_queries`` queries.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = store(_filter_valid_vectors(queries), "queries")
    corpus = store(_filter_valid_vectors(corpus), "vectors")
    n_vectors, n_dims = corpus.agg(count("*"), F.max(size("vector"))).first()
    n_shards = n_vectors * (n_dims or 1) // shard_values + 1
    n_blocks = queries.count() // block_queries + 1

    def group_by_cell(
        df: DataFrame,
        bucket_col: str,
        n_buckets: int,
        replica_col: str,
        n_replicas: int,
    ):
        bucketed = df.withColumn(
            bucket_col, pmod(xxhash64("vec_id"), n_buckets).cast("int")
        )
        replicated = bucketed.withColumn(
            replica_col, explode(sequence(lit(0), lit(n_replicas - 1)))
        )
        return repartition_for_parallelism(replicated, ["shard", "block"]).groupBy(
            "shard", "block"
        )

    def search(query_block: pa.Table, corpus_shard: pa.Table) -> pa.Table:
        return _search_cell(query_block, corpus_shard, k, exclude_own_id)

    candidates = (
        group_by_cell(queries, "block", n_blocks, "shard", n_shards)
        .cogroup(group_by_cell(corpus, "shard", n_shards, "block", n_blocks))
        .applyInArrow(search, "query_id bigint, vec_id bigint, score bigint")
    )
    ranked = top_n_per_group(
        candidates, ["query_id"], [desc("score"), "vec_id"], k, "rank"
    )
    return ranked.select("query_id", col("rank").cast("int"), "vec_id", "score")


class Matches(NamedTuple):
    """Parallel arrays of query indices, corpus row indices and their scores."""

    query: np.ndarray
    row: np.ndarray
    score: np.ndarray


def threshold_search(
    queries: np.ndarray, corpus: np.ndarray, k: int, excluded_ranges: np.ndarray
) -> tuple[Matches, int]:
    """Return each query's top ``k`` rows and the number of rows scored. Ties go to the earlier row.

    Each dimension's sorted list is scanned in doubling strides, descending for non-negative query
    weights and ascending for negative ones. A row is fully scored when first seen. The values at
    the current depth give an upper bound on the score of any unseen row, and a query terminates
    once its k-th score exceeds that bound. ``excluded_ranges`` holds one half-open range of rows
    per query to omit from its results.
    """
    queries, corpus = _cast_for_exact_dot_product(queries, corpus)
    ascending = np.argsort(corpus, axis=0)
    descending = ascending[::-1]
    dimensions = np.arange(corpus.shape[1])
    best = Matches(*np.zeros((3, 0), np.int64))
    kth_scores = np.full(len(queries), _INT64_INFO.min)
    seen = np.zeros(len(corpus), bool)
    active, depth = np.arange(len(queries)), 0
    while len(active) and not seen.all():
        weights = queries[active]
        stride = slice(depth, depth := min(2 * depth + 1, len(corpus)))
        rows = np.union1d(
            descending[stride, (weights >= 0).any(axis=0)],
            ascending[stride, (weights < 0).any(axis=0)],
        )
        for batch in _iter_batches(
            rows[~seen[rows]], _SCORES_PER_BATCH // len(active) + 1
        ):
            scores = _to_int64(weights @ corpus[batch].T)
            allowed = (batch < excluded_ranges[active, :1]) | (
                batch >= excluded_ranges[active, 1:]
            )
            query_idx, row_idx = np.nonzero(
                allowed & (scores >= kth_scores[active, None])
            )
            best = _merge_top_k(
                best,
                Matches(active[query_idx], batch[row_idx], scores[query_idx, row_idx]),
                k,
                kth_scores,
            )
        seen[rows] = True
        upper_bound = (
            np.maximum(weights, 0) @ corpus[descending[depth - 1], dimensions]
            + np.minimum(weights, 0) @ corpus[ascending[depth - 1], dimensions]
        )
        # Continue on equality: an unseen row matching the k-th score could still win the tie-break.
        active = active[_to_int64(upper_bound) >= kth_scores[active]]
    return best, int(seen.sum())


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    vectors = df.select(
        col("vec_id").cast("bigint"), col("vector").cast("array<bigint>")
    )
    return vectors.where(isnotnull("vec_id") & forall("vector", isnotnull))


def _search_cell(
    query_block: pa.Table, corpus_shard: pa.Table, k: int, exclude_own_id: bool
) -> pa.Table:
    vectors = [
        table["vector"].combine_chunks() for table in (query_block, corpus_shard)
    ]
    n_dims = max(column.value_lengths().to_numpy().max(initial=1) for column in vectors)
    query_ids, queries = _deduplicate_vectors(
        query_block["vec_id"].to_numpy(), vectors[0], n_dims
    )
    corpus_ids, corpus = _deduplicate_vectors(
        corpus_shard["vec_id"].to_numpy(), vectors[1], n_dims
    )
    sides = ("left", "right" if exclude_own_id else "left")
    excluded_ranges = np.column_stack(
        [np.searchsorted(corpus_ids, query_ids, side) for side in sides]
    )
    best, _ = threshold_search(queries, corpus, k, excluded_ranges)
    return pa.table(
        {
            "query_id": query_ids[best.query],
            "vec_id": corpus_ids[best.row],
            "score": best.score,
        }
    )


def _deduplicate_vectors(
    ids: np.ndarray, vectors: pa.ListArray, n_dims: int
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate (id, vector) pairs and return the sorted ids and a zero-padded vector matrix."""
    matrix = np.zeros((len(ids), n_dims), np.int64)
    matrix[np.arange(n_dims) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten()
    )
    unique_rows = np.unique(np.column_stack([ids, matrix]), axis=0)
    return unique_rows[:, 0], unique_rows[:, 1:]


def _cast_for_exact_dot_product(
    queries: np.ndarray, corpus: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Cast both arrays to float64 if all inner products stay exact, otherwise to Python ints."""
    max_abs = [
        np.abs(matrix.astype(np.float64)).max(initial=1) for matrix in (queries, corpus)
    ]
    dtype = np.float64 if max_abs[0] * max_abs[1] * corpus.shape[1] < 2**52 else object
    return queries.astype(dtype), corpus.astype(dtype)


def _to_int64(scores: np.ndarray) -> np.ndarray:
    clamped = (
        scores.clip(_INT64_INFO.min, _INT64_INFO.max)
        if scores.dtype == object
        else scores
    )
    return clamped.astype(np.int64)


def _iter_batches(rows: np.ndarray, batch_size: int) -> Iterator[np.ndarray]:
    return (
        rows[start : start + batch_size] for start in range(0, len(rows), batch_size)
    )


def _merge_top_k(
    best: Matches, candidates: Matches, k: int, kth_scores: np.ndarray
) -> Matches:
    """Merge two sets of matches, keeping the top ``k`` per query.

    Updates ``kth_scores`` in place for queries that have at least ``k`` matches.
    """
    merged = Matches(*map(np.concatenate, zip(best, candidates)))
    order = np.lexsort((merged.row, ~merged.score, merged.query))
    query_idx = merged.query[order]
    rank = np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx)
    kth_scores[query_idx[rank == k - 1]] = merged.score[order[rank == k - 1]]
    return Matches(*(column[order[rank < k]] for column in merged))
