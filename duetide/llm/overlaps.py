"""Compute an exact upper bound on each document's cross-cluster shingle overlap in linear time."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from duetide.llm import arrays, packets
from duetide.llm.minhash import LshForest
from duetide.llm.packets import Inbox, Packet, partition_by_shard, filter_by_kind
from duetide.llm.runtime import store


def count_cross_cluster_shingles(
    texts: DataFrame, forest: LshForest, chunk_bytes: int = 4 << 20
) -> DataFrame:
    """For each ``doc_id``, count the shingles of its ``data`` that also occur in another ``cluster``.

    The count is returned as ``reach``. For documents that share only a common passage, it is bounded
    by that passage's shingle count. Each chunk deduplicates its shingles before the lookup, so a very
    frequent shingle does not create a hot shard.
    """
    n_shards = (
        texts.agg(F.sum(octet_length("data"))).first()[0] or 0
    ) // chunk_bytes + 1

    def emit_requests(chunk_id: int, chunk: pa.RecordBatch) -> Iterator[Packet]:
        shingle_sets = forest.shingle_sets(chunk["data"])
        sizes = np.array(list(map(len, shingle_sets)))
        clusters = np.repeat(chunk["cluster"].to_numpy(), sizes)
        shingles, inverse, min_cluster, max_cluster = _cluster_ranges(
            np.concatenate(shingle_sets), clusters, clusters
        )
        doc_shingles = {
            "doc_id": chunk["doc_id"].to_numpy(),
            "size": sizes,
            "place": inverse,
        }
        yield Packet("sets", chunk_id, doc_shingles)
        requests = {
            "shingle": shingles.view(np.int64),
            "place": np.arange(len(shingles)),
        }
        yield from partition_by_shard(
            "asked",
            shingles % n_shards,
            **requests,
            low=min_cluster,
            span=max_cluster - min_cluster
        )

    def handle_requests(_: int, inbox: Inbox) -> Iterator[Packet]:
        requests = inbox["asked"]
        _, inverse, min_cluster, max_cluster = _cluster_ranges(
            requests["shingle"], requests["low"], requests["low"] + requests["span"]
        )
        is_shared = (min_cluster < max_cluster)[inverse]
        return partition_by_shard(
            "shared", requests["sender"][is_shared], place=requests["place"][is_shared]
        )

    def count_shared_shingles(_: int, inbox: Inbox) -> pa.Table:
        doc_shingles = inbox["sets"]
        is_shared = np.isin(doc_shingles["place"], inbox["shared"]["place"])
        overlap_counts = arrays.segment_sums(is_shared, doc_shingles["size"])
        return pa.table({"doc_id": doc_shingles["doc_id"], "reach": overlap_counts})

    chunks = store(
        packets.map_chunks(texts, "data", chunk_bytes, emit_requests), "shingles"
    )
    responses = packets.exchange([filter_by_kind(chunks, "asked")], handle_requests)
    return packets.apply_per_shard(
        [filter_by_kind(chunks, "sets"), responses],
        count_shared_shingles,
        "doc_id bigint, reach bigint",
    )


def _cluster_ranges(
    shingles: np.ndarray, lower_bounds: np.ndarray, upper_bounds: np.ndarray
) -> tuple:
    """Return the distinct shingles, the inverse indices, and each shingle's min and max cluster id."""
    distinct_shingles, first_indices, inverse = np.unique(
        shingles, return_index=True, return_inverse=True
    )
    min_cluster = lower_bounds[first_indices]
    max_cluster = upper_bounds[first_indices]
    np.minimum.at(min_cluster, inverse, lower_bounds)
    np.maximum.at(max_cluster, inverse, upper_bounds)
    return distinct_shingles, inverse, min_cluster, max_cluster
