"""Count and look up all words and bigrams in a corpus without a broadcast.

Texts are partitioned into chunks, words into word shards and bigrams into bigram shards. All are
bounded in size and communicate through lookup requests and responses. To avoid hot keys, each chunk
sends only its distinct words and bigrams, and bigrams are sharded on both words.

A text is tokenized into ASCII-lowercased words, identified by a 64-bit hash, followed by an
end-of-text token. That token also serves as the context for a text's first word.
"""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from duetide.llm import arrays, packets
from duetide.llm.packets import (
    Columns,
    Inbox,
    Packet,
    partition_by_shard,
    exchange,
    map_packets,
    filter_by_kind,
)
from duetide.llm.texts import hash_words, to_utf8_bytes, dictionary_encode_words

_LOOKUP_RESULTS_PER_BATCH = 1 << 17


class Bigrams(NamedTuple):
    """A chunk's distinct bigrams as vocabulary indices, and the bigram index ending at each token."""

    context: np.ndarray
    word: np.ndarray
    of_token: np.ndarray


def split_into_chunks(docs: DataFrame, chunk_bytes: int) -> DataFrame:
    """Split documents into chunks and dictionary-encode each chunk.

    Each chunk emits a ``listed`` packet with its vocabulary in descending frequency order, and a
    ``texts`` packet with its tokens as indices into that vocabulary.
    """

    def encode_chunk(chunk_id: int, chunk: pa.RecordBatch) -> Iterator[Packet]:
        word_indices, n_words, vocab = dictionary_encode_words(
            chunk["text"], lower=True
        )
        hashes = np.append(hash_words(vocab), hash_words(pa.array([b""]))).view(
            np.int64
        )
        tokens = np.insert(word_indices, np.cumsum(n_words), len(vocab))
        counts = np.bincount(tokens)
        order = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
        frequency_rank = np.zeros(len(counts), np.int32)
        frequency_rank[order] = np.arange(len(order))
        texts = {
            "doc_id": chunk["doc_id"].fill_null(0).to_numpy(),
            "no_id": chunk["doc_id"].is_null().to_numpy(zero_copy_only=False),
            "length": n_words + 1,
            "token": frequency_rank[tokens],
        }
        yield Packet("texts", chunk_id, texts)
        yield Packet(
            "listed", chunk_id, {"hash": hashes[order], "count": counts[order]}
        )

    df = docs.select(col("doc_id").cast("bigint"), to_utf8_bytes("text").alias("text"))
    return packets.map_chunks(df, "text", chunk_bytes, encode_chunk)


def count_words(chunks: DataFrame, n_word_shards: int) -> DataFrame:
    """Count words per shard, sorted by descending frequency so that common words get small ids."""

    def emit_partial_counts(_: int, vocab: Columns) -> Iterator[Packet]:
        return partition_by_shard("counts", vocab["hash"] % n_word_shards, **vocab)

    def merge_counts(shard: int, inbox: Inbox) -> Iterator[Packet]:
        hashes, inverse = np.unique(inbox["counts"]["hash"], return_inverse=True)
        counts = arrays.group_sums(inverse, inbox["counts"]["count"], len(hashes))
        order = np.argsort(-counts, kind="stable")
        yield Packet("words", shard, {"hash": hashes[order], "count": counts[order]})

    return exchange(
        [map_packets(filter_by_kind(chunks, "listed"), emit_partial_counts)],
        merge_counts,
    )


def map_chunks_with_word_stats(
    chunks: DataFrame,
    words: DataFrame,
    n_word_shards: int,
    handler: Callable[[int, Columns], Iterable[Packet]],
) -> DataFrame:
    """Join each chunk's vocabulary with its word ``id`` and statistics, then apply ``handler``.

    A word's id is ``1 + shard + n_word_shards * index``, where ``index`` is its position in the
    shard. Out-of-vocabulary words get zero for the id and all statistics.
    """

    def emit_requests(_: int, vocab: Columns) -> Iterator[Packet]:
        hashes = vocab["hash"]
        return partition_by_shard(
            "asked", hashes % n_word_shards, hash=hashes, place=np.arange(len(hashes))
        )

    def handle_requests(shard: int, inbox: Inbox) -> Iterator[Packet]:
        requests = inbox["asked"]
        shard_words = inbox["words"]
        hits, row_indices = _find_key_indices(requests["hash"], shard_words["hash"])
        stats = {
            name: shard_words[name] for name in shard_words.keys() - {"hash", "sender"}
        }
        stats["id"] = np.arange(len(shard_words["hash"])) * n_word_shards + shard + 1
        for start in range(0, len(hits), _LOOKUP_RESULTS_PER_BATCH):
            batch = slice(start, start + _LOOKUP_RESULTS_PER_BATCH)
            matched_stats = {
                name: values[row_indices[batch]] for name, values in stats.items()
            }
            chunk_ids = requests["sender"][hits[batch]]
            vocab_indices = requests["place"][hits[batch]]
            yield from partition_by_shard(
                "found", chunk_ids, place=vocab_indices, **matched_stats
            )

    def handle_responses(chunk_id: int, inbox: Inbox) -> Iterator[Packet]:
        chunk = dict(inbox["texts"])
        responses = inbox["found"]
        vocab_size = chunk["token"].max() + 1
        for name in {"id", "count", *responses} - {"place", "sender"}:
            chunk[name] = np.zeros(vocab_size, np.int64)
            chunk[name][responses["place"]] = responses[name]
        return handler(chunk_id, chunk)

    response_packets = exchange(
        [words, map_packets(filter_by_kind(chunks, "listed"), emit_requests)],
        handle_requests,
    )
    return exchange(
        [filter_by_kind(chunks, "texts"), response_packets], handle_responses
    )


def count_bigrams(
    chunks: DataFrame, words: DataFrame, n_word_shards: int, n_bigram_shards: int
) -> DataFrame:
    def emit_partial_counts(_: int, chunk: Columns) -> Iterator[Packet]:
        bigrams = extract_bigrams(chunk)
        _, shards, word_ids = known_bigrams(chunk, bigrams, n_bigram_shards)
        return partition_by_shard(
            "counts", shards, **word_ids, count=np.bincount(bigrams.of_token)
        )

    def merge_counts(shard: int, inbox: Inbox) -> Iterator[Packet]:
        partial_counts = inbox["counts"]
        keys = _bigram_keys(partial_counts)
        order = np.argsort(keys)
        starts = np.flatnonzero(arrays.run_start_mask(keys[order]))
        word_ids = {
            name: partial_counts[name][order[starts]] for name in ("context", "word")
        }
        counts = np.add.reduceat(partial_counts["count"][order], starts)
        yield Packet("bigrams", shard, {**word_ids, "count": counts})

    return exchange(
        [map_chunks_with_word_stats(chunks, words, n_word_shards, emit_partial_counts)],
        merge_counts,
    )


def look_up_bigrams(
    chunks: DataFrame, bigrams: DataFrame, n_bigram_shards: int, columns: Iterable[str]
) -> DataFrame:
    """Return ``found`` packets with the values of ``columns`` for each chunk's ``known_bigrams``.

    Unseen bigrams get zeros. Results in a chunk's inbox are sorted by shard, and follow the order of
    ``known_bigrams`` within each shard.
    """

    def emit_requests(_: int, chunk: Columns) -> Iterator[Packet]:
        _, shards, word_ids = known_bigrams(
            chunk, extract_bigrams(chunk), n_bigram_shards
        )
        return partition_by_shard("asked", shards, **word_ids)

    def handle_requests(_: int, inbox: Inbox) -> Iterator[Packet]:
        requests = inbox["asked"]
        shard_bigrams = inbox["bigrams"]
        hits, row_indices = _find_key_indices(
            _bigram_keys(requests), _bigram_keys(shard_bigrams)
        )
        stats = {}
        for name in columns:
            stats[name] = np.zeros(len(requests["sender"]), np.int64)
            stats[name][hits] = shard_bigrams[name][row_indices]
        return partition_by_shard("found", requests["sender"], **stats)

    return exchange([bigrams, map_packets(chunks, emit_requests)], handle_requests)


def extract_bigrams(chunk: Columns) -> Bigrams:
    """Return a chunk's distinct bigrams, sorted by word id so that their packets compress better."""
    _, id_order = arrays.sort_with_indices(chunk["id"])
    rank = np.empty(len(id_order), np.int64)
    rank[id_order] = np.arange(len(id_order))
    bits = len(id_order).bit_length()
    tokens = rank[chunk["token"]]
    keys, order = arrays.sort_with_indices(np.roll(tokens, 1) << bits | tokens)
    is_run_start = arrays.run_start_mask(keys)
    token_to_bigram = np.empty(len(keys), np.int32)
    token_to_bigram[order] = np.cumsum(is_run_start, dtype=np.int32) - 1
    keys = keys[is_run_start]
    id_order = id_order.astype(np.int32)
    return Bigrams(
        id_order[keys >> bits], id_order[keys & ((1 << bits) - 1)], token_to_bigram
    )


def known_bigrams(
    chunk: Columns, bigrams: Bigrams, n_bigram_shards: int
) -> tuple[np.ndarray, np.ndarray, Columns]:
    """Return the indices, shards and word ids of bigrams whose words are both in the vocabulary."""
    indices = np.flatnonzero(
        (chunk["id"] > 0)[bigrams.context] & (chunk["id"] > 0)[bigrams.word]
    )
    word_ids = {
        "context": chunk["id"][bigrams.context[indices]],
        "word": chunk["id"][bigrams.word[indices]],
    }
    return (
        indices,
        (arrays.mix64(_bigram_keys(word_ids)) % n_bigram_shards).astype(np.int32),
        word_ids,
    )


def _bigram_keys(word_ids: Columns) -> np.ndarray:
    """Pack the low 32 bits of both word ids into one key, mixing in a hash of any higher bits."""
    context = word_ids["context"]
    word = word_ids["word"]
    overflow_hash = arrays.mix64(context >> 32 << 32 | word >> 32).view(np.int64)
    return (context << 32 | word & 0xFFFFFFFF) ^ overflow_hash


def _find_key_indices(
    lookup_keys: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of matches in ``lookup_keys`` and in ``keys``, which must be distinct."""
    row_indices = pc.index_in(lookup_keys, pa.array(keys)).fill_null(-1).to_numpy()
    hits = np.flatnonzero(row_indices >= 0)
    return hits, row_indices[hits]
