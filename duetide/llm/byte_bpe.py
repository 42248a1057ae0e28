"""Encode text with a byte-level BPE vocabulary, and decode token ids back to text.

Token ids are packed into binary values, four little-endian bytes each. ``ranks_file`` is a
``.tiktoken`` file (one base64 token and its rank per line) that every executor must be able to
read. All functions are row-wise with no shuffle, so duplicate rows, null ids and other columns
do not affect the result.
"""

import base64
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, octet_length

from duetide.llm import arrays
from duetide.llm.texts import (
    BoundedCache,
    flatten_bytes,
    batched_text_udf,
    to_utf8_bytes,
)
from duetide.llm.transducer import Transducer, Utf8StreamDecoder

# GPT-2 pre-tokenization pattern: contractions, words, numbers, other symbols and whitespace.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

ID_BYTES = 4

_PIECE_CACHE_SIZE = 1 << 14
_IDS_PER_BATCH = 1 << 14


class ByteBpe:
    """Byte-level BPE encoder and decoder for a single vocabulary."""

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        self._ranks = ranks
        self._transducer = Transducer(ranks)
        self._split = regex.compile(pattern).findall
        self._pieces = BoundedCache(self._encode_piece, _PIECE_CACHE_SIZE)
        tokens = ["\N{REPLACEMENT CHARACTER}".encode()] * (max(ranks.values()) + 2)
        for token, rank in ranks.items():
            tokens[rank] = token
        self._tokens = pa.array(tokens, pa.binary())

    def encode(self, text: str) -> bytes:
        return b"".join(map(self._pieces.__getitem__, self._split(text)))

    def decode_stream(self, id_batches: Iterable[Sequence[int]]) -> Iterator[str]:
        """Yield the text completed by each batch of token ids, then flush the decoder."""
        decoder = Utf8StreamDecoder()
        unknown_id = len(self._tokens) - 1
        for ids in id_batches:
            tokens = self._tokens.take(
                np.minimum(np.asarray(ids, np.uint32), unknown_id)
            )
            yield decoder.feed(flatten_bytes(tokens)[0].tobytes())
        yield decoder.finish()

    def decode(self, packed_ids: bytes) -> str:
        ids = np.frombuffer(packed_ids, "<u4")
        id_batches = (
            ids[i : i + _IDS_PER_BATCH] for i in range(0, len(ids), _IDS_PER_BATCH)
        )
        return "".join(self.decode_stream(id_batches))

    def _encode_piece(self, piece: str) -> bytes:
        """Encode a piece. An exact vocabulary match is one token, even if no merges produce it."""
        piece_bytes = piece.encode()
        if piece_bytes in self._ranks:
            return self._ranks[piece_bytes].to_bytes(ID_BYTES, "little")
        return self._transducer.encode(piece_bytes)


@lru_cache(maxsize=1)
def load_vocabulary(ranks_file: str, pattern: str = SPLIT_PATTERN) -> ByteBpe:
    """Load a vocabulary. Each worker caches it and its transducer states across tasks."""
    with open(ranks_file, "rb") as file:
        entries = filter(None, map(bytes.split, file))
        return ByteBpe(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )


def encode(text: Column | str, ranks_file: str, pattern: str = SPLIT_PATTERN) -> Column:
    """Encode ``text`` as packed token ids, encoding each match of ``pattern`` independently.

    Null or empty text produces no ids. Special token strings are treated as ordinary text.
    Invalid UTF-8 is replaced with U+FFFD. Letter and number classification depends on the
    Unicode version of the ``regex`` package.
    """

    def encode_batch(texts: pa.BinaryArray) -> pa.Array:
        return pa.array(
            _encode_texts(load_vocabulary(ranks_file, pattern), texts), pa.binary()
        )

    return batched_text_udf(encode_batch, "binary")(to_utf8_bytes(text))


def decode(ids: Column | str, ranks_file: str) -> Column:
    """Decode ``ids`` to text (empty for null). Unknown ids and invalid UTF-8 become U+FFFD."""

    def decode_batch(batch: pa.BinaryArray) -> pa.Array:
        tokenizer = load_vocabulary(ranks_file, SPLIT_PATTERN)
        return pa.array(
            map(tokenizer.decode, batch.to_numpy(zero_copy_only=False)), pa.string()
        )

    return batched_text_udf(decode_batch, "string")(coalesce(ids, lit(b"")))


def round_trip(
    text: Column | str, ranks_file: str, pattern: str = SPLIT_PATTERN
) -> Column:
    """Encode and decode ``text`` in one worker, returning a struct of ``ids`` and ``decoded``."""

    def round_trip_batch(texts: pa.BinaryArray) -> pa.Array:
        tokenizer = load_vocabulary(ranks_file, pattern)
        ids = _encode_texts(tokenizer, texts)
        decoded = pa.array(map(tokenizer.decode, ids), pa.string())
        return arrays.to_struct_array(ids=pa.array(ids, pa.binary()), decoded=decoded)

    return batched_text_udf(round_trip_batch, "struct<ids: binary, decoded: string>")(
        to_utf8_bytes(text)
    )


def token_count(ids: Column | str) -> Column:
    return (octet_length(ids) / ID_BYTES).cast("bigint")


def _encode_texts(tokenizer: ByteBpe, texts: pa.BinaryArray) -> list[bytes]:
    raw_texts = texts.to_numpy(zero_copy_only=False)
    return [
        tokenizer.encode(raw_text.decode(errors="replace")) for raw_text in raw_texts
    ]
