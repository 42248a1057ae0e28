"""Static rANS entropy coder (Duda, 2013) with interleaved lanes (Giesen, 2014).

Token ids are split into blocks of ``BLOCK_IDS``. Within a block, position ``n`` belongs to lane
``n % LANES``. Each lane has a 63-bit state, and all lanes share one stream of 32-bit words. A
checkpoint makes each block independently decodable, so any set of blocks can be decoded in parallel.
"""

import zlib

import numpy as np

from duetide.llm.arrays import lengths_to_offsets

LANES = 32
STEPS = 512
BLOCK_IDS = LANES * STEPS

MAX_VOCABULARY = 1 << 20

# On-disk checkpoint layout. The checksum is the CRC-32 of the ids as 32-bit integers.
CHECKPOINT_DTYPE = np.dtype(
    [
        ("states", "<u8", LANES),
        ("first_word", "<u4"),
        ("n_ids", "<u4"),
        ("checksum", "<u4"),
    ]
)

_STATE_LOWER_BOUND = 1 << 31


class CorruptBlockError(ValueError):
    """Raised when a decoded block does not match its checksum."""


class FrequencyTable:
    """Token id frequencies, normalized from raw counts to sum to a power of two."""

    def __init__(self, counts: np.ndarray) -> None:
        used = counts > 0
        self.bits = max(16, int(used.sum()).bit_length() + 4)
        free_slots = (1 << self.bits) - int(used.sum())
        total = max(1, int(counts.sum()))
        # Use integer arithmetic so every machine derives the same table from the stored counts.
        freqs = (counts.astype(object) * free_slots // total).astype(np.int64) + used
        freqs[freqs.argmax()] += (1 << self.bits) - freqs.sum()
        self.id_at = np.repeat(np.arange(len(freqs), dtype=np.uint32), freqs)
        # An extra id pads the last block. It spans the whole range, so it leaves states unchanged.
        self.filler = len(freqs)
        self.widths = np.append(freqs, 1 << self.bits)
        self.starts = np.append(lengths_to_offsets(freqs)[:-1], 0)


def encode_blocks(
    ids: np.ndarray, table: FrequencyTable
) -> tuple[np.ndarray, np.ndarray]:
    """Encode ``ids`` and return the per-block checkpoints and the concatenated word stream."""
    n_blocks = -(-len(ids) // BLOCK_IDS)
    padded = np.full(n_blocks * BLOCK_IDS, table.filler, "<u4")
    padded[: len(ids)] = ids
    blocks = padded.reshape(n_blocks, STEPS, LANES)
    words = np.empty(blocks.shape, "<u4")
    emitted = np.zeros(blocks.shape, bool)
    states = np.full((n_blocks, LANES), _STATE_LOWER_BOUND)
    for step in reversed(range(min(STEPS, -(-len(ids) // LANES)))):
        symbols = blocks[:, step].astype(np.intp)
        freqs = table.widths[symbols]
        words[:, step] = states
        emitted[:, step] = needs_renorm = states >> (63 - table.bits) >= freqs
        quotients, remainders = np.divmod(states >> (needs_renorm * 32), freqs)
        states = (quotients << table.bits) + remainders + table.starts[symbols]

    checkpoints = np.zeros(n_blocks, CHECKPOINT_DTYPE)
    checkpoints["states"] = states
    checkpoints["first_word"] = lengths_to_offsets(emitted.sum(axis=(1, 2)))[:-1]
    checkpoints["n_ids"] = np.minimum(
        len(ids) - BLOCK_IDS * np.arange(n_blocks), BLOCK_IDS
    )
    checkpoints["checksum"] = _compute_checksums(blocks, checkpoints)
    return checkpoints, words[emitted]


def decode_blocks(
    checkpoints: np.ndarray, words: np.ndarray, table: FrequencyTable
) -> np.ndarray:
    """Decode consecutive blocks into token ids, verifying each block's checksum."""
    blocks = np.empty((len(checkpoints), STEPS, LANES), "<u4")
    states = checkpoints["states"].astype(np.int64)
    last_read = checkpoints["first_word"].astype(np.int64)[:, None] - 1
    words = np.append(words, np.uint32(0))
    for step in range(
        min(STEPS, -(-int(checkpoints["n_ids"].max(initial=0)) // LANES))
    ):
        slots = states & ((1 << table.bits) - 1)
        blocks[:, step] = symbols = table.id_at[slots].astype(np.intp)
        states = (
            table.widths[symbols] * (states >> table.bits)
            + slots
            - table.starts[symbols]
        )
        needs_renorm = states < _STATE_LOWER_BOUND
        offsets = last_read + np.cumsum(needs_renorm, axis=1)
        states = np.where(
            needs_renorm, states << 32 | words.take(offsets, mode="clip"), states
        )
        last_read = offsets[:, -1:]
    if not np.array_equal(
        _compute_checksums(blocks, checkpoints), checkpoints["checksum"]
    ):
        raise CorruptBlockError("a block of token ids does not match its checksum")
    return blocks.ravel()[: checkpoints["n_ids"].sum()]


def _compute_checksums(blocks: np.ndarray, checkpoints: np.ndarray) -> list[int]:
    return [
        zlib.crc32(block.ravel()[:size])
        for block, size in zip(blocks, checkpoints["n_ids"])
    ]
