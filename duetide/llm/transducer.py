"""Byte-pair encoding (BPE) as a finite-state transducer, and a streaming UTF-8 decoder.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is the encoding
of its own bytes (Berglund, Martens and van der Merwe, 2024). This defines a nondeterministic
transducer that proposes token boundaries and validates each adjacent pair. It is determinized by
tracking all hypotheses at once and emitting their common token prefix.
"""

import marshal
import struct
from collections.abc import Mapping

from duetide.llm.texts import BoundedCache

_NO_MERGE = 1 << 32

# A candidate tokenization: complete tokens not yet emitted, and the bytes of its partial token.
_Hypothesis = tuple[tuple[int, ...], bytes]


class Transducer:
    """Encodes bytes to token ids in a single pass, building states lazily.

    ``ranks`` maps each token to its id, which is also its merge priority, and must include all 256
    single bytes. At most ``capacity`` transitions are cached. The maximum lag between input and
    output depends only on the vocabulary, not on the input length.
    """

    def __init__(self, ranks: Mapping[bytes, int], capacity: int = 340_000) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        self._ranks, self._capacity = ranks, capacity
        self._tokens = {rank: token for token, rank in ranks.items()}
        self._unfinished = {token[:end] for token in ranks for end in range(len(token))}
        self._histories = BoundedCache(self._history, len(ranks))
        self._neighbours = BoundedCache(self._can_follow, capacity // 8)
        self._forget()

    def encode(self, piece: bytes) -> bytes:
        """Return the token ids of ``piece`` as little-endian unsigned 32-bit integers."""
        state, ids = 0, []
        for byte in piece:
            state, emitted = self._transitions.get(state | byte) or self._determinize(
                state, byte
            )
            ids.append(emitted)
        ids.append(self._endings[state >> 8])
        return b"".join(ids)

    def step(self, state: int, byte: int) -> tuple[int, bytes]:
        """Consume ``byte`` and return the next state and emitted ids. The initial state is 0."""
        return self._transitions.get(state | byte) or self._determinize(state, byte)

    def _forget(self) -> None:
        self._states: list[bytes] = []
        self._endings: list[bytes] = []
        self._numbers: dict[bytes, tuple[int, bytes]] = {}
        self._transitions: dict[int, tuple[int, bytes]] = {}
        self._enter([((), b"")])

    def _enter(self, hypotheses: list[_Hypothesis]) -> tuple[int, bytes]:
        """Get or create the state for ``hypotheses`` and return a transition to it with no output.

        State ids are multiples of 256, so ``state | byte`` is a unique transition key. States are
        stored serialized, in a fifth of the space, along with the ids to emit at end of input.
        """
        # Pin marshal version 2: later versions can serialize equal values differently.
        state = marshal.dumps(hypotheses, 2)
        if state not in self._numbers:
            self._numbers[state] = len(self._states) << 8, b""
            self._states.append(state)
            self._endings.append(_pack_ids(hypotheses[-1][0]))
        return self._numbers[state]

    def _determinize(self, state: int, byte: int) -> tuple[int, bytes]:
        """Advance all of a state's hypotheses. The last one always ends on a token boundary."""
        hypotheses, complete, input_byte = [], (), bytes([byte])
        for tokens, partial in marshal.loads(self._states[state >> 8]):
            partial += input_byte
            if partial in self._unfinished:
                hypotheses.append((tokens, partial))
            if not complete and (token := self._ranks.get(partial)) is not None:
                if self._neighbours[tokens[-1:] + (token,)]:
                    complete = (*tokens, token)
        prefix_length = len(complete)
        for tokens, _ in hypotheses:
            prefix_length = min(prefix_length, len(tokens))
            while tokens[:prefix_length] != complete[:prefix_length]:
                prefix_length -= 1
        hypotheses.append((complete, b""))
        if prefix_length:
            hypotheses = [
                (tokens[prefix_length:], partial) for tokens, partial in hypotheses
            ]

        cache_full = len(self._transitions) >= self._capacity
        if cache_full:
            self._forget()
        transition = self._enter(hypotheses)
        if prefix_length:
            transition = transition[0], _pack_ids(complete[:prefix_length])
        if not cache_full:
            self._transitions[state | byte] = transition
        return transition

    def _history(self, token: bytes) -> list[tuple[int, bytes, bytes]]:
        """Return a token's merge history: each merge's rank and the first and last part before it.

        The history is empty if merging the token's bytes does not produce the token.
        """
        parts = [token[i : i + 1] for i in range(len(token))]
        history = []
        while len(parts) > 1:
            ranks = [
                self._ranks.get(a + b, _NO_MERGE) for a, b in zip(parts, parts[1:])
            ]
            rank = min(ranks)
            if rank == _NO_MERGE:
                return []
            history.append((rank, parts[0], parts[-1]))
            i = ranks.index(rank)
            parts[i : i + 2] = [self._tokens[rank]]
        return [*history, (_NO_MERGE, token, token)]

    def _can_follow(self, tokens: tuple[int, ...]) -> bool:
        """Return whether a token or adjacent token pair is the BPE encoding of its own bytes.

        Replays both merge histories in rank order; no merge across the boundary may come first.
        """
        left, right = (
            self._histories[self._tokens[token]] for token in (tokens[0], tokens[-1])
        )
        if len(tokens) == 1 or not right:
            return bool(right)
        left_idx = right_idx = 0
        while True:
            (left_rank, _, last), (right_rank, first, _) = (
                left[left_idx],
                right[right_idx],
            )
            boundary_rank = self._ranks.get(last + first, _NO_MERGE)
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if left_rank == right_rank == _NO_MERGE:
                return True
            if left_rank <= right_rank:
                left_idx += 1
            else:
                right_idx += 1


class Utf8StreamDecoder:
    """Incremental UTF-8 decoder that buffers only an incomplete trailing character.

    The state is the number of continuation bytes remaining and the valid range for the next one.
    Malformed input is replaced with U+FFFD, with the same result regardless of chunk boundaries.
    """

    _CONTINUATIONS = range(0x80, 0xC0)
    # Lead bytes whose second byte is restricted to reject overlong forms, surrogates and overflow.
    _SECOND_BYTES = {
        0xE0: range(0xA0, 0xC0),
        0xED: range(0x80, 0xA0),
        0xF0: range(0x90, 0xC0),
        0xF4: range(0x80, 0x90),
    }

    def __init__(self) -> None:
        self._held, self._due, self._allowed = b"", 0, self._CONTINUATIONS

    def feed(self, data: bytes) -> str:
        """Consume ``data`` and return any newly completed characters."""
        buffer = self._held + data
        # Characters are at most four bytes long, so earlier bytes cannot affect the final state.
        for byte in data[-4:]:
            self._advance(byte)
        return buffer[: len(buffer) - len(self._held)].decode(errors="replace")

    def finish(self) -> str:
        """Flush and reset the decoder, returning U+FFFD if the stream ended mid-character."""
        remaining, self._held, self._due = self._held, b"", 0
        return remaining.decode(errors="replace")

    def _advance(self, byte: int) -> None:
        if self._due and byte in self._allowed:
            self._due, self._allowed = self._due - 1, self._CONTINUATIONS
        else:
            self._held = b""
            self._due = (
                (byte >= 0xC2) + (byte >= 0xE0) + (byte >= 0xF0) if byte <= 0xF4 else 0
            )
            self._allowed = self._SECOND_BYTES.get(byte, self._CONTINUATIONS)
        self._held = self._held + bytes([byte]) if self._due else b""


def _pack_ids(ids: tuple[int, ...]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
