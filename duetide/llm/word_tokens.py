"""Encode text as token ids using a ``tokenizers`` file whose tokens never span whitespace."""

import re
from array import array
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column
from tokenizers import Tokenizer

from duetide.llm.texts import BoundedCache, batched_text_udf, to_utf8_bytes

# Most words consist of Latin-1 letters, optionally followed by punctuation.
_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
_PUNCTUATION = ".,;:!?"
_PLAIN_WORD = re.compile(f"([{_LETTERS}]+)([{_PUNCTUATION}]*)")

_TYPE_CODES = {2: "H", 4: "I"}
_WORD_CACHE_SIZE = 680_000


class WordTokenizer:
    """Tokenizer wrapper that caches ids per word and gives the same ids as whole-text encoding."""

    def __init__(self, tokenizer: Tokenizer, id_bytes: int) -> None:
        tokenizer.no_padding()
        tokenizer.no_truncation()
        self._tokenizer = tokenizer
        self._model = tokenizer.model
        self._type_code = _TYPE_CODES[id_bytes]
        if tokenizer.get_vocab_size() > 256**id_bytes:
            raise ValueError(f"the vocabulary's ids do not fit into {id_bytes} bytes")
        if self._ids(" a\tb\n\nc") != [
            *self._ids("a"),
            *self._ids("b"),
            *self._ids("c"),
        ]:
            raise ValueError("the tokenizer must split at white space and drop it")
        self._spelling = self._spelling_of_letters()
        self._words = BoundedCache(self._encode_word, _WORD_CACHE_SIZE)

    def encode(self, text: bytes) -> bytes:
        return b"".join(map(self._words.__getitem__, text.split()))

    def _encode_word(self, word: bytes) -> bytes:
        text = word.decode(errors="replace")
        plain_match = self._spelling and _PLAIN_WORD.fullmatch(text)
        if not plain_match:
            ids = self._ids(text)
        elif punctuation_len := len(plain_match[2]):
            return (
                self._words[word[:-punctuation_len]]
                + self._words[word[-punctuation_len:]]
            )
        else:
            ids = [
                token.id
                for token in self._model.tokenize(text.translate(self._spelling))
            ]
        return array(self._type_code, ids).tobytes()

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _spelling_of_letters(self) -> dict[int, str]:
        """Build a translation table from each letter to its normalized, pre-tokenized form.

        The table lets plain words be passed directly to the model, which is three times as fast.
        It is empty, disabling this fast path, unless the tokenizer keeps consecutive letters
        together, normalizes each independently and splits off punctuation.
        """
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        if not normalizer or not pre_tokenizer:
            return {}
        if any(
            re.fullmatch(f"[{_LETTERS}{_PUNCTUATION}]+", token.content)
            for token in added_tokens
        ):
            return {}

        def pre_tokenize(text: str) -> list[str]:
            return [
                piece
                for piece, _ in pre_tokenizer.pre_tokenize_str(
                    normalizer.normalize_str(text)
                )
            ]

        letters = "".join(filter(_PLAIN_WORD.fullmatch, map(chr, range(256))))
        char_map = {ord(letter): "".join(pre_tokenize(letter)) for letter in letters}
        expected = [letters.translate(char_map), *pre_tokenize(_PUNCTUATION)]
        return char_map if pre_tokenize(letters + _PUNCTUATION) == expected else {}


def encode_token_ids(
    text: Column | str, tokenizer_file: str, eos_id: int, id_bytes: int = 4
) -> Column:
    """Encode text as token ids followed by ``eos_id``, packed as 2- or 4-byte little-endian ints.

    Null or empty text yields only ``eos_id``. No special tokens are added, but any that appear
    literally in the text get their ids, as in ``tokenizers``. Invalid UTF-8 is decoded as U+FFFD.
    ``tokenizer_file`` must be readable on every executor.
    """
    eos_bytes = eos_id.to_bytes(id_bytes, "little")

    def encode_batch(texts: pa.BinaryArray) -> pa.Array:
        encode = _load_tokenizer(tokenizer_file, id_bytes).encode
        contents = texts.to_numpy(zero_copy_only=False)
        return pa.array(
            [encode(content) + eos_bytes for content in contents], pa.binary()
        )

    return batched_text_udf(encode_batch, "binary")(to_utf8_bytes(text))


@lru_cache(maxsize=1)
def _load_tokenizer(tokenizer_file: str, id_bytes: int) -> WordTokenizer:
    return WordTokenizer(Tokenizer.from_file(tokenizer_file), id_bytes)
