"""Quality filters that reject short or repetitive texts."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from duetide.llm import arrays
from duetide.llm.suffixes import maximal_repeats
from duetide.llm.texts import (
    flatten_bytes,
    batched_text_udf,
    to_utf8_bytes,
    dictionary_encode_words,
)

# Characters that are typical of markup and spam.
SYMBOLS = "#*$%&|<>"

_METRICS_SCHEMA = """struct<
    n_words: bigint, word_chars: bigint, n_symbols: bigint, n_dup_lines: bigint,
    n_repeat_words: bigint, base_failed: boolean, kept: boolean,
    n_covered_words: bigint, longest_repeat: bigint,
    covered_spans: array<struct<start: bigint, end: bigint>>>"""

_BYTES = np.arange(256)
_IS_SYMBOL = np.isin(_BYTES, list(SYMBOLS.encode()))
_STARTS_WORD_CHARACTER = ~np.isin(_BYTES, list(b" \t\n\v\f\r")) & (_BYTES >> 6 != 0b10)


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds a text must meet to pass the filter. Lengths are in words.

    Attributes:
        min_words: Minimum text length.
        phrase_words: Minimum repeat length that counts towards ``max_phrase_percent``.
        max_phrase_percent: Maximum percentage of words covered by repeated phrases.
        passage_words: Minimum repeat length that counts towards ``max_covered_percent``.
        max_covered_percent: Maximum percentage of words covered by repeated passages.
        max_repeat_words: Maximum length of a repeated passage, regardless of text length.
    """

    min_words: int = 50
    phrase_words: int = 3
    max_phrase_percent: int = 50
    passage_words: int = 5
    max_covered_percent: int = 35
    max_repeat_words: int = 250


def repetition_metrics(
    text: Column | str, rules: RepetitionRules = RepetitionRules()
) -> Column:
    """Compute metrics from the maximal repeats in a word-level suffix array and apply ``rules``.

    Returns a struct of ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (non-blank lines that duplicate an earlier line), ``n_repeat_words`` and
    ``n_covered_words`` (words in repeated phrases and passages, including first occurrences),
    ``covered_spans`` (those passages as zero-based, half-open word ranges) and ``longest_repeat``.
    Occurrences may overlap, and matching is case-sensitive. ``base_failed`` is true if the text is
    too short or has too many repeated phrases; ``kept`` is true if it passes every rule.

    Null or empty text has no words and fails. Texts are never truncated, so memory use is
    proportional to text length.
    """
    return batched_text_udf(partial(_compute_metrics, rules), _METRICS_SCHEMA)(
        to_utf8_bytes(text)
    )


def measure_repetition(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Return ``doc_id`` and the ``repetition_metrics`` of ``text`` for each row, without a shuffle.

    Rows are processed independently, so duplicates and null ids pass through. Other columns are
    ignored.
    """
    metrics = docs.select("doc_id", repetition_metrics("text", rules).alias("measures"))
    return metrics.select("doc_id", "measures.*")


def drop_repetitive(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Filter to rows whose ``text`` passes the rules, leaving all columns unchanged."""
    return docs.where(repetition_metrics(col("text"), rules)["kept"])


def _compute_metrics(rules: RepetitionRules, texts: pa.BinaryArray) -> pa.StructArray:
    word_ids, n_words, _ = dictionary_encode_words(texts)
    symbols, text_ids = _concat_with_disjoint_alphabets(word_ids, n_words)
    starts, lengths = maximal_repeats(symbols)
    longest_repeat = np.zeros(len(texts), np.int64)
    np.maximum.at(longest_repeat, text_ids[starts], lengths)

    def compute_coverage(min_length: int) -> tuple[np.ndarray, pa.ListArray]:
        length_mask = lengths >= min_length
        begin, end = arrays.merge_spans(
            starts[length_mask], (starts + lengths)[length_mask]
        )
        n_spans = np.bincount(text_ids[begin], minlength=len(texts))
        text_offsets = arrays.lengths_to_offsets(n_words + 1)[text_ids[begin]]
        spans = arrays.to_struct_array(
            start=begin - text_offsets, end=end - text_offsets
        )
        return arrays.segment_sums(end - begin, n_spans), arrays.to_list_array(
            spans, n_spans
        )

    n_phrase_words, _ = compute_coverage(rules.phrase_words)
    n_passage_words, passage_spans = compute_coverage(rules.passage_words)
    base_failed = (n_words < rules.min_words) | (
        100 * n_phrase_words > rules.max_phrase_percent * n_words
    )
    coverage_ok = 100 * n_passage_words <= rules.max_covered_percent * n_words
    text_bytes, byte_lengths = flatten_bytes(texts)
    n_dup_lines = map(_count_duplicate_lines, texts.to_numpy(zero_copy_only=False))
    return arrays.to_struct_array(
        n_words=n_words,
        word_chars=arrays.segment_sums(
            _STARTS_WORD_CHARACTER[text_bytes], byte_lengths
        ),
        n_symbols=arrays.segment_sums(_IS_SYMBOL[text_bytes], byte_lengths),
        n_dup_lines=np.fromiter(n_dup_lines, np.int64),
        n_repeat_words=n_phrase_words,
        base_failed=base_failed,
        kept=~base_failed & coverage_ok & (longest_repeat <= rules.max_repeat_words),
        n_covered_words=n_passage_words,
        longest_repeat=longest_repeat,
        covered_spans=passage_spans,
    )


def _concat_with_disjoint_alphabets(
    word_ids: np.ndarray, n_words: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return all texts concatenated into one symbol sequence, and the text index of each position.

    Each text gets its own alphabet and sentinel, so a single suffix array can cover the whole
    batch without matches crossing text boundaries.
    """
    text_ids = arrays.lengths_to_segment_ids(n_words + 1)
    terminated = np.insert(word_ids + 1, np.cumsum(n_words), 0)
    keys, order = arrays.sort_with_indices(
        text_ids * (int(terminated.max()) + 1) + terminated
    )
    symbols = np.empty(len(keys), np.int32)
    symbols[order] = np.cumsum(arrays.run_start_mask(keys))
    return symbols, text_ids


def _count_duplicate_lines(text: bytes) -> int:
    lines = list(filter(bytes.strip, text.split(b"\n")))
    return len(lines) - len(set(lines))
