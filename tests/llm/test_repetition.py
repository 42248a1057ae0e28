import random
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from duetide.llm.queries import repetition_report
from duetide.llm.repetition import drop_repetitive, measure_repetition
from duetide.llm.suffixes import BurrowsWheeler, suffix_array
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents,
    random_text,
    read_sample_texts,
    with_conflicting_columns,
    words,
)

BASE_METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def repeated_ngram_positions(tokens, n):
    ngrams = [tuple(tokens[start : start + n]) for start in range(len(tokens) - n + 1)]
    counts = Counter(ngrams)
    return {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(n)
    }


def compute_base_metrics(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    n_repeat_words = len(repeated_ngram_positions(tokens, 3))
    return [
        len(tokens),
        sum(map(len, tokens)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        n_repeat_words,
        len(tokens) < 50 or 2 * n_repeat_words > len(tokens),
    ]


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.integers(1, 3), max_size=60), st.integers(1, 5), st.integers(1, 40))
def test_suffix_array_and_capped_lcp_match_brute_force(pattern, repeats, max_lcp):
    symbols = pattern * repeats + [0]
    expected_order = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    lcp_lengths = [
        next(i for i, (x, y) in enumerate(zip(symbols[a:], symbols[b:])) if x != y)
        for a, b in zip(expected_order, expected_order[1:])
    ]
    assert suffix_array(np.array(symbols)).tolist() == expected_order
    actual = BurrowsWheeler(np.array(symbols)).common_prefixes(max_lcp)
    assert actual.tolist() == [0, *[min(length, max_lcp) for length in lcp_lengths]]


def test_repetition_metrics_match_brute_force(session):
    rng = random.Random(3)
    texts = EDGE_CASE_TEXTS + [
        random_text(seed, rng.randrange(150), rng.randint(1, 12)) for seed in range(150)
    ]
    texts += texts[-3:]
    for row in measure_repetition(
        create_documents(session, enumerate(texts))
    ).collect():
        tokens = words(texts[row.doc_id])
        assert [row[name] for name in BASE_METRIC_COLUMNS] == compute_base_metrics(
            texts[row.doc_id]
        )
        covered_positions = [
            i for start, end in row.covered_spans for i in range(start, end)
        ]
        assert covered_positions == sorted(
            repeated_ngram_positions(tokens, 5)
        ) and row.n_covered_words == len(covered_positions)
        assert not repeated_ngram_positions(tokens, row.longest_repeat + 1)
        assert row.longest_repeat == 0 or repeated_ngram_positions(
            tokens, row.longest_repeat
        )


def test_drop_repetitive_applies_each_rule_independently_and_preserves_columns(session):
    def make_repetitive_text(repeat_length, filler_length):
        return f"{random_text(1, repeat_length)} {random_text(2, filler_length)} {random_text(1, repeat_length)}"

    rows = [
        (1, random_text(0, 50)),
        (1, random_text(0, 50)),
        (None, random_text(0, 60)),
        (2, random_text(0, 49)),
        (3, None),
    ]
    rows += [(4, make_repetitive_text(35, 130)), (5, make_repetitive_text(35, 129))]
    rows += [
        (6, make_repetitive_text(250, 300_000)),
        (7, make_repetitive_text(251, 5000)),
        (8, "again " * 300_000),
    ]
    docs_df = with_conflicting_columns(
        create_documents(session, rows), "kept", "measures"
    )
    filtered_df = drop_repetitive(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert [row.doc_id for row in filtered_df.collect()] == [1, 1, None, 4, 6]
    assert measure_repetition(create_documents(session, [])).isEmpty()


def test_repetition_report_query_matches_brute_force(session, sample):
    actual = repetition_report(session, sample).collect()
    expected = {
        doc_id: compute_base_metrics(text)
        for doc_id, text in read_sample_texts(sample).items()
    }
    assert {
        row.doc_id: [row[name] for name in BASE_METRIC_COLUMNS] for row in actual
    } == expected
    assert not any(row.kept and row.base_failed for row in actual)
