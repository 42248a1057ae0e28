import hashlib
import itertools
import random
from collections import Counter

import pytest

from duetide.llm.queries import substring_removals
from duetide.llm.substring_dedup import remove_repeated_substrings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents,
    random_text,
    read_sample_texts,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def brute_force_dedup(rows, length):
    contents = [(text or "").encode() for _, text in rows]
    counts = Counter(
        c[offset : offset + length]
        for c in contents
        for offset in range(len(c) - length + 1)
    )
    expected = []
    for (doc_id, _), content in zip(rows, contents):
        spans = []
        for offset in range(len(content) - length + 1):
            if counts[content[offset : offset + length]] > 1:
                start = spans.pop()[0] if spans and spans[-1][1] >= offset else offset
                spans.append((start, offset + length))
        boundaries = [0, *itertools.chain(*spans), len(content)]
        deduped = b"".join(
            content[a:b] for a, b in zip(boundaries[::2], boundaries[1::2])
        )
        expected.append(
            (
                doc_id,
                len(content),
                len(content) - len(deduped),
                len(spans),
                tuple(spans),
                deduped,
            )
        )
    return expected


def assert_matches_brute_force(session, rows, length, **options):
    docs_df = with_conflicting_columns(
        create_documents(session, rows), "data", "spans", "owner", "kept"
    )
    result_rows = remove_repeated_substrings(docs_df, length, **options).collect()
    actual = [(*row[:4], tuple(map(tuple, row.spans)), row.kept) for row in result_rows]
    assert Counter(actual) == Counter(brute_force_dedup(rows, length))


def test_boundary_conditions_and_edge_case_rows_match_brute_force(session):
    at_threshold = random_text(1, 60)[:200]
    below_threshold = random_text(2, 60)[:199]
    split_text = random_text(3, 60)
    long_text = random_text(4, 40_000)
    texts = [
        *EDGE_CASE_TEXTS,
        f"<{at_threshold}>",
        f"[{at_threshold}]",
        f"<{below_threshold}>",
        f"[{below_threshold}]",
        below_threshold,
        below_threshold,
    ]
    texts += [
        split_text,
        split_text[:150],
        split_text[150:],
        "b" * 200,
        "c" * 201,
        "xyz" * 30_000,
    ]
    texts += [
        long_text,
        long_text[65_400:65_700],
        f"{random_text(5, 50)}!{random_text(5, 50)}",
    ]
    rows = [
        *enumerate(texts),
        (None, random_text(6, 80)),
        (None, random_text(7, 80)),
        (0, at_threshold),
    ]
    assert_matches_brute_force(session, rows + 2 * [(99, random_text(8, 80))], 200)


@pytest.mark.parametrize("length", [1, 13])
def test_splitting_skewed_anchors_preserves_result(session, length):
    rng = random.Random(length)
    texts = ["".join(rng.choices("aab", k=rng.randrange(60))) for _ in range(150)] + [
        "é"
    ]
    assert_matches_brute_force(session, list(enumerate(texts)), length, index_bytes=150)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, random_text(0, 100))]])
def test_handles_input_without_repeated_substrings(session, rows):
    assert_matches_brute_force(session, rows, 200)


def test_substring_removals_query_matches_brute_force(session, sample):
    expected = brute_force_dedup(sorted(read_sample_texts(sample).items()), 200)
    assert collect_sorted_rows(substring_removals(session, sample)) == [
        (*row[:4], hashlib.sha256(row[5]).hexdigest()) for row in expected
    ]
