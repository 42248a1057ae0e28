import itertools
import random

from duetide.llm.minhash import LshForest
from duetide.llm.near_dedup import drop_near_duplicates, cluster_near_duplicates
from duetide.llm.overlaps import count_cross_cluster_shingles
from duetide.llm.queries import near_duplicates
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents,
    lower_words,
    random_text,
    read_sample_texts,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def brute_force_dedup(texts):
    shingles = {}
    for doc_id, text in texts.items():
        tokens = lower_words(text)
        shingles[doc_id] = {
            " ".join(tokens[start : start + 5])
            for start in range(max(len(tokens) - 4, bool(tokens)))
        }
    components = {doc_id: doc_id for doc_id in texts}
    for a, b in itertools.combinations(texts, 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 100 * overlap >= 75 * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            low, high = sorted((components[a], components[b]))
            if low != high:
                components = {
                    doc_id: low if label == high else label
                    for doc_id, label in components.items()
                }
    return [
        (
            doc_id,
            len(shingles[doc_id]),
            components[doc_id],
            components[doc_id] == doc_id,
        )
        for doc_id in sorted(texts)
    ]


def apply_random_edits(text, num_edits, seed):
    rng, tokens = random.Random(seed), text.split()
    for i in rng.sample(range(len(tokens)), num_edits):
        tokens[i] = f"edit{seed}"
    return " ".join(tokens)


def test_clustering_matches_brute_force_on_variants_chains_and_shared_passages(session):
    original = random_text(1, 200)
    shared_passage = random_text(2, 100)
    chain_tokens = random_text(3, 900).split()
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "A b  C", "a B c", "a b", original]
    texts += [apply_random_edits(original, 1 + n % 9, n) for n in range(150)]
    texts += [f"{shared_passage} {random_text(1000 + n, 10 + n)}" for n in range(120)]
    texts += [" ".join(chain_tokens[start : start + 74]) for start in range(0, 400, 10)]
    texts += [
        " ".join(chain_tokens[start : start + 73]) for start in range(500, 800, 10)
    ]
    texts += [random_text(4, 30)] * 200 + [
        random_text(5, 60_000),
        apply_random_edits(random_text(5, 60_000), 500, 0),
    ]
    random.Random(0).shuffle(texts)
    texts = dict(enumerate(texts, start=-50))
    small_forest = LshForest(leaf_size=8, tile_texts=16, block_shingles=8000)
    clusters_df = cluster_near_duplicates(
        create_documents(session, texts.items()), small_forest
    )
    assert collect_sorted_rows(clusters_df) == brute_force_dedup(texts)


def test_counts_only_shingles_shared_with_another_cluster(session):
    shared_passage = random_text(1, 30)
    cluster_only_text = random_text(2, 50)
    rows = [
        (n, n, f"{shared_passage} u{n} {random_text(n, 40)}".encode())
        for n in range(10, 40)
    ]
    rows += [
        (1, -1, cluster_only_text.encode()),
        (2, -1, f"{cluster_only_text} {shared_passage}".encode()),
    ]
    texts_df = session.createDataFrame(
        rows, "doc_id bigint, cluster bigint, data binary"
    )
    actual = collect_sorted_rows(
        count_cross_cluster_shingles(texts_df, LshForest(), chunk_bytes=1000)
    )
    assert actual == [(1, 0), (2, 26), *[(n, 26) for n in range(10, 40)]]


def test_drop_near_duplicates_keeps_one_full_row_per_cluster(session):
    text_a = random_text(1, 100)
    text_b = random_text(2, 100)
    rows = [
        (5, text_a),
        (3, apply_random_edits(text_a, 1, 0)),
        (3, apply_random_edits(text_a, 1, 0)),
        (7, "short"),
        (7, text_b),
    ]
    rows += [
        (8, text_b),
        (9, "short"),
        (None, text_a),
        (None, text_a),
        (10, None),
        (11, None),
    ]
    docs_df = with_conflicting_columns(
        create_documents(session, rows), "kept", "digest", "row", "component_id"
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == [
        rows[i] for i in (7, 8, 1, 4, 6, 9, 10)
    ]


def test_ties_on_id_and_text_are_broken_by_remaining_columns(session):
    rows = [(1, "a b", source) for source in ("web", "books", "code")]
    docs_df = session.createDataFrame(rows, "doc_id bigint, text string, source string")
    assert collect_sorted_rows(drop_near_duplicates(docs_df)) == [(1, "a b", "books")]


def test_null_ids_are_reported_and_duplicate_ids_are_collapsed(session):
    rows = [(None, "a b"), (None, "a b"), (1, "a b"), (1, "a b"), (1, None)]
    actual = collect_sorted_rows(
        cluster_near_duplicates(create_documents(session, rows))
    )
    assert actual == [(None, 1, None, True), (None, 1, None, True), (1, 1, 1, True)]


def test_empty_input_returns_no_rows(session):
    assert cluster_near_duplicates(create_documents(session, [])).collect() == []


def test_near_duplicates_query_matches_brute_force(session, sample):
    assert collect_sorted_rows(near_duplicates(session, sample)) == brute_force_dedup(
        read_sample_texts(sample)
    )
