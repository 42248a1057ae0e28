import math
import zlib
from collections import Counter

import numpy as np
import pytest

from duetide.llm.gibbs import SamplerConfig
from duetide.llm.language_model import fit_language_model, load_language_model
from duetide.llm.queries import language_model_scores
from duetide.llm.seating import MAX_TABULATED_CUSTOMERS, Prior
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents,
    lower_words,
    random_text,
    read_sample_texts,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows

FAST_SAMPLER = SamplerConfig(Prior(0.5, 1.0), Prior(0.25, 2.0), burn_in=1, samples=2)


def exact_table_count_distribution(customers, discount, new_table_weight):
    """Compute the exact table-count distribution of a Chinese restaurant process by recurrence."""
    log_weights = np.zeros(1)
    for num_seated in range(1, customers):
        table_counts = np.arange(1, num_seated + 1)
        log_existing = log_weights + np.log(num_seated - discount * table_counts)
        log_new = log_weights + np.log(new_table_weight(table_counts))
        log_weights = np.logaddexp(
            np.append(log_existing, -np.inf), np.insert(log_new, 0, -np.inf)
        )
    return np.exp(log_weights - np.logaddexp.reduce(log_weights))


def ks_distance(samples, pmf):
    return np.abs(
        np.cumsum(np.bincount(samples - 1, minlength=len(pmf)) / len(samples) - pmf)
    ).max()


@pytest.mark.parametrize(
    "customers", [2, 9, MAX_TABULATED_CUSTOMERS, MAX_TABULATED_CUSTOMERS + 1, 2000]
)
@pytest.mark.parametrize("weight", [1e-6, 0.5, 30.0, 5000.0, 1e9])
def test_sampled_table_counts_match_conditional_distribution(customers, weight):
    num_samples = 20_000
    rng = np.random.default_rng(0)
    samples = Prior(0.8, 1.0).draw_tables(
        np.full(num_samples, customers), np.full(num_samples, weight), rng
    )
    assert (
        ks_distance(
            samples, exact_table_count_distribution(customers, 0.8, lambda _: weight)
        )
        < 0.03
    )


def test_gibbs_sampler_converges_to_chinese_restaurant_process_posterior():
    prior = Prior(0.7, 2.0)
    rng = np.random.default_rng(0)
    table_counts = np.ones(20_000, int)
    for _ in range(20):
        table_counts = prior.draw_tables(
            np.full(20_000, 12), prior.draw_rates(table_counts, rng) * 0.3, rng
        )
    assert (
        ks_distance(
            table_counts,
            exact_table_count_distribution(12, 0.7, lambda t: (2.0 + 0.7 * t) * 0.3),
        )
        < 0.015
    )


def test_edge_case_scores_match_hand_computed_values(session):
    model = fit_language_model(create_documents(session, [(1, "a B")]), FAST_SAMPLER)
    p_oov = (2 + 0.25 * 3) / 5 / 4
    p_unigram = 0.75 / 5 + p_oov
    p_seen_bigram = 0.25 + 0.75 * p_unigram
    p_unseen_bigram = 0.75 * p_unigram
    rows = [
        (None, None),
        (1, "A b"),
        (1, "A b"),
        (2, ""),
        (3, "b ? a"),
        (4, "a b " * 100_000),
    ]
    docs = with_conflicting_columns(
        create_documents(session, rows), "score", "shard", "kind"
    )
    assert collect_sorted_rows(
        model.score(docs), "doc_id", "n_tokens", "n_known", "score"
    ) == [
        (None, 1, 1, pytest.approx(math.log10(p_unseen_bigram))),
        *2 * [(1, 3, 3, pytest.approx(3 * math.log10(p_seen_bigram)))],
        (2, 1, 1, pytest.approx(math.log10(p_unseen_bigram))),
        (
            3,
            4,
            3,
            pytest.approx(
                math.log10(p_unseen_bigram * 0.75 * p_oov * p_unigram * p_unseen_bigram)
            ),
        ),
        (
            4,
            200_001,
            200_001,
            pytest.approx(
                np.log10([p_seen_bigram, p_unseen_bigram]) @ [100_002, 99_999]
            ),
        ),
    ]
    assert model.score(create_documents(session, [])).collect() == []


def test_model_fit_on_empty_corpus_treats_all_tokens_as_unknown(session):
    model = fit_language_model(create_documents(session, []), FAST_SAMPLER)
    scores = model.score(create_documents(session, enumerate(EDGE_CASE_TEXTS)))
    assert set(
        collect_sorted_rows(scores, "n_known", "base_score", "score", "perplexity")
    ) == {(0, 0, 0, 1)}


def test_sharded_model_is_normalized_and_reproducible(session, output):
    rows = [
        (n, random_text(n, 1 + n % 3 // 2, vocabulary=4) if n % 50 == 0 else "")
        for n in range(6000)
    ]
    model = fit_language_model(
        create_documents(session, rows),
        FAST_SAMPLER,
        chunk_bytes=50_000,
        shard_tokens=500,
    )
    texts = frontier = [""]
    for _ in range(7):
        frontier = [f"{text} w{word_id}" for text in frontier for word_id in range(5)]
        texts = texts + frontier
    scores = np.array(
        collect_sorted_rows(
            model.score(create_documents(session, enumerate(texts))), "score"
        )
    )
    assert 0.9999 < (10**scores).sum() < 1

    fit_language_model(
        create_documents(session, rows[::-1]), FAST_SAMPLER, shard_tokens=500
    ).save(output)
    eval_docs = create_documents(session, enumerate(texts[:50]))
    assert_same_rows(
        load_language_model(session, output).score(eval_docs), model.score(eval_docs)
    )


def test_scores_query_has_exact_counts_and_beats_baseline_on_held_out_docs(
    session, sample
):
    tokens_by_doc = {
        doc_id: [*lower_words(text), ""]
        for doc_id, text in read_sample_texts(sample).items()
    }
    held_out_ids = {
        doc_id for doc_id in tokens_by_doc if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    train_counts = Counter(
        token
        for doc_id in tokens_by_doc.keys() - held_out_ids
        for token in tokens_by_doc[doc_id]
    )
    smoothed_total = train_counts.total() + 0.5 * (len(train_counts) + 1)
    actual = sorted(language_model_scores(session, sample).collect())
    assert [tuple(row[:6]) for row in actual] == [
        (
            doc_id,
            doc_id in held_out_ids,
            len(tokens),
            sum(token in train_counts for token in tokens),
            train_counts.total(),
            pytest.approx(
                sum(
                    math.log10((train_counts[token] + 0.5) / smoothed_total)
                    for token in tokens
                )
            ),
        )
        for doc_id, tokens in sorted(tokens_by_doc.items())
    ]
    per_token_gains = [
        (row.score - row.base_score) / row.n_tokens for row in actual if row.held_out
    ]
    assert np.median(per_token_gains) > 0.1
