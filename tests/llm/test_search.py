import math
import random

import duckdb
import numpy as np
import pytest

from duetide.llm.queries import nearest_embeddings
from duetide.llm.search import quantize, threshold_search, top_k
from duetide.specs import spec_sql
from tests.llm.corpus import with_conflicting_columns
from tests.support import collect_sorted_rows

VECTOR_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(queries, corpus, k):
    expected = []
    for query_id, query in queries:
        scores = [
            (sum(a * b for a, b in zip(query, v)), vec_id)
            for vec_id, v in corpus
            if vec_id != query_id
        ]
        neighbors = sorted(scores, key=lambda candidate: (-candidate[0], candidate[1]))[
            :k
        ]
        expected += [
            (query_id, rank, vec_id, score)
            for rank, (score, vec_id) in enumerate(neighbors, 1)
        ]
    return sorted(expected)


def test_top_k_matches_brute_force_with_ties_across_shards_and_blocks(session):
    rng = random.Random(1)
    rows = [(vec_id, [rng.randint(-3, 3) for _ in range(4)]) for vec_id in range(200)]
    rows += [(vec_id, [3, 3, 3, 3]) for vec_id in range(200, 300)]
    rows += [(300, [0, 0, 0, 0]), (305, []), (310, [9]), (315, [1, 1, 1, 1, 50])]
    queries = [row for row in rows if row[0] % 5 == 0]
    invalid_rows = [(None, [9, 9, 9, 9]), (400, None), (405, [9, None, 9, 9])]
    result_df = top_k(
        session.createDataFrame(queries + queries[:3] + invalid_rows, VECTOR_SCHEMA),
        with_conflicting_columns(
            session.createDataFrame(rows + rows[:50] + invalid_rows, VECTOR_SCHEMA),
            "shard",
            "score",
        ),
        k=7,
        exclude_own_id=True,
        shard_values=400,
        block_queries=25,
    )
    assert collect_sorted_rows(result_df) == brute_force_top_k(queries, rows, 7)


@pytest.mark.parametrize("query", [[5, 7, 1], [-5, 7, -1], [-1, -1, -1]])
def test_threshold_search_terminates_early(query):
    corpus = np.random.default_rng(0).integers(-1000, 1000, (20_000, 3))
    neighbors, num_scored = threshold_search(
        np.array([query]), corpus, 10, np.zeros((1, 2), int)
    )
    assert (
        neighbors.row.tolist()
        == np.argsort(-(corpus @ query), kind="stable")[:10].tolist()
    )
    assert num_scored < len(corpus) / 3


def test_large_scores_are_exact_and_saturate_at_int64_max(session):
    rows = [(1, [2**31, 1]), (2, [2**31, 2]), (3, [2**62, 0])]
    result_df = top_k(
        session.createDataFrame(rows[:1], VECTOR_SCHEMA),
        session.createDataFrame(rows, VECTOR_SCHEMA),
    )
    assert collect_sorted_rows(result_df) == [
        (1, 1, 3, 2**63 - 1),
        (1, 2, 2, 2**62 + 2),
        (1, 3, 1, 2**62 + 1),
    ]


def test_empty_queries_or_corpus_returns_no_rows(session):
    non_empty_df, empty_df = (
        session.createDataFrame(rows, VECTOR_SCHEMA) for rows in ([(1, [1])], [])
    )
    assert (
        collect_sorted_rows(top_k(non_empty_df, empty_df))
        == collect_sorted_rows(top_k(empty_df, non_empty_df))
        == []
    )


def test_quantize_rounds_down_and_returns_null_for_non_finite_vectors(session):
    vectors = [[0.5, -0.0001], [math.nan], [1.0, -math.inf], [None], None, [3e38]]
    embeddings_df = session.createDataFrame(
        list(enumerate(vectors)), "n int, embedding array<float>"
    )
    actual = embeddings_df.orderBy("n").select(quantize("embedding")).collect()
    assert [row[0] for row in actual] == [
        [512, -1],
        None,
        None,
        None,
        None,
        [2**63 - 1],
    ]


def test_nearest_embeddings_query_matches_sql_spec(session, sample):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample}/embeddings.parquet").create_view(
            "embeddings"
        )
        expected = connection.sql(spec_sql("nearest_embeddings")).to_arrow_table()
    actual = nearest_embeddings(session, sample).toArrow()
    assert actual.schema.types == expected.schema.types
    assert collect_sorted_rows(actual) == collect_sorted_rows(expected)
