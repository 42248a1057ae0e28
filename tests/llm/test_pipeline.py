import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from duetide.llm import byte_bpe
from duetide.llm.queries import BYTE_VOCABULARY
from tests.llm.corpus import EDGE_CASE_TEXTS, random_text, with_conflicting_columns

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"


def test_pipeline_applies_every_stage(session, tmp_path, tokenizer_dir):
    # The email address is synthetic test data.
    pii_text = f"{random_text(1, 99)} jo@example.com"
    rows = [(1, pii_text, "a"), (2, f"{pii_text} again", "a"), (3, "too short", "a")]
    rows += [
        (4, "spam " * 100, "a"),
        *[(n, random_text(n, 100), "b") for n in range(10, 19)],
    ]
    columns = dict(zip(("doc_id", "text", "source"), zip(*rows)))
    pq.write_table(pa.table(columns), tmp_path / "documents.parquet")

    result = sorted(corpus_pipeline.run(session, str(tmp_path)).collect())
    doc_ids = [row.doc_id for row in result]
    assert (
        doc_ids[:3] == [1, 1, 1]
        and len(doc_ids) == 10
        and set(doc_ids[3:]) < set(range(10, 19))
    )
    assert all(
        row.decodes_exactly and row.n_tokens == len(row.ids) / 4 for row in result
    )
    text = byte_bpe.load_vocabulary(f"{tokenizer_dir}/{BYTE_VOCABULARY}").decode(
        result[0].ids
    )
    assert (
        text.startswith(random_text(1, 99)) and "@" in text and "jo@example" not in text
    )


def test_n_chars_is_recomputed_after_pseudonymization(session):
    texts = [f"born on {day} May 1985" for day in range(1, 10)]
    rows = [*[(text, len(text)) for text in texts], (None, 0)]
    docs_df = session.createDataFrame(rows, "text string, n_chars bigint")
    pseudonymized_df = corpus_pipeline.hide_personal_data(session, docs_df, "")
    assert pseudonymized_df.dtypes == docs_df.dtypes
    actual = pseudonymized_df.collect()
    assert all(len(text or "") == n_chars for text, n_chars in actual)
    assert max(row.n_chars for row in actual) > len(texts[0])


@pytest.mark.usefixtures("tokenizer_dir")
@pytest.mark.parametrize(
    ("name", "remaining"),
    [
        ("quality_rules", 3),
        ("near_dedup", 14),
        ("pii", 15),
        ("mixing", 12),
        ("byte_bpe", 15),
    ],
)
def test_each_stage_handles_edge_case_rows_and_empty_input(session, name, remaining):
    rows = [(doc_id, text, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (None, random_text(1, 50_000), None),
        *2 * [(50, random_text(2, 80), None)],
    ]
    docs_df = with_conflicting_columns(
        session.createDataFrame(rows, DOCUMENT_SCHEMA), "kept", "size", "coded", "row"
    )
    stage = dict(corpus_pipeline.STAGES)[name]
    result_df = stage(session, docs_df, "")
    assert len(result_df.collect()) == remaining
    assert name == "byte_bpe" or result_df.dtypes == docs_df.dtypes
    assert stage(session, docs_df.limit(0), "").collect() == []
