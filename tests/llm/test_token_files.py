import zlib
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from duetide.llm import rans
from duetide.llm.queries import WORD_VOCABULARY, token_file_index
from duetide.llm.token_files import read_token_files, write_token_files
from duetide.llm.word_tokens import WordTokenizer, encode_token_ids
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents,
    read_sample_texts,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

TOKEN_IDS_SCHEMA = "doc_id bigint, ids binary"


def pack_token_ids(ids):
    return np.array(ids, "<u4").tobytes()


def generate_zipf_ids(size, seed=0):
    return np.random.default_rng(seed).zipf(1.3, size) % 70_000


@pytest.mark.parametrize(
    "size", [0, 1, 31, 33, rans.BLOCK_IDS, rans.BLOCK_IDS + 1, 100_000]
)
@pytest.mark.parametrize("one_id", [False, True])
def test_rans_blocks_round_trip_together_and_individually(size, one_id):
    ids = np.full(size, 7) if one_id else generate_zipf_ids(size)
    table = rans.FrequencyTable(np.bincount(ids, minlength=1))
    checkpoints, words = rans.encode_blocks(ids, table)
    assert np.array_equal(rans.decode_blocks(checkpoints, words, table), ids)
    for block in range(len(checkpoints)):
        decoded_block = rans.decode_blocks(checkpoints[block : block + 1], words, table)
        assert np.array_equal(
            decoded_block, ids[block * rans.BLOCK_IDS :][: rans.BLOCK_IDS]
        )


def test_encoded_size_is_near_entropy_and_corruption_is_detected():
    ids = generate_zipf_ids(500_000)
    counts = np.bincount(ids)
    table = rans.FrequencyTable(counts)
    checkpoints, words = rans.encode_blocks(ids, table)
    assert (
        8 * (checkpoints.nbytes + words.nbytes)
        < -1.02 * np.log2(counts[ids] / len(ids)).sum()
    )
    # Flip one bit to simulate corruption.
    words[len(words) // 2] ^= 1
    with pytest.raises(rans.CorruptBlockError):
        rans.decode_blocks(checkpoints, words, table)


def test_token_files_store_edge_case_rows_in_order_and_support_range_reads(
    session, output
):
    rows = [
        (n * 37 % 301, pack_token_ids(generate_zipf_ids(n * 5, n))) for n in range(300)
    ]
    rows += [
        (None, pack_token_ids([1])),
        (-4, None),
        (150, pack_token_ids(generate_zipf_ids(400_000))),
    ]
    rows += [(77, pack_token_ids([5, 69_999]))] * 150
    docs_df = with_conflicting_columns(
        session.createDataFrame(rows, TOKEN_IDS_SCHEMA), "place", "shard"
    )
    write_token_files(docs_df, output, frame_ids=50_000)

    stored_rows = collect_sorted_rows(
        read_token_files(session, output), "start", "n_tokens", "doc_id", "ids"
    )
    assert sorted((str(doc_id), ids) for *_, doc_id, ids in stored_rows) == sorted(
        (str(doc_id), ids or b"") for doc_id, ids in rows
    )
    assert [row[0] for row in stored_rows] == np.cumsum(
        [0, *[row[1] for row in stored_rows[:-1]]]
    ).tolist()
    frames = [
        pq.read_table(file) for file in sorted(Path(output, "frames").glob("*.parquet"))
    ]
    stored_doc_ids = [
        doc_id
        for table in frames
        for ids in table["doc_ids"].to_pylist()
        for doc_id in ids
    ]
    assert stored_doc_ids == [
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]

    range_df = read_token_files(session, output, doc_ids=(140, 160))
    expected = [row for row in stored_rows if row[2] in range(140, 161)]
    assert (
        collect_sorted_rows(range_df, "start", "n_tokens", "doc_id", "ids") == expected
    )
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, output)


def test_empty_input_round_trips(session, output):
    write_token_files(session.createDataFrame([], TOKEN_IDS_SCHEMA), output)
    assert read_token_files(session, output).collect() == []


def test_edge_case_token_ids_match_reference_tokenizer(session, tokenizer_dir):
    path = f"{tokenizer_dir}/{WORD_VOCABULARY}"
    texts = [
        *EDGE_CASE_TEXTS,
        "Éauß, ÿ!? a.b ,a ×÷ µª.",
        " ".join(f"x{chr(n)}y" for n in range(13_000)),
    ]
    reference_tokenizer = Tokenizer.from_file(path)
    actual = (
        create_documents(session, enumerate(texts))
        .select(encode_token_ids("text", path, 2))
        .collect()
    )
    assert [row[0] for row in actual] == [
        pack_token_ids(
            [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        )
        for text in texts
    ]


def test_rejects_tokenizer_that_preserves_whitespace(tokenizer_dir):
    with pytest.raises(ValueError, match="white space"):
        WordTokenizer(Tokenizer.from_file(f"{tokenizer_dir}/byte_bpe_50k.json"), 4)


def test_token_file_index_query_matches_reference_tokenizer(
    session, sample, tokenizer_dir
):
    reference_tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/{WORD_VOCABULARY}")
    start = 0
    expected = []
    for doc_id, text in sorted(read_sample_texts(sample).items()):
        ids = [*reference_tokenizer.encode(text, add_special_tokens=False).ids, 2]
        expected.append((doc_id, start, len(ids), zlib.crc32(pack_token_ids(ids))))
        start += len(ids)
    assert collect_sorted_rows(token_file_index(session, sample)) == expected
