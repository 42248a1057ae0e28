import base64
import hashlib
import random
import unicodedata
from pathlib import Path

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from duetide.llm import byte_bpe
from duetide.llm.queries import BYTE_VOCABULARY, byte_bpe_round_trip
from duetide.llm.transducer import Transducer, Utf8StreamDecoder
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents,
    random_text,
    read_sample_texts,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def ranks_file(tokenizer_dir):
    return f"{tokenizer_dir}/{BYTE_VOCABULARY}"


@pytest.fixture(scope="module")
def ranks(ranks_file):
    lines = map(bytes.split, Path(ranks_file).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def library_encoder(ranks):
    encoding = tiktoken.Encoding(
        "test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: np.array(encoding.encode_ordinary(text or ""), "<u4").tobytes()


def test_transducer_matches_tiktoken_for_any_merge_order():
    for seed in range(150):
        rng = random.Random(seed)
        tokens = [bytes(rng.choices(b"abc", k=rng.randint(2, 5))) for _ in range(60)]
        tokens = dict.fromkeys([*(bytes([byte]) for byte in range(256)), *tokens])
        ranks = {token: rank for rank, token in enumerate(tokens)}
        reference_encode = library_encoder(ranks)
        transducer = Transducer(ranks, capacity=50)
        for _ in range(20):
            text = "".join(rng.choices("aabc", k=rng.randint(6, 40)))
            assert transducer.encode(text.encode()) == reference_encode(text)


def test_pretokenization_matches_tiktoken_for_assigned_code_points(ranks):
    reference_encode = library_encoder(ranks)
    tokenizer = byte_bpe.ByteBpe(ranks)
    # Skip unassigned code points: the two regex engines may support different Unicode versions.
    code_points = [
        code
        for code in range(0xF0000)
        if unicodedata.category(chr(code)) not in ("Cn", "Cs")
    ]
    texts = {code: f"{chr(code)}'s{chr(code)}'s" for code in code_points}
    assert [
        hex(code)
        for code, text in texts.items()
        if tokenizer.encode(text) != reference_encode(text)
    ] == []


@pytest.mark.parametrize("unit", [b"a", b"international", b" ", "ção".encode()])
def test_transducer_emits_ids_with_bounded_lookahead(ranks, unit):
    transducer = Transducer(ranks)
    token_lengths = {rank: len(token) for token, rank in ranks.items()}
    state = pending_bytes = 0
    for byte in unit * 2000:
        state, emitted = transducer.step(state, byte)
        pending_bytes += 1 - sum(
            token_lengths[token_id] for token_id in np.frombuffer(emitted, "<u4")
        )
        assert pending_bytes <= 64


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.lists(st.sampled_from(b"a\x80\x90\xa0\xbf\xc0\xc2\xe0\xe1\xed\xf0\xf4\xff"))
    )
)
def test_utf8_decoding_is_independent_of_chunk_boundaries(chunks):
    decoder = Utf8StreamDecoder()
    chunks = list(map(bytes, chunks))
    actual = "".join(map(decoder.feed, chunks)) + decoder.finish()
    assert actual == b"".join(chunks).decode(errors="replace")


def test_decode_stream_emits_only_complete_characters(ranks):
    tokenizer = byte_bpe.ByteBpe(ranks)
    text = "𓀀 naïve 🦩"
    token_ids = np.frombuffer(tokenizer.encode(text), "<u4")
    chunks = list(tokenizer.decode_stream([token_id] for token_id in token_ids))
    assert "".join(chunks) == text and "" in chunks[:-1]
    assert "".join(tokenizer.decode_stream([token_ids[:1], [10**9]])) == "��"


def test_round_trips_edge_case_rows(session, ranks, ranks_file):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, random_text(0, 300_000), "ab" * 5000]
    docs = with_conflicting_columns(
        create_documents(session, [(None, text) for text in texts]), "decoded"
    )
    encoded_docs = docs.withColumn("ids", byte_bpe.encode("text", ranks_file))
    rows = encoded_docs.select("ids", byte_bpe.decode("ids", ranks_file)).collect()
    reference_encode = library_encoder(ranks)
    assert list(map(tuple, rows)) == [
        (reference_encode(text), text or "") for text in texts
    ]
    assert (
        create_documents(session, [])
        .select(byte_bpe.encode("text", ranks_file))
        .collect()
        == []
    )


def test_round_trip_query_matches_tiktoken(session, sample, ranks):
    reference_encode = library_encoder(ranks)
    expected = []
    for doc_id, text in sorted(read_sample_texts(sample).items()):
        digests = [
            hashlib.sha256(data).hexdigest()
            for data in (reference_encode(text), text.encode())
        ]
        expected.append((doc_id, len(reference_encode(text)) // 4, *digests))
    assert collect_sorted_rows(byte_bpe_round_trip(session, sample)) == expected
