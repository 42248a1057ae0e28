"""Tests for chat formatting. All chat turns defined here are synthetic."""

import random

import pyarrow.parquet as pq

from duetide.llm.chats import ChatTemplate, format_chats
from duetide.llm.queries import chat_transcripts
from tests.llm.corpus import assert_no_python_or_cross_join, with_conflicting_columns
from tests.support import collect_sorted_rows

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
PLAIN_TEMPLATE = ChatTemplate("", ":", ";")


def test_removes_duplicate_and_prefix_conversations(session):
    rng = random.Random(2)
    turns = [(role, text) for role in "ua" for text in "xy"]
    chats = {
        conv_id: tuple(rng.choices(turns, k=rng.randint(1, 5)))
        for conv_id in range(400)
    }
    chats |= {400: tuple(rng.choices(turns, k=600))}
    chats |= {401: chats[400][:599], 402: chats[400], 403: chats[400][::-1]}
    rows = [
        (conv_id, 2 * i + conv_id % 3, *turn)
        for conv_id, chat in chats.items()
        for i, turn in enumerate(chat)
    ]
    rng.shuffle(rows)
    expected = {}
    for conv_id, chat in chats.items():
        ids_with_prefix = [
            other_id for other_id, other in chats.items() if other[: len(chat)] == chat
        ]
        if all(
            chats[other_id] == chat and other_id >= conv_id
            for other_id in ids_with_prefix
        ):
            expected[conv_id] = (
                "".join(f"{role}:{text};" for role, text in chat),
                len(ids_with_prefix),
            )

    result = format_chats(
        session.createDataFrame(rows, TURN_SCHEMA), PLAIN_TEMPLATE, turns_per_part=100
    )
    assert_no_python_or_cross_join(result)
    actual = {}
    for conv_id, _, n_turns, copies, text in collect_sorted_rows(
        result.drop("trained_spans")
    ):
        assert n_turns <= 100
        actual[conv_id] = (actual.get(conv_id, ("",))[0] + text, copies)
    assert actual == expected


def test_part_size_is_bounded_when_all_turn_numbers_tie(session):
    rows = 2 * [(None, None, "u", str(n)) for n in range(250)]
    result = format_chats(
        session.createDataFrame(rows, TURN_SCHEMA), PLAIN_TEMPLATE, turns_per_part=100
    )
    assert_no_python_or_cross_join(result)
    parts = collect_sorted_rows(result, "part", "n_turns", "text")
    assert [part[:2] for part in parts] == [(0, 100), (1, 100), (2, 50)]
    rendered_turns = "".join(text for _, _, text in parts).split(";")[:-1]
    assert sorted(rendered_turns) == sorted(f"u:{n}" for n in range(250))


def test_sparse_turn_numbers_produce_one_part(session):
    rows = [(1, -5, "u", "a"), (1, 60_000, "a", "b"), (1, 2**63 - 1, "u", "c")]
    result = format_chats(session.createDataFrame(rows, TURN_SCHEMA), PLAIN_TEMPLATE)
    assert collect_sorted_rows(result, "conv_id", "part", "text") == [
        (1, 0, "u:a;a:b;u:c;")
    ]


def test_trained_spans_cover_assistant_messages(session):
    messages = [
        ("system", "Be brief"),
        ("assistant", "Hé 🙂"),
        ("user", "?"),
        ("assistant", ""),
    ]
    turns = session.createDataFrame(
        [(1, i, *turn) for i, turn in enumerate(messages)], TURN_SCHEMA
    )
    (chat,) = format_chats(turns).collect()
    assert chat.text.startswith(
        "<|im_start|>system\nBe brief<|im_end|>\n<|im_start|>assistant\n"
    )
    span_texts = [chat.text[start:end] for start, end in chat.trained_spans]
    assert span_texts == ["Hé 🙂<|im_end|>\n", "<|im_end|>\n"]


def test_handles_edge_case_rows(session):
    long_text = "x" * 1_000_000
    rows = [
        (None, 0, "u", "no id"),
        (1, None, None, None),
        (1, 5, "u", long_text),
        (1, 5, "u", long_text),
    ]
    rows += [(2, 0, "unknown", ""), (3, 0, "u", "tie"), (3, 0, "a", "tie")]
    turns = with_conflicting_columns(
        session.createDataFrame(rows, TURN_SCHEMA), "part", "content", "place", "_slice"
    )
    assert collect_sorted_rows(
        format_chats(turns, PLAIN_TEMPLATE), "conv_id", "text"
    ) == [
        (None, "u:no id;"),
        (1, f"unknown:;u:{long_text};"),
        (3, "a:tie;u:tie;"),
    ]


def test_empty_input_returns_no_rows(session):
    assert format_chats(session.createDataFrame([], TURN_SCHEMA)).isEmpty()


def test_transcripts_query_renders_full_conversations(session, sample):
    turns = (
        pq.read_table(f"{sample}/conversations.parquet").to_pandas().sort_values("turn")
    )
    rendered_turns = (
        "<|im_start|>" + turns["role"] + "\n" + turns["text"] + "<|im_end|>\n"
    )
    transcripts = set(rendered_turns.groupby(turns["conv_id"]).sum())
    expected = {
        a
        for a in transcripts
        if not any(b != a and b.startswith(a) for b in transcripts)
    }
    assert sorted(
        row.text for row in chat_transcripts(session, sample).collect()
    ) == sorted(expected)
