"""Tests for prompts, model calls and replies. Prompts, replies and the API key are synthetic."""

import io
import json
from pathlib import Path
from urllib.error import HTTPError

import pytest

from duetide import Settings
from duetide.plans.chat import endpoint
from duetide.plans.chat.audit import reply_rule_audit
from duetide.plans.chat.batches import (
    batch_reply_store,
    load_chat_log,
    model_priority_list,
)
from duetide.plans.chat.model_calls import (
    ChatModel,
    ChatUnavailableError,
    UnansweredBatchesError,
    model_priority_requests,
)
from duetide.plans.chat.prompts import PromptConfig, PromptConfigError, group_prompts
from duetide.plans.chat.replies import (
    reply_documents,
    reply_entries,
    reply_run_responses,
)
from duetide.plans.priority.response import RESPONSE_FILE, read_response
from tests import awkward
from tests.support import (
    Stopped,
    assert_matches_spec,
    make_timestamp,
    make_batch_reply_row,
    list_data_files,
    day,
    create_source_df,
    make_reply_row,
    collect_sorted_rows,
    make_batch_request_row,
    make_snapshot_row,
    stop_at_publication,
)


def config(template: object, name: str = "default") -> dict:
    document = {"json_format": {"b": [1, 2], "a": {}}, "static_prompts": template}
    return {"config_name": name, "config_json": json.dumps(document, indent=2)}


def test_placeholders_are_substituted_once_and_records_are_batched_in_order(
    spark, source
):
    source.add(
        "prompt_configs",
        [config("{{{today_date}}} {json_format}|{csv_data}|", "brief")],
    )
    source.add(
        "portfolio",
        [make_snapshot_row(n, companyname="{today_date}") for n in (10, 9, 11)],
    )
    batches = collect_sorted_rows(
        group_prompts(spark, source.path, config_name="brief", batch_size=2)
    )
    assert [batch[:3] for batch in batches] == [("ampoc 1", 1, 2), ("ampoc 1", 2, 1)]
    prefix, csv_data, _ = batches[0][3].split("|")
    assert prefix == '{2025-04-28} {"b": [1, 2], "a": {}}'
    assert [line.split(",")[:2] for line in csv_data.split("\n")] == [
        ["company_name", "company_id"],
        ["{today_date}", "9"],
        ["{today_date}", "10"],
        [""],
    ]


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ('{"json_format": {', "not readable"),
        ('{"json_format": {}}', "static_prompts"),
        ('{"static_prompts": ""}', "json_format"),
        ("[]", "lacks"),
        (config(7)["config_json"], "must be text"),
        (config("{team_name}")["config_json"], "team_name"),
        (config("{today_date.year}")["config_json"], "unknown slot"),
        (config("{}")["config_json"], "unknown slot"),
        (config("{csv_data")["config_json"], "unbalanced"),
    ],
)
def test_invalid_config_raises_descriptive_error(text, complaint):
    with pytest.raises(PromptConfigError, match=complaint):
        PromptConfig.from_json(text)


def test_missing_config_error_includes_config_name(spark, source):
    with pytest.raises(PromptConfigError, match="'weekly'"):
        group_prompts(spark, source.path, config_name="weekly")


def make_priority_list_reply(*names: str) -> str:
    entries = [
        {"company_name": name, "priority_reason": f"see {name}"} for name in names
    ]
    return f"```json\n{json.dumps({'priority_list': entries})}\n```"


@pytest.fixture
def ask(spark, source, output):
    """Return a function that sends six single-company batches to a model."""
    source.add("prompt_configs", [config("{csv_data}")])
    source.add("portfolio", [make_snapshot_row(n) for n in range(1, 7)])

    def send_batches(model: ChatModel, **options: object):
        return model_priority_requests(
            spark, source.path, model, None, output, batch_size=1, **options
        )

    return send_batches


def test_retries_only_failed_and_unparseable_batches(spark, source, output, ask):
    def flaky_send(request: dict) -> str:
        assert request["temperature"] == 0.01
        assert [message["role"] for message in request["messages"]] == [
            "system",
            "user",
        ]
        if "COMPANY 2," in request["messages"][1]["content"]:
            raise TimeoutError("no answer")
        return (
            "I cannot rank these."
            if "COMPANY 3," in request["messages"][1]["content"]
            else "{}"
        )

    with pytest.raises(
        UnansweredBatchesError, match="2 batches.*TimeoutError: no answer"
    ):
        ask(ChatModel(flaky_send))
    retry_reply = make_priority_list_reply("COMPANY 1")
    expected = [
        (n, 2, retry_reply) if n in (2, 3) else (n, 1, "{}") for n in range(1, 7)
    ]
    for model in (ChatModel(lambda _: retry_reply), ChatModel(lambda _: "never asked")):
        assert (
            collect_sorted_rows(ask(model), "batch_no", "attempts", "reply") == expected
        )

    log_options = {"replies_table": f"{output}/batch_replies.parquet"}
    outcomes_df = (
        reply_documents(spark, source.path, **log_options).groupBy("outcome").count()
    )
    assert collect_sorted_rows(outcomes_df) == [
        ("invalid", 2),
        ("list", 2),
        ("other", 4),
    ]
    audit_df = reply_rule_audit(spark, source.path, **log_options)
    assert collect_sorted_rows(audit_df, "reply_id", "hits") == [(7, 1), (8, 1)]


def test_restart_after_crash_preserves_completed_waves(ask):
    with stop_at_publication(3, completed=False), pytest.raises(Stopped):
        ask(ChatModel(lambda _: "{}", requests_per_wave=4))
    replies = collect_sorted_rows(
        ask(ChatModel(lambda _: "prose"), allow_partial=True), "status", "attempts"
    )
    assert replies == 4 * [("answered", 1)] + 2 * [("unusable", 1)]


def test_service_failure_in_later_wave_aborts_remaining_waves(spark, output, ask):
    def fail_after_first_wave(request: dict) -> str:
        if not any(
            f"COMPANY {n}," in request["messages"][1]["content"] for n in (1, 2)
        ):
            raise PermissionError("wrong key")
        return "{}"

    with pytest.raises(ChatUnavailableError, match="wrong key"):
        ask(ChatModel(fail_after_first_wave, requests_per_wave=2))
    assert spark.read.parquet(f"{output}/batch_replies.parquet").count() == 4


def test_incremental_chat_log_load_is_order_independent_and_idempotent(
    spark, source, output
):
    tables = awkward.tables(seed=4)
    requests = tables["prompt_batches"]
    replies = tables["batch_replies"]
    source.add("prompt_batches", requests)
    source.add("batch_replies", replies)
    for request_chunk, reply_chunk in (
        ([], replies[60:]),
        (requests, []),
        ([], replies[:80]),
    ):
        requests_df = create_source_df(spark, "prompt_batches", request_chunk)
        batches_df = load_chat_log(
            requests_df, create_source_df(spark, "batch_replies", reply_chunk), output
        )
    assert_matches_spec(batches_df, "batch_reply_store", source.path)
    queue_df = spark.read.parquet(f"{output}/queue")
    pending_df = batches_df.where("status IN ('missing', 'unusable')")
    assert collect_sorted_rows(queue_df) == collect_sorted_rows(
        pending_df, *queue_df.columns
    )
    num_orphan_replies = sum(
        attempts
        for (attempts,) in collect_sorted_rows(
            batches_df.where("companies = 0"), "attempts"
        )
    )
    assert spark.read.parquet(f"{output}/quarantine").count() == num_orphan_replies > 0
    replied_df = batches_df.where("status IN ('answered', 'unusable')")
    assert collect_sorted_rows(
        reply_documents(spark, output), "reply_id"
    ) == collect_sorted_rows(replied_df, "reply_id")


def test_daily_run_merges_retry_without_rewriting_unaffected_partitions(
    spark, source, output
):
    def make_attempt_row(
        reply_id: int, day_offset: int, text: str | None, received_offset: int
    ) -> dict:
        return make_batch_reply_row(
            reply_id,
            1,
            text,
            day=day(day_offset),
            received_at=make_timestamp(received_offset),
        )

    source.add(
        "prompt_batches",
        [make_batch_request_row(1, 1, day=day(offset)) for offset in (-9, -8, -5)],
    )
    source.add(
        "batch_replies",
        [make_attempt_row(1, -9, "{}", -9), make_attempt_row(2, -5, "{}", -5)],
    )
    batch_reply_store(spark, source.path, output)
    unaffected_files = list_data_files(f"{output}/batches/day={day(-9)}")
    source.add("prompt_batches", [make_batch_request_row(1, 1)])
    source.add("batch_replies", [make_attempt_row(3, -8, "{}", -2)])
    batches_df = batch_reply_store(spark, source.path, output, loaded_since=day(0))
    assert_matches_spec(batches_df, "batch_reply_store", source.path)
    assert collect_sorted_rows(
        spark.read.parquet(f"{output}/queue"), "day", "status"
    ) == [(day(0), "missing")]
    assert unaffected_files and unaffected_files < list_data_files(f"{output}/batches")


def test_model_picks_are_scoped_to_their_batch_and_failed_group_falls_back_to_rules(
    spark, source, output
):
    other_group = {"staff_grouping": "ampoc 2"}
    names = {1: "A.C.M.E.", 2: "ZETA", 3: "ACME", 4: "ABLE"}
    rows = [make_snapshot_row(n, companyname=name) for n, name in names.items()]
    source.add(
        "portfolio",
        [
            *rows,
            make_snapshot_row(5, **other_group),
            make_snapshot_row(6, next_fye_to_file="2020-12-31"),
        ],
    )
    source.add(
        "prompt_batches",
        [
            make_batch_request_row(1, 1),
            make_batch_request_row(1, 2),
            make_batch_request_row(2, 3),
            make_batch_request_row(2, 4),
            make_batch_request_row(3, 6),
        ],
    )
    source.add("prompt_batches", [make_batch_request_row(1, 5, **other_group)])
    replies = [
        make_priority_list_reply("NOBODY", "ZETA"),
        make_priority_list_reply("Acme", "COMPANY 6"),
        "{}",
    ]
    source.add(
        "batch_replies",
        [make_batch_reply_row(n, n, text) for n, text in enumerate(replies, 1)],
    )
    source.add("batch_replies", [make_batch_reply_row(4, 1, None, **other_group)])
    priority_df = model_priority_list(
        spark, source.path, Settings(list_length=1), output
    )
    assert collect_sorted_rows(
        priority_df, "company_id", "picked_by", "unanswered_batches"
    ) == [
        (3, "model", 0),
        (5, "rules", 1),
    ]
    published = collect_sorted_rows(read_response(spark, f"{output}/{RESPONSE_FILE}"))
    assert (
        published[0] == ("df_1", 1, "ACME", "1", "see Acme")
        and published[1][0] == "df_2"
    )


def test_rules_fill_priority_list_when_model_returns_too_few_entries(spark, source):
    source.add("portfolio", [make_snapshot_row(n) for n in range(10, 50)])
    source.add("prompt_batches", [make_batch_request_row(1, n) for n in range(10, 50)])
    ten_entry_reply = make_priority_list_reply(*[f"COMPANY {n}" for n in range(10, 20)])
    source.add("batch_replies", [make_batch_reply_row(1, 1, ten_entry_reply)])
    priority_df = model_priority_list(spark, source.path, Settings(list_length=20))
    assert collect_sorted_rows(priority_df, "priority", "company_id", "picked_by") == [
        (n - 9, n, "model" if n < 20 else "rules") for n in range(10, 30)
    ]


def test_arbitrarily_long_integers_are_parsed_without_precision_loss(spark, source):
    digits = "1234567890" * 4
    values = [
        digits[:39],
        f"-{digits * 50}",
        f'"\\"{digits}"',
        f"{digits}.5",
        f"0.{digits}",
    ]
    elements = ",".join(f'{{"priority": {value}}}' for value in values)
    texts = [
        f'{{"priority_list": [{elements}]}}',
        f'{{"priority_list": [{{{digits}: 1}}]}}',
    ]
    source.add("replies", [make_reply_row(n, text) for n, text in enumerate(texts)])
    actual = collect_sorted_rows(
        reply_entries(spark, source.path), "entry_no", "priority"
    )
    assert [text for _, text in actual] == [*values[:2], f'"{digits}', None, None]


@pytest.mark.parametrize(
    ("statuses", "succeeds"),
    [([429, 503, 200], True), ([401], False), ([500] * 3, False)],
)
def test_endpoint_retries_only_transient_errors(monkeypatch, statuses, succeeds):
    requests = []

    def fake_urlopen(request, timeout):
        requests.append(request)
        if (status := statuses[len(requests) - 1]) != 200:
            raise HTTPError(request.full_url, status, "made up", {}, None)
        return io.BytesIO(b'{"choices": [{"message": {"content": "hello"}}]}')

    monkeypatch.setattr(endpoint, "urlopen", fake_urlopen)
    monkeypatch.setenv("CHAT_KEY", "made-up-key")
    send = endpoint.ChatEndpoint(
        "https://chat.invalid/", "CHAT_KEY", attempts=3, first_pause_seconds=0
    )
    if succeeds:
        assert send({"model": "any"}) == "hello"
    else:
        with pytest.raises(HTTPError):
            send({"model": "any"})
    assert len(requests) == len(statuses)
    assert json.loads(requests[0].data) == {"model": "any"}
    assert requests[0].get_header("Authorization") == "Bearer made-up-key"


def test_invalid_replies_are_quarantined_with_raw_text(spark, source, output):
    texts = [
        '```json\n{"priority_list": [1]}\n```',
        "null",
        ' {"priority_list": []} Enjoy! ',
        None,
    ]
    source.add("replies", [make_reply_row(n, text) for n, text in enumerate(texts)] * 2)
    documents_df = reply_documents(spark, source.path, output)
    assert collect_sorted_rows(documents_df, "reply_id", "outcome", "entry_count") == [
        (0, "list", 1),
        (1, "other", None),
        (2, "invalid", None),
        (3, "invalid", None),
    ]
    invalid_df = spark.read.parquet(f"{output}/invalid")
    assert collect_sorted_rows(invalid_df, "reply_id", "reply") == [
        (2, texts[2]),
        (3, None),
    ]


def test_duplicate_json_keys_use_last_value(spark, source):
    texts = [
        '{"priority_list": [{}], "priority_list": "[{}]"}',
        '{"priority_list": 0, "priority_list": ["x", {"company_name": "A", "company_name": "B"}]}',
    ]
    source.add("replies", [make_reply_row(n, text) for n, text in enumerate(texts)])
    entries_df = reply_entries(spark, source.path)
    assert collect_sorted_rows(entries_df, "reply_id", "entry_no", "company_name") == [
        (1, 2, "B")
    ]


def test_each_run_is_written_as_one_json_document(spark, source, output):
    source.add(
        "replies",
        [
            make_reply_row(1, '"replaced"'),
            make_reply_row(2, '{\r\n  "note": "a\\n  b"\n}'),
            make_reply_row(3, "cut off {"),
            make_reply_row(4, "null", staff_grouping="ampoc 4"),
            make_reply_row(5, "oops", run_id=2),
        ],
    )
    reply_run_responses(spark, source.path, output=output)
    responses_dir = f"{output}/responses"
    lines = [
        line
        for file in Path(responses_dir).glob("part-*")
        for line in file.read_text().splitlines()
    ]
    assert sorted(
        (run["run_id"], run["response"]) for run in map(json.loads, lines)
    ) == [
        (1, {"df_1": {"note": "a\n  b"}, "df_4": None}),
        (2, {}),
    ]
