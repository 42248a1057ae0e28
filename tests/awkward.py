"""Generate small source tables full of edge cases and malformed data.

All data is synthetic, including the names, the chat replies and the malformed JSON.
Values are sampled from short lists so that ties, duplicate keys and boundary cases are frequent.
"""

import json
import random
from datetime import date, timedelta
from decimal import Decimal

from duetide.functions import labels
from duetide.sources.schemas import SCHEMAS
from tests.support import SourceDirectory, make_timestamp, day

COMPANIES = range(1, 61)
DAYS = [-125, -124, -70, -56, -42, *range(-30, -15), *range(-8, 2)]
GROUPS = ["ampoc 1"] * 8 + ["ampoc 2", "ampoc 2", "ampoc 5", "AMPOC 1", "ampoc 6", None]
ENTITIES = ["FIRM_SG"] * 8 + ["FIRM_HK", "firm_sg"]
NAMES = [
    "HARBOUR FOODS PTE. LTD.",
    "harbour foods pte ltd",
    "HARBOR FOODS PTE. LTD.",
    "HARBOUR GOOD PTE. LTD.",
    "CAFÉ 岚栖 TRADING",
    "CAFE 岚 TRADING",
    '#1 "QUOTED", SONS \\ CO',
    " TWO\r\nLINES 🌿 LIMITED ",
    "{today_date} {{BRACES}}",
    "LONG " * 80,
    "LONG " * 79 + "LUNG",
    "SHORT",
    "...",
    "",
    None,
]
MISSPELLED_NAMES = ["HARBOUR FODS PTE LTD", "CAFÉ 栖 TRADINGS"]
YEAR_ENDS = [
    *[
        "2024-08-27",
        "2024-08-28",
        "2024-08-31",
        "2024-10-28",
        "2024-10-31",
        "2025-06-30",
    ]
    * 3,
    *[
        "2023-08-31",
        "2024-02-30",
        "2024-1-5",
        " 2024-12-31",
        "2024-12-31\n",
        "0000-01-01",
    ],
    *["2024-12-31T00:00", "31/12/2024", "TBC", "", None],
]
STATUSES = ["live"] * 10 + [
    "Live",
    "draft",
    "Draft",
    "Churn_Requested",
    "strikng_off",
    " ",
    None,
]
SOFTWARE = [
    *labels.SOFTWARE_NAMES,
    "firmbooks",
    "Firmbooks",
    "No Software Matched",
    "xero ",
    None,
]
TIERS = [*labels.PLAN_OF_TIER, "Accounting-Payroll , accounting-payroll,", "", None]
COUNTS = [None, None, 0, 0, 1, 3, 3, 49, 50, 100, -2]
AMOUNTS = [None, float("nan"), 0.0, -12.5, 40.0, 99.25]
PRICES = [None, Decimal("0.00"), Decimal("-5.10"), Decimal("9999999999.99")]
TERM_STATUSES = ["active"] * 4 + ["discontinued", "inactive", "Inactive", None]

PROMPT_CONFIG = {
    "json_format": {"priority_list": [{"company_name": "", "priority": ""}]},
    "static_prompts": "{today_date}: {{answer}} as {json_format}\n{csv_data}End of {today_date}.",
}


def tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every table, in random order and with some duplicates."""
    rng = random.Random(seed)
    rows_by_table = {
        "portfolio": [
            row for company_id in COMPANIES for row in _history(rng, company_id)
        ],
        "registry": [_random_registry_record(rng) for _ in range(70)],
        "subscriptions": [
            _random_subscription(rng, subscription_id)
            for subscription_id in range(1, 300)
        ],
        "subscription_events": [
            _random_subscription_event(rng, event_id) for event_id in range(1, 400)
        ],
        "registry_events": [
            _random_webhook(rng, event_id) for event_id in range(1, 500)
        ],
        "replies": [_random_reply(rng, reply_id) for reply_id in range(1, 150)],
    }
    for rows in rows_by_table.values():
        rows += rng.choices(rows, k=len(rows) // 8)
        rng.shuffle(rows)
    config = {"config_name": "default", "config_json": json.dumps(PROMPT_CONFIG)}
    return rows_by_table | {"prompt_configs": [config]} | _random_chat_log(rng)


def fill(source: SourceDirectory, seed: int, num_files: int = 3) -> None:
    for table, rows in tables(seed).items():
        for file_index in range(num_files):
            source.add(table, rows[file_index::num_files])


def _random_company_id(rng: random.Random) -> int:
    """Sample a skewed ID: a third are company 1, and a few are not in the portfolio."""
    return 1 if rng.random() < 1 / 3 else rng.randint(1, len(COMPANIES) + 5)


def _random_portfolio_values(rng: random.Random, company_id: int) -> dict:
    values_by_type = {
        "bigint": COUNTS,
        "double": AMOUNTS,
        "boolean": [False] * 7 + [True, None],
        "timestamp": [
            None,
            None,
            make_timestamp(-59),
            make_timestamp(-59, microseconds=-1),
            make_timestamp(-200),
            make_timestamp(-1, hours=23),
        ],
        "date": [None, date(2022, 8, 31), date(2023, 8, 31), date(2024, 6, 30)],
        "string": ["Ana", "Ana", "ana ", "Bo", "", None],
    }
    return {
        column: rng.choice(values_by_type[dtype])
        for column, dtype in SCHEMAS["portfolio"].items()
    } | {
        "companyid": company_id,
        "companyname": rng.choice([*NAMES, *[f"FIRM NUMBER {company_id * 7919}"] * 15]),
        "uen": rng.choice(
            [f"U{company_id}"] * 9 + [f"u-{company_id + 1}", "PENDING", "", None]
        ),
        "entity_code": rng.choice(ENTITIES),
        "staff_grouping": rng.choice(GROUPS),
        "companystatus": rng.choice(STATUSES),
        "tier": rng.choice(TIERS),
        "accounting_software": rng.choice(SOFTWARE),
        "next_fye_to_file": rng.choice(YEAR_ENDS),
    }


def _history(rng: random.Random, company_id: int) -> list[dict]:
    """Generate a company's snapshots with drifting values, gaps, late arrivals and corrections."""
    rows = []
    values = _random_portfolio_values(rng, company_id)
    for offset in DAYS[rng.choice([0, 0, 2, 5, 15]) :]:
        for version in range(rng.choice([0, 1, 1, 1, 1, 1, 1, 2, 3])):
            change_rate = 0.2 if version else 0.02
            new_values = _random_portfolio_values(rng, company_id)
            values = values | {
                column: new_values[column]
                for column in new_values
                if rng.random() < change_rate
            }
            loaded_at = make_timestamp(
                offset + rng.choice([0, 0, 0, 0, 1, 3]), hours=version
            )
            rows.append(values | {"day": day(offset), "loaded_at": loaded_at})
    return rows


def _random_registry_record(rng: random.Random) -> dict:
    flag_values = ["Yes", "No", "yes", "", None]
    return {
        "companyid": _random_company_id(rng),
        "entitycode": rng.choice(ENTITIES),
        "exemption": rng.choice(flag_values),
        "is_core_client": rng.choice(flag_values),
        "reason_exemption": rng.choice(NAMES),
        "cessation_date": rng.choice(
            [
                None,
                make_timestamp(-30),
                make_timestamp(-9),
                make_timestamp(1, microseconds=-1),
                make_timestamp(1),
            ]
        ),
    }


def _random_subscription(rng: random.Random, subscription_id: int) -> dict:
    start_date = day(rng.randint(-20, 1))
    return {
        "subscription_id": subscription_id,
        "company": _random_company_id(rng),
        "type": rng.choice(["corporate_secretary"] * 3 + ["accounting"] * 2 + [None]),
        "original_status": rng.choice(TERM_STATUSES),
        "company_status": rng.choice(
            ["live"] * 8 + ["churn", "archived", "striked_off", None]
        ),
        "internalname": rng.choice(
            ["extension_of_time_agm"] * 4
            + [" Accounting-Payroll", "accounting-premium", " ", None]
        ),
        "start_date": rng.choice([start_date] * 9 + [None]),
        "end_date": rng.choice(
            [None, *[start_date + timedelta(n) for n in (-1, 0, 0, 1, 2, 9)]]
        ),
        "amount": rng.choice(PRICES),
        "renewal_of": rng.choice(
            [subscription_id - 1] * 15
            + [None, subscription_id, 999, rng.randint(1, 299)]
        ),
        "updated_at": make_timestamp(
            rng.choice([-14, -7, 0]), microseconds=rng.choice([-1, 0, 0, 1])
        ),
    }


def _random_subscription_event(rng: random.Random, event_id: int) -> dict:
    envelope = {
        "event_id": event_id,
        "event_kind": _random_event_kind(rng),
        "received_at": make_timestamp(-event_id),
    }
    return envelope | _random_subscription(rng, rng.randint(1, 320))


def _random_event_kind(rng: random.Random) -> str | None:
    return rng.choice(["upsert"] * 9 + ["delete", "delete", "UPSERT", None])


def _random_webhook(rng: random.Random, event_id: int) -> dict:
    values = ["Yes", "", "2025-05-31", "2025-05-31", "2025-02-29", None]
    values += [7, True, {"exemption": "Yes"}]
    fields = [
        "exemption",
        "is_core_client",
        "reason_exemption",
        "cessation_date",
        "Exemption",
    ]
    changed_fields = rng.sample(fields, rng.randint(0, 3))
    payload = json.dumps({field: rng.choice(values) for field in changed_fields})
    invalid_payloads = [
        payload[:-1],
        payload + " ok",
        f"[{payload}]",
        payload.replace('"', "'"),
        "null",
    ]
    minutes = rng.choice([0, 0, 30, 60, 61, 95, 24 * 60 - 1])
    return {
        "event_id": event_id,
        "event_kind": _random_event_kind(rng),
        "companyid": _random_company_id(rng),
        "entitycode": rng.choice(ENTITIES),
        "payload": rng.choice(
            [payload] * 14 + [f" {payload}\n", *invalid_payloads, None]
        ),
        "modified_at": make_timestamp(rng.choice([-21, -14, -7, 0]), minutes=minutes),
        "received_at": make_timestamp(-event_id),
    }


def _random_reply(rng: random.Random, reply_id: int) -> dict:
    def random_element() -> object:
        entry = {
            "company_name": rng.choice([*NAMES, *MISSPELLED_NAMES, 12]),
            "priority": rng.choice(["1", 2, -3, 10**25, 1.5, 2.0, True, None, ["1"]]),
            rng.choice(["priority_reason", "Priority_Reason"]): ' Due "soon"\n',
        }
        return rng.choice([entry] * 9 + [None, '{"company_name": "X"}', [entry], {}])

    elements = [random_element() for _ in range(rng.choice([0, 3, 10, 14]))]
    payloads = [{"priority_list": elements}] * 8
    payloads += [elements, {"Priority_List": []}, {"priority_list": "[]"}, None]
    text = json.dumps(
        rng.choice(payloads),
        indent=rng.choice([None, 2]),
        ensure_ascii=reply_id % 2 == 0,
    )
    parseable_replies = [
        f"```json\n{text}\n```",
        f"\xa0```{text}",
        f"{text}\N{EM SPACE}```\n",
        text,
        text,
    ]
    malformed_replies = [
        f"```JSON\n{text}```",
        f"{text} Enjoy!",
        f"{text},1",
        text[:-1],
        f"{text[:-1]},}}",
    ]
    return {
        "reply_id": reply_id,
        "run_id": rng.randint(1, 40),
        "day": day(rng.choice([0, 0, -1, -9])),
        "staff_grouping": rng.choice(GROUPS[:-1]),
        "reply": rng.choice(parseable_replies * 3 + [*malformed_replies, "", None]),
        "requested_at": make_timestamp(
            hours=rng.randint(0, 2), microseconds=rng.choice([-1, 0])
        ),
        "received_at": make_timestamp(hours=1, seconds=rng.choice([0, 1.5, 7200])),
    }


def _random_chat_log(rng: random.Random) -> dict[str, list[dict]]:
    def random_batch_key() -> dict:
        return {
            "run_id": rng.randint(1, 3),
            "day": day(rng.choice([0, -1])),
            "staff_grouping": rng.choice(GROUPS[:-1]),
            "batch_no": rng.randint(1, 4),
        }

    batch_members = [
        random_batch_key() | {"companyid": _random_company_id(rng)} for _ in range(200)
    ]
    replies = [
        _random_reply(rng, reply_id)
        | random_batch_key()
        | rng.choice([{}] * 9 + [{"reply": "```{\n}"}])
        for reply_id in range(1, 120)
    ]
    return {
        "prompt_batches": batch_members + batch_members[:20],
        "batch_replies": replies + replies[:20],
    }
