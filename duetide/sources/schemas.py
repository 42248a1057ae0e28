"""Declared schemas of the source tables."""

_SUBSCRIPTION_SCHEMA = {
    "subscription_id": "bigint",
    "company": "bigint",
    "type": "string",
    "original_status": "string",
    "company_status": "string",
    "internalname": "string",
    "start_date": "date",
    "end_date": "date",
    "amount": "decimal(12,2)",
    "renewal_of": "bigint",
    "updated_at": "timestamp",
}

_REPLY_SCHEMA = {
    "reply_id": "bigint",
    "run_id": "bigint",
    "day": "date",
    "staff_grouping": "string",
    "reply": "string",
    "requested_at": "timestamp",
    "received_at": "timestamp",
}

SCHEMAS: dict[str, dict[str, str]] = {
    # One row per company and day, plus retry duplicates and corrections with a later loaded_at.
    "portfolio": {
        "day": "date",
        "companyid": "bigint",
        "companyname": "string",
        "uen": "string",
        "entity_code": "string",
        "staff_grouping": "string",
        "companystatus": "string",
        "tier": "string",
        "accounting_client_status": "string",
        "accounting_software": "string",
        "createdat": "timestamp",
        "incorporation_date": "date",
        "last_filed_fye": "date",
        "next_fye_to_file": "string",
        "invoice_amount_re": "double",
        "invoice_amount_re_acc": "double",
        "invoice_amount_ot": "double",
        "invoice_amount_ot_disc": "double",
        "receipts_in_inbox_coding_engine": "bigint",
        "receipts_in_inbox_dext": "bigint",
        "receipts_in_inbox_hubdoc": "bigint",
        "doc_count": "bigint",
        "l_1_month_bucket": "bigint",
        "b_1_3_months_bucket": "bigint",
        "b_3_6_months_bucker": "bigint",
        "b_6_12_months_bucket": "bigint",
        "m_12_months_bucket": "bigint",
        "sb_stock_l_3mos": "bigint",
        "sb_stock_m_3mos": "bigint",
        "xero_stock_l_3mos": "bigint",
        "xero_stock_m_3mos": "bigint",
        "nd_cnt_active": "bigint",
        "ptf_lead_name": "string",
        "a_tl_name": "string",
        "incorp_l_6mos": "boolean",
        "dormant": "boolean",
        "adhoc": "boolean",
        "r_max_createdat": "timestamp",
        "bsm_createdat": "timestamp",
        "transactiondate": "timestamp",
        "max_statement": "timestamp",
        "sb_max_trans_dt": "timestamp",
        "sb_max_recon_trans_dt": "timestamp",
        "recon_24h": "bigint",
        "loaded_at": "timestamp",
    },
    # Client records: zero or more per company and entity.
    "registry": {
        "companyid": "bigint",
        "entitycode": "string",
        "exemption": "string",
        "is_core_client": "string",
        "reason_exemption": "string",
        "cessation_date": "timestamp",
    },
    # Each row is one billed term of one service.
    "subscriptions": _SUBSCRIPTION_SCHEMA,
    # Raw chat-model replies, normally one per run and staff group.
    "replies": _REPLY_SCHEMA,
    # Maps companies to the chat-model prompt batch they were sent in, per run and staff group.
    "prompt_batches": {
        "run_id": "bigint",
        "day": "date",
        "staff_grouping": "string",
        "batch_no": "bigint",
        "companyid": "bigint",
    },
    # One row per request attempt for a prompt batch. A retry has a higher reply_id.
    "batch_replies": {**_REPLY_SCHEMA, "batch_no": "bigint"},
    # Named versions of the prompt template.
    "prompt_configs": {"config_name": "string", "config_json": "string"},
    # Webhook events containing only the changed fields of a client record.
    "registry_events": {
        "event_id": "bigint",
        "event_kind": "string",
        "companyid": "bigint",
        "entitycode": "string",
        "payload": "string",
        "modified_at": "timestamp",
        "received_at": "timestamp",
    },
    # Change feed: each event contains the full post-image of the subscription term.
    "subscription_events": {
        "event_id": "bigint",
        "event_kind": "string",
        **_SUBSCRIPTION_SCHEMA,
        "received_at": "timestamp",
    },
}


def ddl(table: str) -> str:
    """Return the table's declared schema as a DDL string."""
    return ", ".join(
        f"{column} {data_type}" for column, data_type in SCHEMAS[table].items()
    )
