SELECT
    staff_grouping, companyname, p.companyid,
    coalesce(exemption, 'No') AS exemption, reason_exemption,
    coalesce(is_core_client, 'No') AS is_core_client,
    entity_code, p.uen, companystatus AS status, plan, accounting_client_status,
    createdat, incorporation_date, last_filed_fye, next_fye_to_file,
    invoice_amount_re, invoice_amount_re_acc AS invoice_amount_re_nonacc,
    invoice_amount_ot, invoice_amount_ot_disc,
    receipts_in_inbox_coding_engine, receipts_in_inbox_dext, receipts_in_inbox_hubdoc, doc_count,
    l_1_month_bucket, b_1_3_months_bucket, b_3_6_months_bucker, b_6_12_months_bucket,
    m_12_months_bucket,
    sb_stock_l_3mos, xero_stock_l_3mos, nd,
    (cessation_date AT TIME ZONE 'UTC')::DATE AS cessation_date,
    ptf_lead_name, accountant, accounting_clients_software, company_accounting_status,
    accounting_software, r_max_createdat, bsm_createdat, transactiondate, max_statement,
    sb_max_trans_dt, sb_stock_m_3mos, xero_stock_m_3mos,
    r_max_createdat AS latest_created_receipt_creation_dt,
    bsm_createdat AS latest_bank_statement_bsm_creation_dt,
    sb_max_trans_dt AS latest_bank_transaction_sb_transaction_dt,
    sb_max_recon_trans_dt AS latest_reconciliation_sb_transaction_dt,
    transactiondate AS latest_bank_transaction_xero_account_transaction,
    max_statement AS latest_bank_transaction_xero_ui_path,
    (SELECT max(h.day) FROM portfolio h WHERE h.uen = p.uen AND h.recon_24h > 0)
        AS latest_reconciliation_date_xero_xero_client,
    active_or_not, active_category_breakdown, not_active_category_breakdown
FROM $labelled_rows p
LEFT JOIN registry r ON r.companyid = p.company_id AND r.entitycode = p.entity_code
WHERE is_today AND is_served
