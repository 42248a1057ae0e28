SELECT
    p.staff_grouping, p.companyname AS company_name, p.company_id, p.uen, p.plan,
    p.next_fye_to_file, p.accountant, p.accounting_clients_software,
    p.r_max_createdat AS latest_created_receipt_date,
    p.bsm_createdat AS latest_bank_statement_bsm_date,
    p.sb_stock_l_3mos + p.sb_stock_m_3mos AS unreconciled_statements_firmbooks,
    p.xero_stock_l_3mos + p.xero_stock_m_3mos AS unreconciled_statements_xero,
    t.internalname AS eot_extension
FROM $labelled_rows p
LEFT JOIN registry r ON r.companyid = p.company_id AND r.entitycode = p.entity_code
LEFT JOIN $flagged_terms t ON t.company_id = p.company_id AND t.is_extension
WHERE p.is_today AND p.is_served
