SELECT
    day,
    coalesce(COLUMNS([
        'companyname', 'uen', 'entity_code', 'staff_grouping', 'companystatus', 'tier',
        'accounting_client_status', 'accounting_software'
    ]), '0'),
    createdat, incorporation_date, last_filed_fye,
    coalesce(next_fye_to_file, '0') AS next_fye_to_file,
    if(NOT isnan(COLUMNS('invoice_amount_.*')), COLUMNS('invoice_amount_.*'), 0),
    coalesce(COLUMNS('receipts_in_inbox|doc_count|_bucke[tr]|_stock_|nd_cnt_active'), 0),
    coalesce(COLUMNS(['ptf_lead_name', 'a_tl_name']), '0'),
    incorp_l_6mos, dormant, adhoc, r_max_createdat, bsm_createdat, transactiondate, max_statement,
    sb_max_trans_dt, sb_max_recon_trans_dt, coalesce(recon_24h, 0) AS recon_24h, loaded_at
FROM (SELECT DISTINCT * FROM portfolio)
