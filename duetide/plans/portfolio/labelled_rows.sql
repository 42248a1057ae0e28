-- Every raw snapshot row with its labels and derived measures.
WITH scoped AS (
    SELECT
        *,
        companyid AS company_id,
        a_tl_name AS accountant,
        CASE
            WHEN tier = 'accounting-annual-filling' THEN 'Yearly'
            WHEN tier IN ('accounting-payroll', 'accounting-premium') THEN 'Monthly'
            WHEN tier IN (
                'accounting-annual-filling,accounting-payroll',
                'accounting-payroll,accounting-annual-filling'
            ) THEN 'Both Monthly and Yearly'
            ELSE 'None'
        END AS plan,
        MAP {
            'firmbooks': 'Firmbooks',
            'xero (client)': 'Xero Client',
            'xero': 'Xero',
            'xero (firm)': 'Xero',
            'no software matched': 'No Software'
        }[coalesce(accounting_software, 'no software matched')] AS accounting_clients_software,
        if(nd_cnt_active > 0, 'Yes', 'No') AS nd,
        CASE
            WHEN incorp_l_6mos AND companystatus = 'live'
                THEN 'Recently Incorporated (3 Months ago)'
            -- Statuses on the way in.
            WHEN companystatus IN (
                'processing_incorp_transfer', 'live_post_incorporation',
                'paid_and_awaiting_company_detail', 'draft', 'processing_by_firm',
                'processing_by_companies_house', 'referred_to_acra', 'paid_and_incomplete'
            ) THEN 'Not Incorp / Pending Transfer'
            WHEN dormant OR adhoc THEN 'Adhoc (One Time) + Dormant'
            -- Statuses on the way out.
            WHEN lower(companystatus) IN (
                'striking_off_requested', 'strikng_off', 'churn_requested', 'churn_process'
            ) THEN 'SO + Churned'
            ELSE 'Inscope'
        END AS company_accounting_status,
        (day - INTERVAL 2 MONTH)::DATE AS recent_from,
        -- What the ledger in use knows; null for a ledger that the firm does not run.
        CASE
            WHEN accounting_software = 'firmbooks'
                THEN {'bank_data': [sb_max_trans_dt], 'old_stock': sb_stock_m_3mos}
            WHEN accounting_software IN ('xero', 'xero (firm)')
                THEN {'bank_data': [transactiondate, max_statement], 'old_stock': xero_stock_m_3mos}
        END AS ledger,
        CASE
            WHEN regexp_full_match(next_fye_to_file, '\d{4}-\d\d-\d\d')
                AND next_fye_to_file > '0001' THEN try_cast(next_fye_to_file AS DATE)
        END AS year_end,
        coalesce(
            list_sum([sb_stock_l_3mos, sb_stock_m_3mos, xero_stock_l_3mos, xero_stock_m_3mos]), 0
        )::BIGINT AS backlog,
        nullif(regexp_replace(lower(companyname), '[^\p{L}\p{Nd}]', '', 'g'), '') AS name_key
    FROM portfolio
),
judged AS (
    SELECT
        *,
        (list_max(ledger.bank_data) AT TIME ZONE 'UTC')::DATE >= recent_from AS recent_bank_data,
        (list_max([r_max_createdat, bsm_createdat]) AT TIME ZONE 'UTC')::DATE >= recent_from
            AS recent_upload,
        (
            company_accounting_status = 'Inscope'
            AND ledger IS NOT NULL
            AND (recent_bank_data OR recent_upload)
        ) IS TRUE AS active
    FROM scoped
)
SELECT
    * EXCLUDE (ledger),
    if(active, 'Active', 'Not Active') AS active_or_not,
    CASE
        WHEN active THEN if(
            recent_bank_data AND coalesce(ledger.old_stock, 0) = 0,
            'Active and up to date',
            'Active not up to date'
        )
        WHEN coalesce(lower(accounting_software) = 'no software matched', true)
            THEN 'No Accounting Software'
        WHEN (lower(accounting_software) = 'firmbooks' AND sb_max_trans_dt IS NULL)
            OR (accounting_clients_software = 'Xero' AND transactiondate IS NULL)
            THEN 'With Accounting Software but no BT'
        ELSE 'Bank Transactin is Past 2 Months'
    END AS breakdown,
    if(active, breakdown, NULL) AS active_category_breakdown,
    if(active, NULL, breakdown) AS not_active_category_breakdown,
    (year_end + INTERVAL 6 MONTH)::DATE AS plain_deadline,
    (plain_deadline + INTERVAL 2 MONTH)::DATE AS deadline,
    day = DATE '2025-04-28' AS is_today,
    entity_code = 'FIRM_SG'
        AND staff_grouping IN ('ampoc 1', 'ampoc 2', 'ampoc 3', 'ampoc 4', 'ampoc 5') AS is_served
FROM judged
