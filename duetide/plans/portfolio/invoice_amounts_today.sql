SELECT
    day, companyid AS company_id, loaded_at, invoice_amount_re,
    invoice_amount_re_acc AS invoice_amount_re_nonacc, invoice_amount_ot, invoice_amount_ot_disc
FROM portfolio
WHERE day = DATE '2025-04-28'
UNION ALL
SELECT day, companyid, loaded_at, NULL, NULL, NULL, NULL
FROM portfolio
WHERE day <> DATE '2025-04-28'
