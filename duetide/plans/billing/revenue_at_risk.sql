WITH companies AS (
    SELECT
        entity_code, plan, active,
        EXISTS (
            FROM registry r
            WHERE r.companyid = d.company_id AND r.entitycode = d.entity_code
                AND is_core_client = 'Yes'
        ) AS core_client,
        if(NOT isnan(COLUMNS('invoice_amount_.*')), COLUMNS('invoice_amount_.*'), 0)
    FROM $company_days d
    WHERE is_today
)
SELECT
    entity_code, plan, core_client, count(*) AS companies,
    sum(invoice_amount_re) AS recurring,
    sum(invoice_amount_re_acc) AS recurring_accounting,
    sum(invoice_amount_ot) - sum(invoice_amount_ot_disc) AS one_time_net,
    sum(if(active, 0, invoice_amount_re)) AS at_risk,
    at_risk / nullif(recurring, 0) AS at_risk_share
FROM companies
GROUP BY entity_code, plan, core_client
