WITH fees AS (
    SELECT
        company_id, entity_code, date_trunc('month', day)::DATE AS month_start,
        arg_max(if(NOT isnan(invoice_amount_re), invoice_amount_re, 0), day) AS fee
    FROM $company_days
    GROUP BY ALL
),
grid AS (
    SELECT DISTINCT company_id, entity_code, unnest((
        SELECT generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH) FROM fees
    ))::DATE AS month_start
    FROM fees
),
changes AS (
    SELECT
        entity_code, month_start, coalesce(fee, 0) AS new,
        lag(coalesce(fee, 0)) OVER (PARTITION BY company_id, entity_code ORDER BY month_start)
            AS old
    FROM grid
    LEFT JOIN fees USING (company_id, entity_code, month_start)
)
SELECT
    entity_code, month_start, sum(old) AS opening,
    sum(if(old = 0, new, 0)) AS gained,
    sum(if(old <> 0 AND new = 0, -old, 0)) AS lost,
    sum(if(old <> 0 AND new <> 0, greatest(new - old, 0), 0)) AS expansion,
    sum(if(old <> 0 AND new <> 0, least(new - old, 0), 0)) AS contraction,
    sum(new) AS closing
FROM changes
WHERE old IS NOT NULL
GROUP BY entity_code, month_start
