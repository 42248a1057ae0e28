WITH cells AS (
    FROM $company_days
    UNPIVOT INCLUDE NULLS (n FOR measure IN (COLUMNS('_bucke[tr]|receipts_in_inbox')))
),
totals AS (
    SELECT
        day, ptf_lead_name, measure, if(measure LIKE 'receipts%', 'inbox', 'age') AS family,
        coalesce(sum(n), 0)::BIGINT AS waiting, count(*) FILTER (n > 0) AS companies
    FROM cells
    GROUP BY day, ptf_lead_name, measure
)
SELECT
    *,
    waiting / nullif(sum(waiting) OVER (PARTITION BY day, ptf_lead_name, family), 0) AS family_share
FROM totals
