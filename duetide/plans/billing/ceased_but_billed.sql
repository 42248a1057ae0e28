WITH ceased AS (
    SELECT companyid AS company_id, (max(cessation_date) AT TIME ZONE 'UTC')::DATE AS ceased_on
    FROM registry
    GROUP BY companyid
    HAVING count(cessation_date) = count(*) AND ceased_on <= DATE '2025-04-28'
)
SELECT DISTINCT
    subscription_id, company_id, internalname, amount, ceased_on,
    DATE '2025-04-28' - ceased_on AS days_since, start_date > ceased_on AS started_after
FROM $flagged_terms
JOIN ceased USING (company_id)
WHERE is_running
