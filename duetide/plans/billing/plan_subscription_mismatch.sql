WITH companies AS (SELECT company_id, tier FROM $company_days WHERE is_today),
booked AS (
    SELECT company_id, lower(trim(unnest(string_split(tier, ',')), ' ')) AS service FROM companies
),
subscribed AS (
    SELECT company_id, lower(trim(internalname, ' ')) AS service
    FROM $flagged_terms
    JOIN companies USING (company_id)
    WHERE type = 'accounting' AND is_running
)
SELECT *, 'tier_only' AS side FROM (FROM booked EXCEPT FROM subscribed) WHERE service <> ''
UNION ALL
SELECT *, 'subscription_only' FROM (FROM subscribed EXCEPT FROM booked) WHERE service <> ''
