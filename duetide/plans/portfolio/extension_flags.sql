SELECT
    p.companyid AS company_id,
    count(DISTINCT subscription_id) AS live_extensions,
    count(subscription_id) > 0 AS has_extension
FROM portfolio p
LEFT JOIN $flagged_terms t ON t.company_id = p.companyid AND t.is_extension
WHERE day = DATE '2025-04-28'
GROUP BY p.companyid
