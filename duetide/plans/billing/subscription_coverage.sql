WITH terms AS (
    SELECT DISTINCT
        subscription_id, company AS company_id, type, start_date,
        coalesce(end_date, DATE '2025-04-28') AS last_date
    FROM subscriptions
    WHERE start_date <= last_date
),
-- A period opens with a term whose eve no term covers.
openings AS (
    SELECT DISTINCT company_id, type, start_date AS covered_from
    FROM terms t
    WHERE NOT EXISTS (
        FROM terms o
        WHERE o.company_id = t.company_id AND o.type IS NOT DISTINCT FROM t.type
            AND t.start_date - 1 BETWEEN o.start_date AND o.last_date
    )
),
assigned AS (
    SELECT *, (
        SELECT max(covered_from) FROM openings o
        WHERE o.company_id = t.company_id AND o.type IS NOT DISTINCT FROM t.type
            AND o.covered_from <= t.start_date
    ) AS covered_from
    FROM terms t
)
SELECT
    company_id, type, covered_from, max(last_date) AS covered_to, count(*) AS terms,
    covered_from - 1 - lag(max(last_date)) OVER (
        PARTITION BY company_id, type ORDER BY covered_from
    ) AS lapse_days
FROM assigned
GROUP BY company_id, type, covered_from
