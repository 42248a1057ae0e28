WITH days AS (
    SELECT
        company_id, day, active, breakdown,
        company_accounting_status = 'Inscope' AND NOT active AS idle
    FROM $company_days
)
-- Idle days belong to one spell if the same day that is not idle follows them.
SELECT
    i.company_id, min(i.day) AS first_day, max(i.day) AS last_day, count(*) AS snapshots,
    arg_min(i.breakdown, i.day) AS reason,
    if(n.day IS NULL, 'open', if(n.active, 'reactivated', 'left_scope')) AS ending
FROM (FROM days WHERE idle) i
ASOF LEFT JOIN (FROM days WHERE NOT idle) n ON n.company_id = i.company_id AND i.day < n.day
GROUP BY i.company_id, n.day, n.active
