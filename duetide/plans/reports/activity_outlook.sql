WITH RECURSIVE chances AS MATERIALIZED (
    SELECT
        accountant, from_state, to_state,
        count(*) / sum(count(*)) OVER (PARTITION BY accountant, from_state) AS chance
    FROM $activity_steps
    GROUP BY accountant, from_state, to_state
),
spread AS (
    SELECT 0 AS step, accountant, breakdown AS state, count(*)::DOUBLE AS companies
    FROM $company_days
    WHERE is_today
    GROUP BY ALL
    UNION ALL
    SELECT step + 1, s.accountant, coalesce(to_state, state), sum(companies * coalesce(chance, 1))
    FROM spread s
    LEFT JOIN chances c ON c.accountant IS NOT DISTINCT FROM s.accountant AND from_state = state
    WHERE step < 60
    GROUP BY ALL
),
grid AS (
    SELECT DISTINCT accountant, unnest([
        'Active and up to date', 'Active not up to date', 'No Accounting Software',
        'With Accounting Software but no BT', 'Bank Transactin is Past 2 Months'
    ]) AS state
    FROM spread
)
SELECT
    g.accountant, g.state,
    coalesce(sum(companies) FILTER (step = 0), 0)::BIGINT AS companies_now,
    coalesce(sum(companies) FILTER (step = 60), 0) AS companies_expected
FROM grid g
LEFT JOIN spread s ON s.accountant IS NOT DISTINCT FROM g.accountant AND s.state = g.state
GROUP BY g.accountant, g.state
