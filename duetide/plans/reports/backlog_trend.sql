WITH daily AS (
    SELECT
        accountant, day, sum(backlog)::BIGINT AS backlog,
        coalesce(sum(recon_24h), 0)::BIGINT AS reconciled
    FROM $company_days
    GROUP BY accountant, day
)
SELECT
    d.*, avg(w.backlog) AS backlog_avg_7d, sum(w.reconciled)::BIGINT AS reconciled_7d,
    any_value(d.backlog - e.backlog) AS change_7d
FROM daily d
JOIN daily w ON w.accountant IS NOT DISTINCT FROM d.accountant AND d.day - w.day BETWEEN 0 AND 6
LEFT JOIN daily e ON e.accountant IS NOT DISTINCT FROM d.accountant AND e.day = d.day - 7
GROUP BY ALL
