WITH due AS (
    SELECT *, date_trunc('month', deadline)::DATE AS month_start
    FROM $company_days
    WHERE is_today AND is_served AND deadline >= day
),
months AS (
    SELECT
        staff_grouping,
        unnest(generate_series(DATE '2025-04-01', max(month_start), INTERVAL 1 MONTH))::DATE
            AS month_start
    FROM due
    GROUP BY staff_grouping
)
SELECT
    staff_grouping, month_start,
    count(*) FILTER (plan = 'Monthly') AS monthly_due,
    count(*) FILTER (plan = 'Yearly') AS yearly_due,
    count(*) FILTER (plan = 'Both Monthly and Yearly') AS both_due,
    count(*) FILTER (plan = 'None') AS none_due,
    coalesce(sum(backlog), 0)::BIGINT AS backlog,
    (sum(count(company_id)) OVER (PARTITION BY staff_grouping ORDER BY month_start))::BIGINT
        AS due_so_far
FROM months
LEFT JOIN due USING (staff_grouping, month_start)
GROUP BY staff_grouping, month_start
