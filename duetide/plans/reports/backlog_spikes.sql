SELECT
    company_id, day, backlog,
    median(backlog) OVER history AS usual_backlog, count(*) OVER history AS history_days
FROM $company_days
WINDOW history AS (
    PARTITION BY company_id ORDER BY day
    RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
)
QUALIFY history_days >= 14 AND backlog >= 3 * usual_backlog + 20
