WITH moves AS (
    SELECT
        date_trunc('month', day)::DATE AS month_start, from_state, to_state,
        count(*) AS transitions, count(DISTINCT company_id) AS companies
    FROM $activity_steps
    GROUP BY ALL
)
SELECT *, transitions / sum(transitions) OVER (PARTITION BY month_start, from_state) AS share
FROM moves
