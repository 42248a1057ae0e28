WITH counted AS (
    SELECT *
    FROM (SELECT DISTINCT company_id, loaded_at, day, backlog FROM $labelled_rows)
    QUALIFY day = max(day) OVER (PARTITION BY company_id ORDER BY loaded_at, day)
),
states AS (
    SELECT *, coalesce(last_value(
        CASE WHEN backlog >= 100 THEN true WHEN backlog < 50 THEN false END IGNORE NULLS
    ) OVER (
        PARTITION BY company_id ORDER BY loaded_at, day
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), false) AS was_open
    FROM counted
),
numbered AS (
    SELECT *, count(*) FILTER (NOT was_open) OVER (PARTITION BY company_id ORDER BY loaded_at, day)
        AS alert_no
    FROM states
    WHERE was_open OR backlog >= 100
)
SELECT
    company_id, alert_no, min(loaded_at) AS opened_at,
    min(loaded_at) FILTER (backlog < 50) AS closed_at, max(backlog) AS peak_backlog
FROM numbered
GROUP BY company_id, alert_no
