WITH listed AS (
    SELECT
        *,
        day - (row_number() OVER (PARTITION BY staff_grouping, company_id ORDER BY day))::INT
            AS stay
    FROM $priority_backfill
),
today AS (
    SELECT *, count(*) OVER (PARTITION BY staff_grouping, company_id, stay ORDER BY day) AS streak
    FROM listed
),
yesterday AS (
    SELECT day + 1 AS day, staff_grouping, company_id, priority AS previous_priority FROM listed
)
SELECT
    day, staff_grouping, company_id, priority, previous_priority,
    CASE
        WHEN previous_priority IS NULL THEN 'entered'
        WHEN priority IS NULL THEN 'left'
        ELSE ['up', 'same', 'down'][2 + sign(priority - previous_priority)]
    END AS movement,
    coalesce(streak, 0) AS streak_days
FROM today
FULL JOIN yesterday USING (day, staff_grouping, company_id)
WHERE day IN (SELECT day FROM portfolio) AND day - 1 IN (SELECT day FROM portfolio)
