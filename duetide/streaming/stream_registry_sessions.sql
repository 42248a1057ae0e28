WITH calls AS (
    SELECT *, epoch_us(modified_at) - lag(epoch_us(modified_at)) OVER record AS pause
    FROM (SELECT DISTINCT * FROM registry_events)
    WINDOW record AS (PARTITION BY companyid, entitycode ORDER BY modified_at, event_id)
),
numbered AS (
    SELECT *, count(*) FILTER (pause > 30 * 60 * 1e6) OVER record AS session
    FROM calls
    WINDOW record AS (PARTITION BY companyid, entitycode ORDER BY modified_at, event_id)
)
SELECT
    companyid, entitycode, min(modified_at) AS session_start, max(modified_at) AS session_end,
    count(*) AS event_count, count(*) FILTER (event_kind = 'delete') AS delete_count
FROM numbered
GROUP BY companyid, entitycode, session
