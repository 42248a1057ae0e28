WITH notices AS (
    SELECT *, try_cast(spelling AS DATE) AS cessation_date
    FROM (SELECT *, changes ->> 'cessation_date' AS spelling FROM $usable_registry_events)
    WHERE regexp_full_match(spelling, '\d{4}-\d\d-\d\d') AND spelling > '0001'
)
SELECT
    n.event_id AS notice_id, n.companyid AS company_id, cessation_date,
    count(DISTINCT c.event_id) AS cancellations, min(c.updated_at) AS first_cancelled_at
FROM notices n
LEFT JOIN subscription_events c
    ON c.company = n.companyid AND c.event_kind = 'upsert' AND c.original_status = 'discontinued'
    AND c.updated_at BETWEEN n.modified_at AND n.modified_at + INTERVAL 168 HOURS
WHERE cessation_date IS NOT NULL
GROUP BY ALL
