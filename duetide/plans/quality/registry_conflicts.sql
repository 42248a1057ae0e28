WITH cells AS (
    UNPIVOT (
        SELECT * REPLACE ((cessation_date AT TIME ZONE 'UTC')::DATE::VARCHAR AS cessation_date)
        FROM registry
    ) ON exemption, is_core_client, reason_exemption, cessation_date INTO NAME field VALUE text
),
counted AS (
    SELECT *, count(*) OVER (PARTITION BY companyid, entitycode, field, text) AS holders FROM cells
)
SELECT
    companyid, entitycode, field, count(*) AS records, count(DISTINCT text) AS distinct_values,
    first(text ORDER BY holders DESC, text) AS usual_value, max(holders) AS usual_records
FROM counted
GROUP BY companyid, entitycode, field
HAVING distinct_values > 1
