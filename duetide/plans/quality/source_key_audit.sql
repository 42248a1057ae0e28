WITH today AS (SELECT companyid, entity_code FROM portfolio WHERE day = DATE '2025-04-28'),
extensions AS (SELECT company FROM $flagged_terms WHERE is_extension),
joined AS (
    SELECT t.companyid
    FROM today t
    LEFT JOIN registry r ON r.companyid = t.companyid AND r.entitycode = t.entity_code
    LEFT JOIN extensions e ON e.company = t.companyid
),
counted AS (
    SELECT
        id AS company_id,
        (SELECT count(*) FROM today WHERE companyid = id) AS snapshot_rows,
        (SELECT count(*) FROM registry WHERE companyid = id) AS registry_rows,
        (SELECT count(*) FROM subscriptions WHERE company = id) AS subscription_rows,
        (SELECT count(*) FROM extensions WHERE company = id) AS extension_rows,
        (SELECT count(*) FROM joined WHERE companyid = id) AS joined_rows
    FROM (
        SELECT companyid AS id FROM today
        UNION SELECT companyid FROM registry
        UNION SELECT company FROM subscriptions
    )
)
SELECT *, CASE
    WHEN snapshot_rows = 0 THEN 'not_in_snapshot'
    WHEN joined_rows > snapshot_rows THEN 'fans_out'
    WHEN snapshot_rows > 1 THEN 'repeated'
    ELSE 'ok'
END AS finding
FROM counted
