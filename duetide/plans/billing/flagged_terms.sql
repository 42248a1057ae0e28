-- Every subscriptions row with the tests that jobs apply to it.
SELECT
    *,
    company AS company_id,
    NOT (
        original_status IN ('discontinued', 'inactive')
        OR company_status IN ('churn', 'archived', 'striked_off')
    ) AS is_live,
    is_live AND type = 'corporate_secretary' AND internalname = 'extension_of_time_agm'
        AS is_extension,
    is_live AND DATE '2025-04-28' BETWEEN start_date AND coalesce(end_date, DATE '2025-04-28')
        AS is_running
FROM subscriptions
