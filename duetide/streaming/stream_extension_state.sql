SELECT company AS company_id, count(*) AS live_extensions, max(updated_at) AS updated_at
FROM $subscription_upsert
WHERE type = 'corporate_secretary' AND internalname = 'extension_of_time_agm' AND NOT (
    original_status IN ('discontinued', 'inactive')
    OR company_status IN ('churn', 'archived', 'striked_off')
)
GROUP BY company
