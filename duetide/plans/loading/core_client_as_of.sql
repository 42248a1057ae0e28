SELECT
    company_id, day, entity_code, event_id,
    if(json_type(changes, 'is_core_client') = 'VARCHAR', changes ->> 'is_core_client', 'No')
        AS is_core_client
FROM $company_days d
LEFT JOIN (
    FROM $usable_registry_events
    WHERE event_kind = 'delete' OR json_exists(changes, 'is_core_client')
) e ON e.companyid = d.company_id AND e.entitycode = d.entity_code
    AND e.modified_at AT TIME ZONE 'UTC' < d.day
QUALIFY row_number() OVER (
    PARTITION BY company_id, day ORDER BY modified_at DESC, event_id DESC
) = 1
