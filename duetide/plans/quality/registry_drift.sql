WITH calls AS (FROM $usable_registry_events),
replayed AS (FROM $registry_event_replay),
counted AS (
    FROM calls c
    WHERE NOT EXISTS (
        FROM calls d
        WHERE d.event_kind = 'delete' AND d.companyid = c.companyid AND d.entitycode = c.entitycode
            AND (d.modified_at, d.event_id) >= (c.modified_at, c.event_id)
    )
),
fields AS (
    SELECT DISTINCT
        companyid, entitycode,
        unnest(['exemption', 'is_core_client', 'reason_exemption', 'cessation_date']) AS field_name,
        unnest([s.exemption, s.is_core_client, s.reason_exemption, s.cessation_date::DATE::VARCHAR])
            AS registry_value,
        unnest([r.exemption, r.is_core_client, r.reason_exemption, r.cessation_date::VARCHAR])
            AS replayed_value
    FROM registry s JOIN replayed r USING (companyid, entitycode)
)
SELECT *, if(
    EXISTS (
        FROM counted c
        WHERE c.companyid = f.companyid AND c.entitycode = f.entitycode
            AND json_exists(c.changes, f.field_name)
    ),
    'differs', 'never_set'
) AS finding
FROM fields f
WHERE registry_value IS DISTINCT FROM replayed_value
UNION ALL BY NAME
SELECT companyid, entitycode, 'events_only' AS finding
FROM replayed ANTI JOIN registry USING (companyid, entitycode)
UNION ALL BY NAME
SELECT DISTINCT companyid, entitycode, if(event_id IS NULL, 'registry_only', 'deleted') AS finding
FROM registry ANTI JOIN replayed USING (companyid, entitycode)
LEFT JOIN calls USING (companyid, entitycode)
