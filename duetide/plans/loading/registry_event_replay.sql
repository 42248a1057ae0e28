WITH calls AS (FROM $usable_registry_events),
records AS (
    SELECT
        companyid, entitycode, count(*) AS edits, max(modified_at) AS modified_at,
        list(changes ORDER BY modified_at, event_id) AS payloads
    FROM calls c
    WHERE NOT EXISTS (
        FROM calls d
        WHERE d.event_kind = 'delete' AND d.companyid = c.companyid AND d.entitycode = c.entitycode
            AND (d.modified_at, d.event_id) >= (c.modified_at, c.event_id)
    )
    GROUP BY companyid, entitycode
),
fields AS (
    SELECT *, [
        if(json_type(v) = 'VARCHAR', json_extract_string(v, '$'), NULL)
        FOR v IN [
            [json_extract(p, f) FOR p IN payloads IF json_exists(p, f)][-1]
            FOR f IN ['exemption', 'is_core_client', 'reason_exemption', 'cessation_date']
        ]
    ] AS texts
    FROM records
)
SELECT
    companyid, entitycode,
    texts[1] AS exemption, texts[2] AS is_core_client, texts[3] AS reason_exemption,
    CASE
        WHEN regexp_full_match(texts[4], '\d{4}-\d\d-\d\d') AND texts[4] > '0001'
            THEN try_cast(texts[4] AS DATE)
    END AS cessation_date,
    edits, modified_at
FROM fields
