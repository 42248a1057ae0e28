WITH elements AS (
    SELECT *, generate_subscripts(elements, 1) AS entry_no, unnest(elements) AS element
    FROM $parsed_replies
),
entries AS (
    SELECT *, [
        CASE
            WHEN regexp_matches(json_extract(element, m), '\A("|-?\d+\z)')
                THEN json_extract_string(element, m)
        END
        FOR m IN ['company_name', 'priority', 'priority_reason']
    ] AS members
    FROM elements
    WHERE json_type(element) = 'OBJECT'
)
SELECT
    reply_id, entry_no, run_id, day, staff_grouping,
    members[1] AS company_name, members[2] AS priority, members[3] AS priority_reason
FROM entries
