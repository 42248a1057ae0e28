WITH matched AS (
    SELECT
        e.reply_id, e.entry_no, e.company_name, p.company_id AS bearer,
        if(p.entity_code = 'FIRM_SG' AND p.staff_grouping = e.staff_grouping, p.company_id, NULL)
            AS candidate
    FROM $keyed_entries e
    LEFT JOIN $labelled_rows p USING (day, name_key)
)
SELECT
    reply_id, entry_no, company_name, count(DISTINCT candidate) AS candidates,
    CASE
        WHEN candidates = 1 THEN 'unique'
        WHEN candidates > 1 THEN 'ambiguous'
        WHEN count(bearer) > 0 THEN 'elsewhere'
        ELSE 'unknown'
    END AS outcome,
    if(candidates = 1, min(candidate), NULL) AS company_id
FROM matched
GROUP BY reply_id, entry_no, company_name
