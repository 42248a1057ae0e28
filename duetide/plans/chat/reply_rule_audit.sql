WITH named AS (FROM $keyed_entries),
due AS (
    SELECT
        day, staff_grouping, priority AS place,
        regexp_replace(lower(company_name), '[^\p{L}\p{Nd}]', '', 'g') AS name_key
    FROM $priority_backfill
),
lengths AS (SELECT day, staff_grouping, count(*) AS length FROM due GROUP BY ALL)
SELECT
    reply_id,
    count(DISTINCT entry_no) AS entries,
    coalesce(any_value(length), 0) AS expected,
    count(DISTINCT place) AS hits,
    count(*) FILTER (place = entry_no) AS same_place,
    count(entry_no) FILTER (place IS NULL) AS extras,
    hits / nullif(expected, 0) AS recall
FROM (SELECT reply_id, day, staff_grouping FROM $parsed_replies WHERE elements IS NOT NULL)
LEFT JOIN lengths USING (day, staff_grouping)
LEFT JOIN named USING (reply_id, day, staff_grouping)
LEFT JOIN due USING (day, staff_grouping, name_key)
GROUP BY reply_id
