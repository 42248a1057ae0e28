-- Each reply once, unfenced, with its list if it is valid JSON that has one.
WITH unfenced AS (
    SELECT DISTINCT *, regexp_replace(
        regexp_replace(
            regexp_replace(reply, '\A[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+\z', '', 'g'),
            '\A```(json)?|```\z', '', 'g'
        ),
        '\A[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+\z', '', 'g'
    ) AS cleaned
    FROM replies
),
checked AS (
    -- DuckDB also accepts trailing commas, NaN and Infinity, which are not standard JSON.
    SELECT *, CASE
        WHEN json_valid(cleaned) AND NOT regexp_matches(
            regexp_replace(cleaned, '"([^"\\]|\\.)*"', '0', 'g'), '(?i),\s*[\]}]|nan|inf'
        ) THEN cleaned
    END AS document
    FROM unfenced
)
SELECT *, CASE
    WHEN json_type(document, '$.priority_list') = 'ARRAY'
        THEN json_extract(document, '$.priority_list[*]')
END AS elements
FROM checked
