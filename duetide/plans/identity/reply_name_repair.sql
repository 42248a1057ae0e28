WITH known AS (
    SELECT name_key AS b, min(company_id) AS company_id
    FROM $labelled_rows
    WHERE length(name_key) >= 8
    GROUP BY name_key
),
unknown AS (
    SELECT name_key AS a FROM $keyed_entries WHERE length(name_key) >= 8 EXCEPT SELECT b FROM known
),
-- DuckDB counts edits in bytes. Keys hold no capitals, so these can stand in for wide characters.
pairs AS (
    SELECT *, array_to_string(list_distinct(regexp_extract_all(a || b, '[^a-z0-9]')), '') AS wide
    FROM unknown
    JOIN known ON length(b) BETWEEN length(a) - 2 AND length(a) + 2
)
SELECT
    a AS name_key, b AS matched_key,
    levenshtein(
        translate(a, wide, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'),
        translate(b, wide, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
    )::INT AS distance,
    company_id
FROM pairs
WHERE distance <= 2
QUALIFY row_number() OVER (PARTITION BY a ORDER BY distance, b) = 1
