-- Today's name keys, each with itself and with every later one within two edits.
WITH names AS (
    SELECT name_key, list(company_id) AS ids
    FROM $company_days
    WHERE is_today AND length(name_key) >= 8
    GROUP BY name_key
),
-- DuckDB counts edits in bytes. Keys hold no capitals, so these can stand in for wide characters.
pairs AS (
    SELECT
        x.name_key AS a, y.name_key AS b, x.ids AS ids_a, y.ids AS ids_b,
        array_to_string(list_distinct(regexp_extract_all(a || b, '[^a-z0-9]')), '') AS wide
    FROM names x
    JOIN names y ON x.name_key <= y.name_key AND abs(length(x.name_key) - length(y.name_key)) <= 2
)
SELECT *, levenshtein(
    translate(a, wide, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'),
    translate(b, wide, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
)::INT AS distance
FROM pairs
WHERE distance <= 2
