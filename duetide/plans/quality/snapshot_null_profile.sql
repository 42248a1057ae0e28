WITH cells AS (
    UNPIVOT (
        SELECT day, {
            'kind': typeof(COLUMNS(* EXCLUDE (day))), 'text': COLUMNS(* EXCLUDE (day))::VARCHAR
        }
        FROM portfolio
    ) ON COLUMNS(* EXCLUDE (day)) INTO NAME column_name VALUE cell
)
SELECT
    day, column_name, count(*) AS row_count,
    count(*) FILTER (cell.text IS NULL OR cell.kind = 'DOUBLE' AND cell.text LIKE '%nan')
        AS null_count,
    count(*) FILTER (regexp_full_match(cell.text, ' *')) AS blank_count,
    count(*) FILTER (cell.kind IN ('BIGINT', 'DOUBLE') AND try_cast(cell.text AS DOUBLE) = 0)
        AS zero_count,
    null_count / row_count AS null_share
FROM cells
GROUP BY day, column_name
