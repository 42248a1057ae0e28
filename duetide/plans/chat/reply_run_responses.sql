WITH frames AS (
    SELECT run_id, min(day) AS day, unnest(['df_1', 'df_2', 'df_3', 'df_4', 'df_5']) AS frame
    FROM replies
    GROUP BY run_id
),
answers AS (
    SELECT
        run_id, 'df_' || staff_grouping[7:] AS frame,
        regexp_replace(arg_max(document, reply_id), '[\r\n]\s*', '', 'g') AS answer
    FROM $parsed_replies
    WHERE document IS NOT NULL AND staff_grouping LIKE 'ampoc %'
    GROUP BY run_id, staff_grouping
)
SELECT
    run_id, day,
    coalesce(string_agg(frame, ',' ORDER BY frame) FILTER (answer IS NOT NULL), '') AS answered,
    coalesce(string_agg(frame, ',' ORDER BY frame) FILTER (answer IS NULL), '') AS skipped,
    concat('{', string_agg('"' || frame || '":' || answer, ',' ORDER BY frame), '}') AS response
FROM frames
LEFT JOIN answers USING (run_id, frame)
GROUP BY run_id, day
