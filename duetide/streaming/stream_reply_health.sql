WITH timed AS (
    SELECT DISTINCT
        reply_id,
        date_trunc('hour', requested_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start,
        (epoch_us(received_at) - epoch_us(requested_at)) / 1e6 AS wait
    FROM replies
)
SELECT
    staff_grouping, hour_start, count(*) AS reply_count,
    count(*) FILTER (outcome = 'list') AS with_list,
    count(*) FILTER (outcome = 'other') AS other_json,
    count(*) FILTER (outcome = 'invalid') AS invalid,
    avg(wait) AS avg_wait_seconds, max(wait) AS max_wait_seconds
FROM $reply_documents
JOIN timed USING (reply_id)
GROUP BY staff_grouping, hour_start
