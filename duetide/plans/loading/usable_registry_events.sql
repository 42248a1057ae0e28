-- Each usable webhook call once, with the payload of an upsert as `changes`.
SELECT DISTINCT *, CASE
    -- DuckDB also accepts trailing commas, NaN and Infinity, which are not standard JSON.
    WHEN event_kind = 'upsert' AND json_valid(payload) AND regexp_matches(payload, '\A\s*\{')
        AND NOT regexp_matches(
            regexp_replace(payload, '"([^"\\]|\\.)*"', '0', 'g'), '(?i),\s*[\]}]|nan|inf'
        ) THEN payload
END AS changes
FROM registry_events
WHERE event_kind = 'delete' OR changes IS NOT NULL
