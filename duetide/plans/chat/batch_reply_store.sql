WITH attempts AS (
    WITH replies AS (FROM batch_replies)
    SELECT *, (elements NOT NULL OR regexp_full_match(document, '\{\s*\}')) IS TRUE AS usable
    FROM $parsed_replies
),
kept AS (
    SELECT *, count(*) OVER batch AS attempts
    FROM attempts
    WINDOW batch AS (PARTITION BY run_id, day, staff_grouping, batch_no)
    QUALIFY row_number() OVER (batch ORDER BY usable DESC, reply_id DESC) = 1
),
sent AS (
    SELECT run_id, day, staff_grouping, batch_no, count(DISTINCT companyid) AS companies
    FROM prompt_batches
    GROUP BY ALL
)
SELECT
    run_id, day, staff_grouping, batch_no,
    coalesce(sent.companies, 0) AS companies, coalesce(kept.attempts, 0) AS attempts,
    CASE
        WHEN sent.companies IS NULL THEN 'unasked'
        WHEN kept.attempts IS NULL THEN 'missing'
        WHEN usable THEN 'answered'
        ELSE 'unusable'
    END AS status,
    reply_id, reply, requested_at, received_at
FROM sent FULL JOIN kept USING (run_id, day, staff_grouping, batch_no)
