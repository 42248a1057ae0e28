WITH today AS (SELECT * FROM $daily_rankings WHERE is_today)
SELECT
    staff_grouping, company_id,
    a.priority AS priority_always, a.next_fye_to_file AS deadline_always,
    f.priority AS priority_flagged, f.next_fye_to_file AS deadline_flagged,
    CASE
        WHEN f.priority IS NULL THEN 'overdue'
        WHEN a.priority <= 10 AND f.priority <= 10 THEN 'stays'
        WHEN f.priority <= 10 THEN 'enters'
        ELSE 'leaves'
    END AS effect
FROM (FROM today WHERE policy = 'always') a
FULL JOIN (FROM today WHERE policy = 'flagged') f USING (staff_grouping, company_id)
WHERE a.priority <= 10 OR f.priority <= 10
