WITH days AS (SELECT company_id, day, last_filed_fye, backlog FROM $company_days)
SELECT
    r.day, r.staff_grouping,
    CASE WHEN priority <= 10 THEN 'listed' WHEN priority <= 20 THEN 'runner_up' ELSE 'rest' END
        AS cohort,
    count(*) AS companies,
    count(z.day) AS followed,
    count(*) FILTER (coalesce(z.last_filed_fye > a.last_filed_fye, z.last_filed_fye NOT NULL))
        AS filed,
    count(*) FILTER (z.backlog < a.backlog) AS reduced,
    coalesce(sum(a.backlog) FILTER (z.day NOT NULL), 0)::BIGINT AS backlog_before,
    coalesce(sum(z.backlog), 0)::BIGINT AS backlog_after
FROM $daily_rankings r
JOIN days a USING (company_id, day)
LEFT JOIN days z ON z.company_id = r.company_id AND z.day = r.day + 7
WHERE policy = 'always' AND r.day + 7 IN (SELECT day FROM portfolio)
GROUP BY ALL
