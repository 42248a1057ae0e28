WITH days AS (SELECT company_id, day, last_filed_fye, accountant FROM $company_days),
filings AS (
    SELECT d.company_id, d.last_filed_fye AS year_end, d.day AS filed_on, d.accountant
    FROM days d
    JOIN days e ON e.company_id = d.company_id AND e.day < d.day
    WHERE d.last_filed_fye IS NOT NULL
    GROUP BY d.company_id, d.last_filed_fye, d.day, d.accountant
    HAVING count(*) FILTER (e.last_filed_fye >= d.last_filed_fye) = 0
)
SELECT
    *,
    ((year_end + INTERVAL 6 MONTH) + INTERVAL 2 MONTH)::DATE AS deadline,
    filed_on - deadline AS days_late,
    (
        SELECT count(DISTINCT l.day) FROM $priority_backfill l
        WHERE l.company_id = f.company_id AND l.day BETWEEN f.filed_on - 30 AND f.filed_on - 1
    ) AS listed_days
FROM filings f
