SELECT
    company_id, staff_grouping, accountant,
    CASE
        WHEN next_fye_to_file IS NULL THEN 'missing'
        WHEN deadline IS NULL THEN 'unreadable'
        ELSE 'overdue'
    END AS problem,
    deadline, day - deadline AS days_overdue, backlog,
    row_number() OVER (
        PARTITION BY staff_grouping ORDER BY deadline NULLS LAST, backlog DESC, company_id
    ) AS queue_no
FROM $company_days
WHERE is_today AND is_served AND (deadline IS NULL OR deadline < day)
