SELECT
    staff_grouping, accountant, count(*) AS companies,
    count(*) FILTER (deadline < day) AS overdue,
    count(*) FILTER (deadline - day BETWEEN 0 AND 30) AS due_soon,
    sum(d.backlog)::BIGINT AS backlog,
    median(d.backlog) AS median_backlog,
    sum(d.backlog) / nullif(sum(sum(d.backlog)) OVER (PARTITION BY staff_grouping), 0)
        AS group_share,
    first(company_id ORDER BY deadline, company_id) FILTER (deadline >= day) AS next_company_id
FROM $company_days d
WHERE is_today
GROUP BY staff_grouping, accountant
