SELECT
    day, depth,
    if(depth >= 1, d.entity_code, NULL) AS entity_code,
    if(depth >= 2, d.staff_grouping, NULL) AS staff_grouping,
    if(depth >= 3, d.company_accounting_status, NULL) AS company_accounting_status,
    if(depth >= 4, d.breakdown, NULL) AS breakdown,
    count(*) AS companies, count(*) FILTER (active) AS active_companies,
    sum(backlog)::BIGINT AS backlog
FROM (SELECT *, unnest([0, 1, 2, 3, 4]) AS depth FROM $company_days) d
GROUP BY ALL
