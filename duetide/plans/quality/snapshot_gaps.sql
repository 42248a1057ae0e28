SELECT
    d.company_id, d.day + 1 AS gap_start, n.day - 1 AS gap_end, n.day - d.day - 1 AS missing_days,
    d.entity_code
FROM $company_days d
ASOF JOIN (SELECT DISTINCT companyid, day FROM portfolio) n
    ON n.companyid = d.company_id AND d.day < n.day
WHERE n.day > d.day + 1
