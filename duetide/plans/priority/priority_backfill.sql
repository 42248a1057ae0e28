SELECT
    day, staff_grouping, priority, company_name, company_id, next_fye_to_file, plan,
    total_unreconciled
FROM $daily_rankings
WHERE policy = 'always' AND priority <= 10
