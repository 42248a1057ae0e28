SELECT
    staff_grouping, priority, company_name, company_id, next_fye_to_file, plan, total_unreconciled,
    overall_priority, next_fye_to_file - day AS days_left
FROM $daily_rankings
WHERE policy = 'always' AND is_today
