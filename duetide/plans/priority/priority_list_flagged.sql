SELECT
    staff_grouping, priority, company_name, company_id, next_fye_to_file, plan, total_unreconciled,
    has_extension
FROM $daily_rankings
WHERE policy = 'flagged' AND is_today AND priority <= 10
