SELECT
    * EXCLUDE (overall_priority, days_left),
    format(
        'Filing due {} (days left: {}); plan: {}; unreconciled statements: {}.',
        next_fye_to_file, days_left, plan, total_unreconciled
    ) AS priority_reason
FROM $priority_ranking_full
WHERE priority <= 10
