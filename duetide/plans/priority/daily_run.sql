WITH exported AS (
    SELECT staff_grouping, company_id, count(*) AS records, max(next_fye_to_file) AS deadline
    FROM $portfolio_prepared
    GROUP BY ALL
),
counted AS (
    SELECT unnest(['ampoc 1', 'ampoc 2', 'ampoc 3', 'ampoc 4', 'ampoc 5']) AS staff_grouping
    UNION ALL BY NAME
    SELECT staff_grouping, 1 AS snapshot_rows FROM $labelled_rows WHERE is_today AND is_served
    UNION ALL BY NAME
    SELECT staff_grouping, 1 AS extracted_rows FROM $portfolio_extract
    UNION ALL BY NAME
    SELECT
        staff_grouping, records AS exported_records, 1 AS companies,
        (deadline >= DATE '2025-04-28')::INTEGER AS open_companies,
        (deadline < DATE '2025-04-28')::INTEGER AS past_companies,
        (deadline IS NULL)::INTEGER AS undated_companies
    FROM exported
    UNION ALL BY NAME
    SELECT staff_grouping, 1 AS batches, length(prompt) AS prompt_chars FROM $group_prompts
    UNION ALL BY NAME
    SELECT staff_grouping, 1 AS listed FROM $priority_list
)
SELECT staff_grouping, coalesce(sum(COLUMNS(* EXCLUDE staff_grouping)), 0)::BIGINT
FROM counted
GROUP BY staff_grouping
