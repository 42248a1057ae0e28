WITH days AS (
    SELECT
        company_id, day, staff_grouping, a_tl_name, companystatus, tier, accounting_software,
        row_number() OVER (PARTITION BY company_id ORDER BY day) - row_number() OVER (
            PARTITION BY
                company_id, staff_grouping, a_tl_name, companystatus, tier, accounting_software
            ORDER BY day
        ) AS run
    FROM $company_days
),
runs AS (
    SELECT * EXCLUDE (day), min(day) AS valid_from, max(day) AS last_seen FROM days GROUP BY ALL
)
SELECT
    company_id, row_number() OVER course AS version_no,
    staff_grouping, a_tl_name, companystatus, tier, accounting_software,
    valid_from, lead(valid_from) OVER course AS valid_to, last_seen
FROM runs
WINDOW course AS (PARTITION BY company_id ORDER BY valid_from)
