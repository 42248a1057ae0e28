WITH cells AS (
    FROM $company_days
    UNPIVOT INCLUDE NULLS (new_value FOR column_name IN (
        companyname, uen, staff_grouping, companystatus, tier, accounting_software, a_tl_name,
        next_fye_to_file
    ))
)
SELECT
    company_id, day, column_name, lag(day) OVER course AS previous_day,
    lag(new_value) OVER course AS old_value, new_value
FROM cells
WINDOW course AS (PARTITION BY company_id, column_name ORDER BY day)
QUALIFY previous_day IS NOT NULL AND old_value IS DISTINCT FROM new_value
