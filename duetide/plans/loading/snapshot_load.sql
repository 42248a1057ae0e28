WITH raw AS (
    SELECT day, count(*) AS raw_rows, count(DISTINCT portfolio) AS versions
    FROM portfolio
    GROUP BY day
)
SELECT
    day, raw_rows, raw_rows - versions AS copies, versions - count(*) AS superseded,
    count(*) AS stored_rows,
    count(next_fye_to_file) - count(year_end) AS bad_dates,
    count(*) FILTER ((loaded_at AT TIME ZONE 'UTC')::DATE > day) AS late_rows
FROM $company_days
JOIN raw USING (day)
GROUP BY day, raw_rows, versions
