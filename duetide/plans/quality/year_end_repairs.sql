WITH candidates AS (
    SELECT company_id, staff_grouping, next_fye_to_file, last_filed_fye, [
        {'basis': 'respelled', 'found': CASE
            WHEN regexp_full_match(next_fye_to_file, ' *(\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4}) *')
                AND next_fye_to_file NOT LIKE '%0000%'
                THEN try_strptime(trim(next_fye_to_file), ['%Y-%m-%d', '%d/%m/%Y'])::DATE
        END},
        {'basis': 'history', 'found': (
            SELECT last(h.year_end ORDER BY h.day, h.loaded_at)
            FROM $labelled_rows h
            WHERE h.company_id = d.company_id AND h.day <= d.day AND h.year_end IS NOT NULL
        )},
        {'basis': 'last_filed', 'found': (last_filed_fye + INTERVAL 1 YEAR)::DATE}
    ] AS options
    FROM $company_days d
    WHERE is_today AND year_end IS NULL
),
chosen AS (
    SELECT *, [o FOR o IN options IF o.found > coalesce(last_filed_fye, '-infinity')][1] AS best
    FROM candidates
)
SELECT
    company_id, staff_grouping, next_fye_to_file, best.found AS year_end, best.basis,
    ((best.found + INTERVAL 6 MONTH) + INTERVAL 2 MONTH)::DATE AS deadline
FROM chosen
