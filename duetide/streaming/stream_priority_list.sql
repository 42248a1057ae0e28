SELECT
    day AS as_of, staff_grouping,
    row_number() OVER (
        PARTITION BY staff_grouping
        ORDER BY deadline, plan = 'None', plan = 'Yearly', reported DESC, name, company_id
    ) AS priority,
    name AS company_name, company_id, deadline AS next_fye_to_file, plan,
    reported AS total_unreconciled
FROM (
    SELECT
        *,
        coalesce(companyname, '0') AS name,
        coalesce(sb_stock_l_3mos + sb_stock_m_3mos, 0)
            + coalesce(xero_stock_l_3mos + xero_stock_m_3mos, 0) AS reported
    FROM $company_days
)
WHERE day = (SELECT max(day) FROM portfolio) AND is_served AND deadline >= day
QUALIFY priority <= 10
