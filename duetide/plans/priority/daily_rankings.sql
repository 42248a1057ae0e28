-- Every day's complete ranking of each staff group, under both extension policies.
WITH dated AS (
    SELECT
        policy, day, is_today, staff_grouping,
        coalesce(companyname, '0') AS company_name, company_id, plan,
        company_id IN (SELECT company_id FROM $flagged_terms WHERE is_extension) AS has_extension,
        deadline, plain_deadline,
        coalesce(sb_stock_l_3mos + sb_stock_m_3mos, 0)
            + coalesce(xero_stock_l_3mos + xero_stock_m_3mos, 0) AS total_unreconciled
    FROM (SELECT *, unnest(['always', 'flagged']) AS policy FROM $labelled_rows WHERE is_served)
),
placed AS (
    SELECT
        *,
        if(policy = 'always' OR has_extension, deadline, plain_deadline) AS next_fye_to_file,
        row_number() OVER (
            PARTITION BY policy, day
            ORDER BY next_fye_to_file, plan = 'None', plan = 'Yearly', total_unreconciled DESC,
                company_name, company_id, plan, staff_grouping
        ) AS place
    FROM dated
    WHERE next_fye_to_file >= day
),
best AS (
    SELECT * FROM placed
    QUALIFY place = min(place) OVER (PARTITION BY policy, day, staff_grouping, company_id)
)
SELECT
    *,
    row_number() OVER (PARTITION BY policy, day, staff_grouping ORDER BY place) AS priority,
    row_number() OVER (PARTITION BY policy, day ORDER BY place) AS overall_priority
FROM best
