WITH stocks AS (
    SELECT
        day, staff_grouping, unnest(['firmbooks', 'xero']) AS ledger,
        unnest([sb_stock_l_3mos, xero_stock_l_3mos]) AS young,
        unnest([sb_stock_m_3mos, xero_stock_m_3mos]) AS old
    FROM $company_days
)
SELECT
    day, staff_grouping, ledger,
    count(coalesce(young, old)) - count(young + old) AS half_null_companies,
    coalesce(sum(young + old), 0)::BIGINT AS reported,
    (coalesce(sum(young), 0) + coalesce(sum(old), 0))::BIGINT AS actual,
    actual - reported AS hidden
FROM stocks
GROUP BY day, staff_grouping, ledger
