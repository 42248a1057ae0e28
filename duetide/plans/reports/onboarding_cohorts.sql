WITH days AS (
    SELECT
        *,
        min(day) OVER company AS joined,
        min(day) FILTER (companystatus = 'live') OVER company AS live_from
    FROM $company_days
    WINDOW company AS (PARTITION BY company_id)
),
companies AS (
    SELECT
        company_id, joined, live_from,
        bool_or((r_max_createdat AT TIME ZONE 'UTC')::DATE >= live_from) AS sent
    FROM days
    WHERE joined > (SELECT min(day) FROM portfolio)
    GROUP BY company_id, joined, live_from
)
SELECT
    date_trunc('week', joined)::DATE AS cohort_week, count(*) AS companies,
    count(live_from) AS went_live, count(*) FILTER (sent) AS sent_receipt,
    median(live_from - joined) AS median_days_to_live
FROM companies
GROUP BY cohort_week
