WITH reconciled AS (SELECT DISTINCT uen, day FROM portfolio WHERE recon_24h > 0)
SELECT d.company_id, d.day, d.uen, max(r.day) AS last_recon_day, d.day - max(r.day) AS days_since
FROM $company_days d
LEFT JOIN reconciled r ON r.uen = d.uen AND r.day <= d.day
GROUP BY d.company_id, d.day, d.uen
