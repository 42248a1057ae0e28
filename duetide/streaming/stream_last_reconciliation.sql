SELECT uen, max(day) FILTER (recon_24h > 0) AS recon_xero, max(day) AS last_seen
FROM portfolio
GROUP BY uen
