SELECT uen, max(day) FILTER (recon_24h > 0) AS recon_xero
FROM portfolio
GROUP BY uen
