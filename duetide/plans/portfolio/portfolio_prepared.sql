WITH deadlines AS (SELECT DISTINCT next_fye_to_file AS spelling, deadline FROM $labelled_rows)
SELECT e.* REPLACE (
    coalesce(company_name, '0') AS company_name,
    coalesce(uen, '0') AS uen,
    deadline AS next_fye_to_file,
    coalesce(accountant, '0') AS accountant,
    coalesce(accounting_clients_software, '0') AS accounting_clients_software,
    coalesce(unreconciled_statements_firmbooks, 0) AS unreconciled_statements_firmbooks,
    coalesce(unreconciled_statements_xero, 0) AS unreconciled_statements_xero,
    coalesce(eot_extension, '0') AS eot_extension
)
FROM (SELECT DISTINCT * FROM $portfolio_extract) e
LEFT JOIN deadlines ON spelling = e.next_fye_to_file
