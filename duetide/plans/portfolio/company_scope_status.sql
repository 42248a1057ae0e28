SELECT day, company_id, loaded_at, company_accounting_status
FROM $labelled_rows
