SELECT day, company_id, loaded_at, plan, accounting_clients_software, nd
FROM $labelled_rows
