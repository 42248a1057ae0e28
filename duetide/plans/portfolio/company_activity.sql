SELECT day, company_id, loaded_at, recent_from, active_or_not
FROM $labelled_rows
