SELECT day, company_id, loaded_at, active_category_breakdown, not_active_category_breakdown
FROM $labelled_rows
