SELECT
    company_id, day, loaded_at, entity_code, staff_grouping, companystatus, accountant, backlog,
    active_or_not
FROM $company_days
QUALIFY day = max(day) OVER (PARTITION BY company_id)
