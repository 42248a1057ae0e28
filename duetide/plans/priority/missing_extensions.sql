SELECT
    company_id, staff_grouping, accountant, plain_deadline AS ordinary_deadline,
    deadline AS listed_deadline, plain_deadline - day AS days_left
FROM $company_days
JOIN $extension_flags USING (company_id)
WHERE is_today AND is_served AND NOT has_extension AND day BETWEEN plain_deadline - 30 AND deadline
