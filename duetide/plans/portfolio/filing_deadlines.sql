SELECT
    company_id, year_end, has_extension, deadline AS deadline_always,
    if(has_extension, deadline, plain_deadline) AS deadline_flagged
FROM $company_days
JOIN $extension_flags USING (company_id)
WHERE is_today
