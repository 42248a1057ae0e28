SELECT
    replace(staff_grouping, 'ampoc ', 'df_') AS frame, priority AS entry_no, company_name,
    priority::VARCHAR AS priority, priority_reason
FROM $priority_list
