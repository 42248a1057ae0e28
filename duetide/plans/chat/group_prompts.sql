WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY staff_grouping ORDER BY company_id, csv_record) AS n
    FROM $group_csv_export
),
batches AS (
    SELECT
        staff_grouping, (n + 99) // 100 AS batch_no, count(*) AS record_count,
        'company_name,company_id,uen,plan,next_fye_to_file,accountant,accounting_clients_software,'
            || 'latest_created_receipt_date,latest_bank_statement_bsm_date,'
            || 'unreconciled_statements_firmbooks,unreconciled_statements_xero,eot_extension'
            || chr(10) || string_agg(csv_record || chr(10), '' ORDER BY n) AS csv_data,
        (SELECT config_json FROM prompt_configs WHERE config_name = 'default') AS config
    FROM numbered
    GROUP BY staff_grouping, batch_no
)
SELECT staff_grouping, batch_no, record_count, array_to_string([
    CASE token
        WHEN '{{' THEN '{'
        WHEN '}}' THEN '}'
        WHEN '{today_date}' THEN '2025-04-28'
        WHEN '{csv_data}' THEN csv_data
        WHEN '{json_format}' THEN regexp_replace(
            regexp_replace(json_pretty(json_extract(config, 'json_format')), ',\n *', ', ', 'g'),
            '\n *', '', 'g'
        )
        ELSE token
    END
    FOR token IN regexp_extract_all(config ->> 'static_prompts', '\{\{|\}\}|\{\w+\}|[^{}]+')
], '') AS prompt
FROM batches
