WITH records AS (
    SELECT staff_grouping, company_id, [
        company_name, company_id::VARCHAR, uen, plan, next_fye_to_file::VARCHAR, accountant,
        accounting_clients_software,
        strftime(latest_created_receipt_date AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S+00:00'),
        strftime(latest_bank_statement_bsm_date AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S+00:00'),
        unreconciled_statements_firmbooks::VARCHAR, unreconciled_statements_xero::VARCHAR,
        eot_extension
    ] AS fields
    FROM $portfolio_prepared
)
SELECT staff_grouping, company_id, array_to_string([
    if(regexp_matches(f, '[,"\r\n]'), '"' || replace(f, '"', '""') || '"', coalesce(f, ''))
    FOR f IN fields
], ',') AS csv_record
FROM records
