-- The row that counts for each company and day: the one loaded last.
SELECT *
FROM $labelled_rows
QUALIFY row_number() OVER (PARTITION BY company_id, day ORDER BY loaded_at DESC) = 1
