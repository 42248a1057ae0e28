-- The entries of all replies with the key of the name they give.
SELECT *, nullif(regexp_replace(lower(company_name), '[^\p{L}\p{Nd}]', '', 'g'), '') AS name_key
FROM $reply_entries
