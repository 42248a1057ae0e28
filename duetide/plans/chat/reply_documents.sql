SELECT
    reply_id, run_id, staff_grouping, cleaned,
    if(document IS NULL, 'invalid', if(elements IS NULL, 'other', 'list')) AS outcome,
    len(elements) AS entry_count
FROM $parsed_replies
