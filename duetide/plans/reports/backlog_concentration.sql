SELECT
    company_id, entity_code, backlog,
    row_number() OVER largest_first AS place,
    (sum(backlog) OVER largest_first)::BIGINT AS running_backlog,
    running_backlog / sum(backlog) OVER entity AS running_share,
    5 * (running_backlog - backlog) < 4 * sum(backlog) OVER entity AS in_head
FROM $company_days
WHERE is_today AND backlog > 0
WINDOW entity AS (PARTITION BY entity_code),
    largest_first AS (PARTITION BY entity_code ORDER BY backlog DESC, company_id)
