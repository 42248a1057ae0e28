WITH RECURSIVE identifiers AS (
    SELECT DISTINCT company_id, unnest([
        'name ' || name_key, 'number ' || regexp_replace(lower(uen), '[^\p{L}\p{Nd}]', '', 'g')
    ]) AS identifier
    FROM $labelled_rows
),
links AS MATERIALIZED (
    SELECT DISTINCT a.company_id AS one, b.company_id AS other
    FROM identifiers a
    JOIN identifiers b USING (identifier)
    WHERE identifier NOT IN ('number ', 'number pending')
),
reach AS (
    SELECT companyid AS company_id, companyid AS reached FROM portfolio
    UNION
    SELECT company_id, other FROM reach JOIN links ON one = reached
)
SELECT company_id, min(reached) AS cluster_id, count(*) AS cluster_size
FROM reach
GROUP BY company_id
