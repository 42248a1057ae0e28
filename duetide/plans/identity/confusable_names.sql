SELECT
    a AS name_key_a, b AS name_key_b, distance, len(ids_a) AS companies_a, len(ids_b) AS companies_b
FROM $near_name_keys
WHERE distance > 0 OR len(ids_a) > 1
