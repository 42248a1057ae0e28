SELECT DISTINCT least(x, y) AS company_id_a, greatest(x, y) AS company_id_b, distance
FROM (SELECT *, unnest(ids_b) AS y FROM (SELECT *, unnest(ids_a) AS x FROM $near_name_keys))
WHERE x <> y
