WITH ballots AS (
    SELECT day, staff_grouping, reply_id, name_key, 11 - min(entry_no) AS points
    FROM $keyed_entries
    WHERE name_key IS NOT NULL AND entry_no <= 10
    GROUP BY ALL
),
voters AS (SELECT day, staff_grouping, count(DISTINCT reply_id) AS n FROM ballots GROUP BY ALL),
tallies AS (
    SELECT day, staff_grouping, name_key, sum(points)::BIGINT AS points, count(*) AS votes
    FROM ballots
    GROUP BY ALL
)
SELECT
    day, staff_grouping,
    row_number() OVER (PARTITION BY day, staff_grouping ORDER BY points DESC, votes DESC, name_key)
        AS place,
    name_key, points, votes, votes / n AS agreement
FROM tallies
JOIN voters USING (day, staff_grouping)
QUALIFY place <= 10
