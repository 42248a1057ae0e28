WITH RECURSIVE terms AS (
    SELECT DISTINCT subscription_id, renewal_of, coalesce(amount, 0)::DECIMAL(22, 2) AS amount
    FROM subscriptions
),
chains AS (
    SELECT
        subscription_id, if(renewal_of IS NULL, 'complete', 'broken') AS ending,
        subscription_id AS root_id, 0::BIGINT AS renewals, amount AS chain_amount
    FROM terms
    WHERE renewal_of IS NULL OR renewal_of NOT IN (SELECT subscription_id FROM terms)
    UNION ALL
    SELECT t.subscription_id, ending, root_id, renewals + 1, chain_amount + t.amount
    FROM chains c
    JOIN terms t ON t.renewal_of = c.subscription_id
)
SELECT subscription_id, coalesce(ending, 'loop') AS ending, root_id, renewals, chain_amount
FROM terms
LEFT JOIN chains USING (subscription_id)
