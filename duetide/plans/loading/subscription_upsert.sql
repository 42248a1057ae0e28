WITH versions AS (
    SELECT *, 'upsert' AS event_kind FROM subscriptions
    UNION ALL BY NAME
    SELECT * FROM subscription_events WHERE event_kind IN ('upsert', 'delete')
)
SELECT * EXCLUDE (event_kind, event_id, received_at), event_id AS last_event_id
FROM versions
QUALIFY event_kind = 'upsert' AND row_number() OVER (
    PARTITION BY subscription_id ORDER BY updated_at DESC, event_id DESC NULLS LAST
) = 1
