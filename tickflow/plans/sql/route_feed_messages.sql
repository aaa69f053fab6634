-- Route of every landed message: malformed, control, heartbeat or data.
SELECT message_id, connection_id, received_ts AT TIME ZONE 'UTC' AS received_ts,
       CASE WHEN try(json_type(payload)) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN json_extract_string(payload, '$.type') IN ('subscriptions', 'error') THEN 'control'
            WHEN json_extract_string(payload, '$.channel') = 'heartbeats' THEN 'heartbeat'
            ELSE 'data' END AS route
FROM feed_messages
