-- Tick counts and event-time range per product plus a total row.
WITH t AS (SELECT product_id, (CAST(event_ts AS TIMESTAMPTZ) AT TIME ZONE 'UTC') AS ts FROM ticks)
SELECT product_id, COUNT(*)::BIGINT AS messages, MIN(ts) AS first_event_ts, MAX(ts) AS last_event_ts, COUNT(*) >= 100 AS met_minimum
FROM t GROUP BY product_id
UNION ALL
SELECT NULL, COUNT(*)::BIGINT, MIN(ts), MAX(ts), COUNT(*) >= 100 FROM t
