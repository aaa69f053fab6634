-- Silences over 45 s and data arriving over 45 s after the last heartbeat or connect.
WITH m AS (SELECT DISTINCT message_id, connection_id, received_ts AT TIME ZONE 'UTC' AS ts, payload FROM feed_messages),
r AS (SELECT connection_id, ts, CASE WHEN try(json_type(payload)) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN json_extract_string(payload, '$.type') IN ('subscriptions', 'error') THEN 'control'
            WHEN json_extract_string(payload, '$.channel') = 'heartbeats' THEN 'heartbeat'
            ELSE 'data' END AS route FROM m),
prev AS (
  SELECT a.connection_id, a.ts, (SELECT MAX(b.ts) FROM r b WHERE b.connection_id = a.connection_id AND b.ts < a.ts) AS p FROM r a
),
silence AS (
  SELECT DISTINCT connection_id, 'silence' AS kind, p AS gap_start, ts AS gap_end FROM prev
  WHERE p IS NOT NULL AND epoch_us(ts) - epoch_us(p) > 45000000
),
firsts AS (SELECT connection_id, MIN(ts) AS first_ts FROM r GROUP BY connection_id),
refd AS (
  SELECT a.connection_id, a.ts, a.route,
         GREATEST(f.first_ts, (SELECT MAX(b.ts) FROM r b WHERE b.connection_id = a.connection_id AND b.route = 'heartbeat' AND b.ts < a.ts)) AS ref
  FROM r a JOIN firsts f ON f.connection_id = a.connection_id
),
hb AS (
  SELECT connection_id, 'heartbeat_timeout' AS kind, ref AS gap_start, MIN(ts) AS gap_end FROM refd
  WHERE route = 'data' AND ts > ref AND epoch_us(ts) - epoch_us(ref) > 45000000
  GROUP BY connection_id, ref
),
g AS (SELECT * FROM silence UNION ALL SELECT * FROM hb)
SELECT connection_id, kind, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS seconds FROM g
