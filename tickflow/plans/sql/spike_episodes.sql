-- Runs of successive spike seconds and alarm seconds per product, and their overlaps.
WITH p AS (
  SELECT product_id, epoch(date_trunc('second', CAST(window_end_ts AS TIMESTAMPTZ)))::BIGINT AS s, label,
         COALESCE(predicted_label::INT, CASE WHEN baseline_score > 0 THEN 1 ELSE 0 END) AS predicted
  FROM spike_predictions
), k AS (
  SELECT DISTINCT product_id, 'spike' AS kind, s FROM p WHERE label = 1 AND s IS NOT NULL
  UNION ALL SELECT DISTINCT product_id, 'alarm', s FROM p WHERE predicted = 1 AND s IS NOT NULL
), e AS (
  SELECT *, s - row_number() OVER (PARTITION BY product_id, kind ORDER BY s) AS run FROM k
), runs AS (
  SELECT product_id, kind, run, MIN(s) AS a, MAX(s) AS b, COUNT(*) AS seconds FROM e GROUP BY ALL
), met AS (
  SELECT x.product_id, x.kind, x.run, COUNT(DISTINCT y.run) AS others, COUNT(*) AS shared, MIN(x.s) AS first
  FROM e x JOIN e y ON x.product_id IS NOT DISTINCT FROM y.product_id AND x.s = y.s AND x.kind <> y.kind
  GROUP BY ALL
)
SELECT runs.product_id, runs.kind, make_timestamp(a * 1000000) AS start_ts, make_timestamp(b * 1000000) AS end_ts, seconds,
       COALESCE(others, 0) AS "overlaps", COALESCE(shared, 0) AS shared_seconds, first - a AS delay_s
FROM runs LEFT JOIN met ON runs.product_id IS NOT DISTINCT FROM met.product_id AND runs.kind = met.kind AND runs.run = met.run
