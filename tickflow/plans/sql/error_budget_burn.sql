-- Hourly health error-budget burn and the fast and slow alerts.
WITH h AS (SELECT (date_trunc('hour', ts) + CASE WHEN date_trunc('hour', ts) = ts THEN INTERVAL 0 HOUR ELSE INTERVAL 1 HOUR END) AS t, NOT (status BETWEEN 200 AND 299) AS bad FROM request_log WHERE method = 'GET' AND endpoint = '/health'),
grid AS (SELECT unnest(generate_series((SELECT MIN(t) FROM h), (SELECT MAX(t) FROM h), INTERVAL 1 HOUR)) AS ts),
w AS (
  SELECT grid.ts, 0.01 * COUNT(h.t) AS budget,
         COUNT(*) FILTER (WHERE h.bad AND h.t > grid.ts - INTERVAL 1 HOUR) AS b1,
         COUNT(*) FILTER (WHERE h.bad AND h.t > grid.ts - INTERVAL 6 HOUR) AS b6
  FROM grid LEFT JOIN h ON h.t > grid.ts - INTERVAL 7 DAY AND h.t <= grid.ts
  GROUP BY grid.ts
)
SELECT ts, budget::DOUBLE AS budget, CASE WHEN budget > 0 THEN b1 / budget END AS consumed_1h, CASE WHEN budget > 0 THEN b6 / budget END AS consumed_6h,
       COALESCE(CASE WHEN budget > 0 THEN b1 / budget END >= 0.02, false) AS fast_alert,
       COALESCE(CASE WHEN budget > 0 THEN b6 / budget END >= 0.05, false) AS slow_alert
FROM w
