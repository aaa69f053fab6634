-- Incidents: runs of hours with a fast alert, with extent, cost and most frequent error.
WITH burn AS (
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
), i AS (
  SELECT MIN(ts) - INTERVAL 1 HOUR AS start_ts, MAX(ts) AS end_ts, arg_max(budget, ts) AS budget
  FROM (SELECT *, ts - row_number() OVER (ORDER BY ts) * INTERVAL 1 HOUR AS run FROM burn WHERE fast_alert) GROUP BY run
), r AS (
  SELECT start_ts, status, trim(split_part(error, ':', 1), ' ') AS kind,
         method = 'GET' AND endpoint = '/health' AND COALESCE(status NOT BETWEEN 200 AND 299, true) AS failed
  FROM i JOIN request_log ON ts > start_ts AND ts <= end_ts
), s AS (
  SELECT start_ts, COUNT(*) AS requests, COUNT(*) FILTER (WHERE status >= 500) AS server_errors, COUNT(*) FILTER (WHERE failed) AS failed_checks
  FROM r GROUP BY start_ts
), e AS (
  SELECT start_ts, kind, row_number() OVER (PARTITION BY start_ts ORDER BY COUNT(*) DESC, kind) AS place
  FROM r WHERE status >= 500 AND kind IS NOT NULL GROUP BY start_ts, kind
), g AS (
  SELECT start_ts, COUNT(*) FILTER (WHERE model_loaded = 0) / NULLIF(COUNT(model_loaded), 0) AS share
  FROM i JOIN gauge_samples ON ts > start_ts AND ts <= end_ts GROUP BY start_ts
)
SELECT i.start_ts, i.end_ts, requests, server_errors, failed_checks, failed_checks / budget AS budget_spent, e.kind AS top_error, g.share AS unloaded_share
FROM i JOIN s USING (start_ts) LEFT JOIN e ON e.start_ts = i.start_ts AND place = 1 LEFT JOIN g ON g.start_ts = i.start_ts
