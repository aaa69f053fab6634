-- Hourly checks: 7-day health availability, inference p95, server-error share, model loaded.
WITH r AS (SELECT *, (date_trunc('hour', ts) + CASE WHEN date_trunc('hour', ts) = ts THEN INTERVAL 0 HOUR ELSE INTERVAL 1 HOUR END - INTERVAL 1 HOUR) AS hour FROM request_log),
grid AS (SELECT unnest(generate_series((SELECT MIN(hour) FROM r), (SELECT MAX(hour) FROM r), INTERVAL 1 HOUR)) AS hour),
h AS (
  SELECT hour, COUNT(*) AS requests, COUNT(*) FILTER (WHERE status >= 500) AS s5, quantile_cont(inference_s, 0.95) AS p95,
         COUNT(*) FILTER (WHERE method = 'GET' AND endpoint = '/health') AS hn,
         COUNT(*) FILTER (WHERE method = 'GET' AND endpoint = '/health' AND status BETWEEN 200 AND 299) AS hok
  FROM r GROUP BY hour
),
avail AS (
  SELECT g.hour, SUM(h.hn) AS h7, SUM(h.hok) AS h7ok
  FROM grid g LEFT JOIN h ON h.hour > g.hour - INTERVAL 168 HOUR AND h.hour <= g.hour GROUP BY g.hour
),
gm AS (SELECT (date_trunc('hour', ts) + CASE WHEN date_trunc('hour', ts) = ts THEN INTERVAL 0 HOUR ELSE INTERVAL 1 HOUR END - INTERVAL 1 HOUR) AS hour, bool_and(COALESCE(model_loaded = 1, false)) AS ok FROM gauge_samples GROUP BY 1),
o AS (
  SELECT g.hour, CASE WHEN a.h7 > 0 THEN a.h7ok / a.h7 END AS availability, h.p95 AS inference_p95,
         CASE WHEN COALESCE(h.requests, 0) > 0 THEN h.s5 / h.requests ELSE 0.0 END AS server_share,
         COALESCE(gm.ok, true) AS model_ok
  FROM grid g LEFT JOIN h ON h.hour = g.hour LEFT JOIN avail a ON a.hour = g.hour LEFT JOIN gm ON gm.hour = g.hour
)
SELECT hour, availability::DOUBLE AS availability, inference_p95, server_share::DOUBLE AS server_share, model_ok,
       COALESCE(availability >= 0.99, true) AND COALESCE(inference_p95 <= 0.05, true) AND COALESCE(server_share <= 0.01, true) AND model_ok AS all_ok
FROM o
