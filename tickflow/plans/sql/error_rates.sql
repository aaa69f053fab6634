-- Error shares over (t - 5 min, t] at every whole minute.
WITH r AS (SELECT *, (date_trunc('minute', ts) + CASE WHEN date_trunc('minute', ts) = ts THEN INTERVAL 0 MINUTE ELSE INTERVAL 1 MINUTE END) AS t FROM request_log),
grid AS (SELECT unnest(generate_series((SELECT MIN(t) FROM r), (SELECT MAX(t) FROM r), INTERVAL 1 MINUTE)) AS ts),
w AS (
  SELECT grid.ts, COUNT(r.t) AS n, COUNT(*) FILTER (WHERE r.status >= 500) AS s5, COUNT(*) FILTER (WHERE r.status BETWEEN 400 AND 499) AS s4
  FROM grid LEFT JOIN r ON r.t > grid.ts - INTERVAL 5 MINUTE AND r.t <= grid.ts
  GROUP BY grid.ts
)
SELECT ts, n::BIGINT AS requests, s5 / GREATEST(n, 1e-9) AS server_share, s4 / GREATEST(n, 1e-9) AS client_share,
       (s5 + s4) / GREATEST(n, 1e-9) AS error_share
FROM w
