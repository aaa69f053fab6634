-- p50/p95/p99 over (t - 5 min, t] from cumulative latency buckets, linear within the bucket.
WITH r AS (SELECT (date_trunc('minute', ts) + CASE WHEN date_trunc('minute', ts) = ts THEN INTERVAL 0 MINUTE ELSE INTERVAL 1 MINUTE END) AS t, duration_s AS d FROM request_log WHERE NOT (method = 'GET' AND endpoint = '/metrics')),
grid AS (SELECT unnest(generate_series((SELECT MIN(t) FROM r), (SELECT MAX(t) FROM r), INTERVAL 1 MINUTE)) AS ts),
w AS (
  SELECT grid.ts, [COUNT(*) FILTER (WHERE r.d <= 0.005)::DOUBLE, COUNT(*) FILTER (WHERE r.d <= 0.01)::DOUBLE, COUNT(*) FILTER (WHERE r.d <= 0.025)::DOUBLE, COUNT(*) FILTER (WHERE r.d <= 0.05)::DOUBLE, COUNT(*) FILTER (WHERE r.d <= 0.1)::DOUBLE, COUNT(*) FILTER (WHERE r.d <= 0.25)::DOUBLE, COUNT(*) FILTER (WHERE r.d <= 0.5)::DOUBLE, COUNT(*) FILTER (WHERE r.d <= 1.0)::DOUBLE, COUNT(*) FILTER (WHERE r.d <= 2.5)::DOUBLE, COUNT(*) FILTER (WHERE r.d <= 5.0)::DOUBLE, COUNT(*) FILTER (WHERE r.d <= 10.0)::DOUBLE, COUNT(r.t)::DOUBLE] AS cum
  FROM grid LEFT JOIN r ON r.t > grid.ts - INTERVAL 5 MINUTE AND r.t <= grid.ts
  GROUP BY grid.ts
)
SELECT ts, cum[12]::BIGINT AS requests, CASE WHEN list_filter(range(1, 13), lambda i: cum[i] >= 0.5 * cum[12])[1] = 12 THEN 10.0 ELSE
         [0.0, 0.005, 0.01, 0.025, 0.05, 0.1, 0.25, 0.5, 1.0, 2.5, 5.0, 10.0][list_filter(range(1, 13), lambda i: cum[i] >= 0.5 * cum[12])[1]] + ([0.005, 0.01, 0.025, 0.05, 0.1, 0.25, 0.5, 1.0, 2.5, 5.0, 10.0, 10.0][list_filter(range(1, 13), lambda i: cum[i] >= 0.5 * cum[12])[1]] - [0.0, 0.005, 0.01, 0.025, 0.05, 0.1, 0.25, 0.5, 1.0, 2.5, 5.0, 10.0][list_filter(range(1, 13), lambda i: cum[i] >= 0.5 * cum[12])[1]]) * (0.5 * cum[12] - CASE WHEN list_filter(range(1, 13), lambda i: cum[i] >= 0.5 * cum[12])[1] > 1 THEN cum[list_filter(range(1, 13), lambda i: cum[i] >= 0.5 * cum[12])[1] - 1] ELSE 0.0 END)
           / (cum[list_filter(range(1, 13), lambda i: cum[i] >= 0.5 * cum[12])[1]] - CASE WHEN list_filter(range(1, 13), lambda i: cum[i] >= 0.5 * cum[12])[1] > 1 THEN cum[list_filter(range(1, 13), lambda i: cum[i] >= 0.5 * cum[12])[1] - 1] ELSE 0.0 END) END AS p50, CASE WHEN list_filter(range(1, 13), lambda i: cum[i] >= 0.95 * cum[12])[1] = 12 THEN 10.0 ELSE
         [0.0, 0.005, 0.01, 0.025, 0.05, 0.1, 0.25, 0.5, 1.0, 2.5, 5.0, 10.0][list_filter(range(1, 13), lambda i: cum[i] >= 0.95 * cum[12])[1]] + ([0.005, 0.01, 0.025, 0.05, 0.1, 0.25, 0.5, 1.0, 2.5, 5.0, 10.0, 10.0][list_filter(range(1, 13), lambda i: cum[i] >= 0.95 * cum[12])[1]] - [0.0, 0.005, 0.01, 0.025, 0.05, 0.1, 0.25, 0.5, 1.0, 2.5, 5.0, 10.0][list_filter(range(1, 13), lambda i: cum[i] >= 0.95 * cum[12])[1]]) * (0.95 * cum[12] - CASE WHEN list_filter(range(1, 13), lambda i: cum[i] >= 0.95 * cum[12])[1] > 1 THEN cum[list_filter(range(1, 13), lambda i: cum[i] >= 0.95 * cum[12])[1] - 1] ELSE 0.0 END)
           / (cum[list_filter(range(1, 13), lambda i: cum[i] >= 0.95 * cum[12])[1]] - CASE WHEN list_filter(range(1, 13), lambda i: cum[i] >= 0.95 * cum[12])[1] > 1 THEN cum[list_filter(range(1, 13), lambda i: cum[i] >= 0.95 * cum[12])[1] - 1] ELSE 0.0 END) END AS p95, CASE WHEN list_filter(range(1, 13), lambda i: cum[i] >= 0.99 * cum[12])[1] = 12 THEN 10.0 ELSE
         [0.0, 0.005, 0.01, 0.025, 0.05, 0.1, 0.25, 0.5, 1.0, 2.5, 5.0, 10.0][list_filter(range(1, 13), lambda i: cum[i] >= 0.99 * cum[12])[1]] + ([0.005, 0.01, 0.025, 0.05, 0.1, 0.25, 0.5, 1.0, 2.5, 5.0, 10.0, 10.0][list_filter(range(1, 13), lambda i: cum[i] >= 0.99 * cum[12])[1]] - [0.0, 0.005, 0.01, 0.025, 0.05, 0.1, 0.25, 0.5, 1.0, 2.5, 5.0, 10.0][list_filter(range(1, 13), lambda i: cum[i] >= 0.99 * cum[12])[1]]) * (0.99 * cum[12] - CASE WHEN list_filter(range(1, 13), lambda i: cum[i] >= 0.99 * cum[12])[1] > 1 THEN cum[list_filter(range(1, 13), lambda i: cum[i] >= 0.99 * cum[12])[1] - 1] ELSE 0.0 END)
           / (cum[list_filter(range(1, 13), lambda i: cum[i] >= 0.99 * cum[12])[1]] - CASE WHEN list_filter(range(1, 13), lambda i: cum[i] >= 0.99 * cum[12])[1] > 1 THEN cum[list_filter(range(1, 13), lambda i: cum[i] >= 0.99 * cum[12])[1] - 1] ELSE 0.0 END) END AS p99
FROM w WHERE cum[12] > 0
