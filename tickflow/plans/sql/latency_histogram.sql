-- Cumulative request-duration buckets per endpoint and method (metric scrapes excluded).
WITH r AS (SELECT * FROM request_log WHERE NOT (method = 'GET' AND endpoint = '/metrics')),
b AS (SELECT unnest([0.005, 0.01, 0.025, 0.05, 0.1, 0.25, 0.5, 1.0, 2.5, 5.0, 10.0, 'infinity'::DOUBLE]) AS le),
g AS (SELECT endpoint, method, COUNT(*) AS total_count, SUM(duration_s) AS total_sum, AVG(duration_s) AS mean FROM r GROUP BY endpoint, method)
SELECT g.endpoint, g.method, b.le, (SELECT COUNT(*) FROM r WHERE r.endpoint = g.endpoint AND r.method = g.method AND r.duration_s <= b.le)::BIGINT AS bucket_count,
       g.total_count::BIGINT AS total_count, g.total_sum, g.mean
FROM g CROSS JOIN b
