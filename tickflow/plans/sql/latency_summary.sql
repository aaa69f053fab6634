-- Load-test summary of POST /predict calls.
WITH c AS (SELECT * FROM request_log WHERE method = 'POST' AND endpoint = '/predict'),
ok AS (SELECT duration_s AS d FROM c WHERE status BETWEEN 200 AND 299)
SELECT (SELECT COUNT(*) FROM c WHERE status BETWEEN 200 AND 299)::BIGINT AS succeeded,
       (SELECT COUNT(*) FROM c WHERE NOT (status BETWEEN 200 AND 299))::BIGINT AS failed,
       MIN(d) AS min, quantile_cont(d, 0.5) AS p50, quantile_cont(d, 0.95) AS p95, quantile_cont(d, 0.99) AS p99,
       MAX(d) AS max, AVG(d) AS mean, CASE WHEN COUNT(d) = 1 THEN 0.0 ELSE stddev_samp(d) END AS std
FROM ok
