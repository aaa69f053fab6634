-- Pooled target quantiles and the share of all rows at or above each.
WITH t AS (SELECT CASE WHEN isfinite(sigma_future_60s) THEN sigma_future_60s END AS t FROM bar_features),
taus AS (
  SELECT 0.80::DOUBLE AS quantile, quantile_cont(t, 0.80) AS tau FROM t
  UNION ALL SELECT 0.85::DOUBLE, quantile_cont(t, 0.85) FROM t
  UNION ALL SELECT 0.90::DOUBLE, quantile_cont(t, 0.90) FROM t
  UNION ALL SELECT 0.95::DOUBLE, quantile_cont(t, 0.95) FROM t
)
SELECT taus.quantile, taus.tau, COUNT(*) FILTER (WHERE t.t >= taus.tau)::DOUBLE / COUNT(*) AS share
FROM taus CROSS JOIN t
WHERE taus.tau IS NOT NULL
GROUP BY taus.quantile, taus.tau
