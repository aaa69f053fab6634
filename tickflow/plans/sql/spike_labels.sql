-- Per-product 0.75 quantile threshold (median when not positive) and the 0/1 label per row.
WITH b AS (SELECT product_id, (CAST(window_end_ts AS TIMESTAMPTZ) AT TIME ZONE 'UTC') AS window_end_ts, source, CASE WHEN isnan(sigma_future_60s) THEN NULL ELSE sigma_future_60s END AS sigma_future_60s,
                  CASE WHEN isfinite(sigma_future_60s) THEN sigma_future_60s::DOUBLE END AS t FROM bar_features),
q AS (SELECT product_id, quantile_cont(t, 0.75) AS q, quantile_cont(t, 0.5) AS med FROM b GROUP BY product_id),
tau AS (SELECT product_id, CASE WHEN q > 0 THEN q ELSE med END AS tau FROM q)
SELECT b.product_id, b.window_end_ts, b.source, b.sigma_future_60s, tau.tau, CASE WHEN b.t >= tau.tau THEN 1 ELSE 0 END AS label
FROM b LEFT JOIN tau ON tau.product_id = b.product_id
