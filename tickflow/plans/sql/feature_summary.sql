-- Rows, label rate and the pooled 0.90 quantile of the finite target.
SELECT COUNT(*)::BIGINT AS rows,
       COALESCE(AVG(label::DOUBLE), 0.0) AS label_rate,
       CASE WHEN COUNT(*) = 0 THEN 0.0 ELSE quantile_cont(CASE WHEN isfinite(sigma_future_60s) THEN sigma_future_60s END, 0.9) END AS tau_proxy
FROM bar_features
