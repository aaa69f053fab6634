-- Recent against earlier mean volatility and the recent label pressure.
WITH attached AS (
  SELECT f.ts AS window_end_ts, f.product_id, f.source, f.midprice, f.return_1s, f.spread_bps,
         f.realized_vol_60s, f.ewma_abs_return, f.sigma_future_60s, f.label::INT AS label,
         p.logistic_probability, p.predicted_label::INT AS predicted_label,
         COALESCE(p.predicted_label::INT, f.label::INT) AS predicted_spike
  FROM (SELECT *, (CAST(window_end_ts AS TIMESTAMPTZ) AT TIME ZONE 'UTC') AS ts FROM bar_features) f
  LEFT JOIN (SELECT *, (CAST(window_end_ts AS TIMESTAMPTZ) AT TIME ZONE 'UTC') AS ts FROM spike_predictions) p
    ON f.ts = p.ts AND f.product_id = p.product_id
), ser AS (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY window_end_ts ASC NULLS FIRST, source ASC NULLS FIRST,
           midprice ASC NULLS FIRST, logistic_probability ASC NULLS FIRST) - 1 AS pos,
         COUNT(*) OVER (PARTITION BY product_id) AS n
  FROM attached
), latest AS (SELECT * FROM ser WHERE pos = n - 1), tr AS (
  SELECT product_id,
         COALESCE(AVG(realized_vol_60s) FILTER (WHERE n - pos <= 60), 0.0) AS recent_mean,
         GREATEST(COALESCE(AVG(realized_vol_60s) FILTER (WHERE CASE WHEN n >= 120 THEN n - pos > 60 AND n - pos <= 120
                                                              ELSE pos < GREATEST(n // 2, 1) END), 0.0), 1e-9) AS prev_mean,
         AVG(label::DOUBLE) FILTER (WHERE n - pos <= 600) AS pressure
  FROM ser GROUP BY product_id
), trend AS (
  SELECT product_id, recent_mean, prev_mean, (recent_mean - prev_mean) / prev_mean AS trend_ratio,
         GREATEST(0.05, COALESCE(LEAST(0.95, 0.5 + 0.35 * (recent_mean - prev_mean) / prev_mean), 0.95)) AS trend_score, pressure
  FROM tr
)
SELECT * FROM trend
