-- Chances of higher turbulence over the next minute, hour and day.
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
), latest AS (SELECT * FROM ser WHERE pos = n - 1), pct AS (
  SELECT l.product_id, l.window_end_ts AS latest_ts, l.realized_vol_60s AS latest_vol,
         CASE WHEN l.realized_vol_60s IS NOT NULL THEN
           (COUNT(*) FILTER (WHERE s.realized_vol_60s < l.realized_vol_60s)
            + (COUNT(*) FILTER (WHERE s.realized_vol_60s = l.realized_vol_60s) + 1) / 2.0) / COUNT(s.realized_vol_60s) END AS percentile
  FROM latest l JOIN ser s ON s.product_id = l.product_id
  GROUP BY l.product_id, l.window_end_ts, l.realized_vol_60s
), tr AS (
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
), o AS (
  SELECT pct.product_id, pct.percentile AS v, trend.trend_ratio, trend.trend_score, trend.pressure,
         GREATEST(0.05, COALESCE(LEAST(0.95, COALESCE(latest.logistic_probability, pct.percentile)), 0.95)) AS p
  FROM pct JOIN trend ON trend.product_id = pct.product_id JOIN latest ON latest.product_id = pct.product_id
), u AS (
  SELECT product_id, v AS volatility_percentile, trend_ratio,
         GREATEST(0.05, COALESCE(LEAST(0.95, 0.85 * p + 0.15 * v), 0.95)) AS minute_up,
         GREATEST(0.05, COALESCE(LEAST(0.95, 0.55 * p + 0.25 * v + 0.20 * trend_score), 0.95)) AS hour_up,
         GREATEST(0.05, COALESCE(LEAST(0.95, 0.30 * p + 0.35 * v + 0.20 * pressure + 0.15 * trend_score), 0.95)) AS day_up
  FROM o
)
SELECT *, CASE WHEN hour_up >= 0.67 THEN 'Higher turbulence likely' WHEN hour_up <= 0.33 THEN 'Calmer conditions likely'
               ELSE 'Mixed, watch closely' END AS outlook
FROM u
