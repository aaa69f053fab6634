-- Rank of each product's latest 60-bar volatility in its history, ties averaged.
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
)
SELECT * FROM pct
