-- Feature rows left-joined to stored predictions, with the dashboard spike flag.
WITH attached AS (
  SELECT f.ts AS window_end_ts, f.product_id, f.source, f.midprice, f.return_1s, f.spread_bps,
         f.realized_vol_60s, f.ewma_abs_return, f.sigma_future_60s, f.label::INT AS label,
         p.logistic_probability, p.predicted_label::INT AS predicted_label,
         COALESCE(p.predicted_label::INT, f.label::INT) AS predicted_spike,
         p.product_id IS NOT NULL AS is_scored
  FROM (SELECT *, (CAST(window_end_ts AS TIMESTAMPTZ) AT TIME ZONE 'UTC') AS ts FROM bar_features) f
  LEFT JOIN (SELECT *, (CAST(window_end_ts AS TIMESTAMPTZ) AT TIME ZONE 'UTC') AS ts FROM spike_predictions) p
    ON f.ts = p.ts AND f.product_id = p.product_id
)
SELECT * FROM attached
