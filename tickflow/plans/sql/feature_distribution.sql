-- The 400 earliest attached rows with spread, 60-bar volatility and EWMA present.
WITH attached AS (
  SELECT f.ts AS window_end_ts, f.product_id, f.source, f.midprice, f.return_1s, f.spread_bps,
         f.realized_vol_60s, f.ewma_abs_return, f.sigma_future_60s, f.label::INT AS label,
         p.logistic_probability, p.predicted_label::INT AS predicted_label,
         COALESCE(p.predicted_label::INT, f.label::INT) AS predicted_spike,
         p.product_id IS NOT NULL AS is_scored
  FROM (SELECT *, (CAST(window_end_ts AS TIMESTAMPTZ) AT TIME ZONE 'UTC') AS ts FROM bar_features) f
  LEFT JOIN (SELECT *, (CAST(window_end_ts AS TIMESTAMPTZ) AT TIME ZONE 'UTC') AS ts FROM spike_predictions) p
    ON f.ts = p.ts AND f.product_id = p.product_id
), r AS (
  SELECT row_number() OVER (ORDER BY window_end_ts ASC NULLS FIRST, product_id ASC NULLS FIRST, source ASC NULLS FIRST,
           spread_bps ASC NULLS FIRST, realized_vol_60s ASC NULLS FIRST, ewma_abs_return ASC NULLS FIRST)::BIGINT AS rank,
         window_end_ts, product_id, spread_bps, realized_vol_60s, ewma_abs_return
  FROM attached
  WHERE spread_bps IS NOT NULL AND NOT isnan(spread_bps)
    AND realized_vol_60s IS NOT NULL AND NOT isnan(realized_vol_60s)
    AND ewma_abs_return IS NOT NULL AND NOT isnan(ewma_abs_return)
)
SELECT * FROM r WHERE rank <= 400
