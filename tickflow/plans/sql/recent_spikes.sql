-- Newest predicted spikes: six per product, then the twelve newest.
WITH attached AS (
  SELECT f.ts AS window_end_ts, f.product_id, f.source, f.midprice, f.return_1s, f.spread_bps,
         f.realized_vol_60s, f.ewma_abs_return, f.sigma_future_60s, f.label::INT AS label,
         p.logistic_probability, p.predicted_label::INT AS predicted_label,
         COALESCE(p.predicted_label::INT, f.label::INT) AS predicted_spike,
         p.product_id IS NOT NULL AS is_scored
  FROM (SELECT *, (CAST(window_end_ts AS TIMESTAMPTZ) AT TIME ZONE 'UTC') AS ts FROM bar_features) f
  LEFT JOIN (SELECT *, (CAST(window_end_ts AS TIMESTAMPTZ) AT TIME ZONE 'UTC') AS ts FROM spike_predictions) p
    ON f.ts = p.ts AND f.product_id = p.product_id
), per AS (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY window_end_ts DESC, source ASC NULLS FIRST,
           midprice ASC NULLS FIRST, logistic_probability ASC NULLS FIRST) AS r
  FROM attached WHERE predicted_spike = 1
), spikes AS (
  SELECT row_number() OVER (ORDER BY window_end_ts DESC, product_id ASC NULLS FIRST, source ASC NULLS FIRST,
           midprice ASC NULLS FIRST, logistic_probability ASC NULLS FIRST)::BIGINT AS rank,
         window_end_ts, product_id, midprice, realized_vol_60s, logistic_probability
  FROM per WHERE r <= 6
)
SELECT * FROM spikes WHERE rank <= 12
