-- The 120 newest feature rows with their volatility and target.
WITH r AS (
  SELECT row_number() OVER (ORDER BY ts DESC, product_id ASC NULLS FIRST, source ASC NULLS FIRST,
           realized_vol_60s ASC NULLS FIRST, sigma_future_60s ASC NULLS FIRST)::BIGINT AS rank,
         ts AS window_end_ts, product_id, realized_vol_60s, sigma_future_60s
  FROM (SELECT *, (CAST(window_end_ts AS TIMESTAMPTZ) AT TIME ZONE 'UTC') AS ts FROM bar_features)
)
SELECT * FROM r WHERE rank <= 120
