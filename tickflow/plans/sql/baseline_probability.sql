-- z-score against the shipped baseline and its clipped sigmoid.
WITH mf AS (
  SELECT * FROM (
    SELECT (CAST(window_end_ts AS TIMESTAMPTZ) AT TIME ZONE 'UTC') AS window_end_ts, product_id, source,
           CASE WHEN isfinite(return_1s) THEN return_1s::DOUBLE END AS return_1s,
           CASE WHEN isfinite(spread_bps) THEN spread_bps::DOUBLE END AS spread_bps,
           CASE WHEN isfinite(tick_count_5s) THEN tick_count_5s::DOUBLE END AS tick_count_5s,
           CASE WHEN isfinite(tick_count_15s) THEN tick_count_15s::DOUBLE END AS tick_count_15s,
           CASE WHEN isfinite(tick_count_60s) THEN tick_count_60s::DOUBLE END AS tick_count_60s,
           CASE WHEN isfinite(realized_vol_15s) THEN realized_vol_15s::DOUBLE END AS realized_vol_15s,
           CASE WHEN isfinite(realized_vol_60s) THEN realized_vol_60s::DOUBLE END AS realized_vol_60s,
           CASE WHEN isfinite(price_range_15s) THEN price_range_15s::DOUBLE END AS price_range_15s,
           CASE WHEN isfinite(price_range_60s) THEN price_range_60s::DOUBLE END AS price_range_60s,
           CASE WHEN isfinite(ewma_abs_return) THEN ewma_abs_return::DOUBLE END AS ewma_abs_return,
           CASE WHEN isfinite(sigma_future_60s) THEN sigma_future_60s::DOUBLE END AS sigma_future_60s, label::INT AS label
    FROM bar_features
  ) WHERE return_1s IS NOT NULL AND spread_bps IS NOT NULL AND tick_count_5s IS NOT NULL AND tick_count_15s IS NOT NULL AND tick_count_60s IS NOT NULL AND realized_vol_15s IS NOT NULL AND realized_vol_60s IS NOT NULL AND price_range_15s IS NOT NULL AND price_range_60s IS NOT NULL AND ewma_abs_return IS NOT NULL AND label IS NOT NULL
), z AS (SELECT window_end_ts, product_id, COALESCE((realized_vol_60s - 5.489e-05) / 3.343e-05, 0.0) AS z FROM mf)
SELECT window_end_ts, product_id, z, 1.0 / (1.0 + exp(-GREATEST(-50.0, LEAST(50.0, z)))) AS probability FROM z
