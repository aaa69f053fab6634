-- Balanced class weights on the train split.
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
), pos AS (
  SELECT *, row_number() OVER (ORDER BY window_end_ts ASC NULLS FIRST, product_id ASC NULLS FIRST, source ASC NULLS FIRST, return_1s ASC NULLS FIRST, spread_bps ASC NULLS FIRST, tick_count_5s ASC NULLS FIRST, tick_count_15s ASC NULLS FIRST, tick_count_60s ASC NULLS FIRST, realized_vol_15s ASC NULLS FIRST, realized_vol_60s ASC NULLS FIRST, price_range_15s ASC NULLS FIRST, price_range_60s ASC NULLS FIRST, ewma_abs_return ASC NULLS FIRST, sigma_future_60s ASC NULLS FIRST, label ASC NULLS FIRST) - 1 AS pos, COUNT(*) OVER () AS n FROM mf
), split AS (
  SELECT *, CASE WHEN pos < FLOOR(n * 0.6) THEN 'train' WHEN pos < FLOOR(n * 0.8) THEN 'validation' ELSE 'test' END AS split FROM pos
), t AS (SELECT * FROM split WHERE split = 'train')
SELECT label, COUNT(*)::BIGINT AS rows, (SELECT COUNT(*) FROM t) / (2.0 * COUNT(*)) AS weight FROM t GROUP BY label
