-- Differences between live and replayed feature values of the same bars, per product and column.
WITH d AS (
  SELECT DISTINCT product_id, window_end_ts, source, midprice, return_1s, spread_bps, tick_count_5s, tick_count_15s, tick_count_60s, realized_vol_15s, realized_vol_60s, price_range_15s, price_range_60s, ewma_abs_return, sigma_future_60s, label::DOUBLE AS label
  FROM (SELECT * REPLACE (CAST(window_end_ts AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS window_end_ts) FROM bar_features)
), n AS (
  SELECT row_number() OVER () AS id, * FROM d WHERE source IN ('live', 'replay')
), v AS (
  SELECT id, product_id, window_end_ts, source, "column", CASE WHEN NOT isnan(value) THEN value END AS value
  FROM n UNPIVOT INCLUDE NULLS (value FOR "column" IN (midprice, return_1s, spread_bps, tick_count_5s, tick_count_15s, tick_count_60s, realized_vol_15s, realized_vol_60s, price_range_15s, price_range_60s, ewma_abs_return, sigma_future_60s, label))
), j AS (
  SELECT l.product_id, l."column", l.window_end_ts, r.id AS other, l.value AS a, r.value AS b
  FROM (SELECT * FROM v WHERE source = 'live') l
  LEFT JOIN (SELECT * FROM v WHERE source = 'replay') r USING (product_id, window_end_ts, "column")
), c AS (
  SELECT *, CASE WHEN isfinite(a) AND isfinite(b) THEN abs(a - b) END AS gap,
         other IS NOT NULL AND a IS DISTINCT FROM b
           AND NOT COALESCE(isfinite(a) AND isfinite(b) AND abs(a - b) <= 1e-9 * greatest(abs(a), abs(b)), false) AS differs
  FROM j
)
SELECT product_id, "column", COUNT(*) FILTER (WHERE other IS NULL) AS unmatched, COUNT(other) AS pairs, COUNT(*) FILTER (WHERE differs) AS differing,
       MAX(gap) AS max_diff, MIN(window_end_ts) FILTER (WHERE differs) AS first_diff_ts
FROM c GROUP BY product_id, "column"
