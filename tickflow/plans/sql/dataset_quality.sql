-- Rows, columns, missing cells and column kinds of the train and test datasets.
WITH mf AS (
  SELECT * FROM (
    SELECT (CAST(window_end_ts AS TIMESTAMPTZ) AT TIME ZONE 'UTC') AS window_end_ts, window_end_ts AS window_end_text, product_id, source,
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
), ds AS (
  SELECT *, CASE WHEN pos < FLOOR(n * 0.6) THEN 'reference' ELSE 'current' END AS dataset FROM pos
  WHERE pos < FLOOR(n * 0.6) OR pos >= FLOOR(n * 0.8)
), cat AS (
  SELECT dataset, column_name AS "column", value FROM (
    SELECT dataset, window_end_text AS window_end_ts, product_id, source, label::VARCHAR AS label FROM ds
  ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (window_end_ts, product_id, source, label))
), num AS (
  SELECT dataset, column_name AS "column", value FROM (SELECT dataset, return_1s, spread_bps, tick_count_5s, tick_count_15s, tick_count_60s, realized_vol_15s, realized_vol_60s, price_range_15s, price_range_60s, ewma_abs_return, sigma_future_60s FROM ds)
  UNPIVOT INCLUDE NULLS (value FOR column_name IN (return_1s, spread_bps, tick_count_5s, tick_count_15s, tick_count_60s, realized_vol_15s, realized_vol_60s, price_range_15s, price_range_60s, ewma_abs_return, sigma_future_60s))
), rows_ AS (SELECT dataset, COUNT(*) AS rows FROM ds GROUP BY dataset),
vals AS (
  SELECT dataset, "column", value::VARCHAR AS v FROM cat
  UNION ALL SELECT dataset, "column", CASE WHEN value IS NULL THEN NULL ELSE value::VARCHAR END FROM num
), vc AS (SELECT dataset, "column", v, COUNT(*) AS c FROM vals WHERE v IS NOT NULL GROUP BY dataset, "column", v),
per AS (
  SELECT r.dataset, cols."column", r.rows, COALESCE(SUM(vc.c), 0) AS cnt, COUNT(vc.v) AS distinct_, COALESCE(MAX(vc.c), 0) AS top
  FROM rows_ r CROSS JOIN (SELECT DISTINCT "column" FROM vals) cols
  LEFT JOIN vc ON vc.dataset = r.dataset AND vc."column" = cols."column"
  GROUP BY r.dataset, cols."column", r.rows
)
SELECT dataset, MAX(rows)::BIGINT AS rows, 15 AS columns, SUM(rows - cnt)::BIGINT AS missing_cells, 11 AS numeric_columns, 4 AS categorical_columns,
       COUNT(*) FILTER (WHERE distinct_ <= 1)::INT AS constant_columns,
       COUNT(*) FILTER (WHERE distinct_ > 1 AND top >= 0.95 * rows)::INT AS near_constant_columns
FROM per GROUP BY dataset
