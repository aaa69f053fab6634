-- Jensen-Shannon distance (natural log) of each categorical column between train and test.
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
), c AS (
  SELECT "column", value, COUNT(*) FILTER (WHERE dataset = 'reference') AS cr, COUNT(*) FILTER (WHERE dataset = 'current') AS cc
  FROM cat WHERE value IS NOT NULL GROUP BY "column", value
), s AS (SELECT "column", SUM(cr) AS nr, SUM(cc) AS nc FROM c GROUP BY "column"),
d AS (SELECT c."column", c.cr / s.nr AS p, c.cc / s.nc AS q, s.nr, s.nc FROM c JOIN s USING ("column")),
js AS (
  SELECT "column", MAX(nr) AS nr, MAX(nc) AS nc,
         0.5 * SUM(CASE WHEN p > 0 THEN p * ln(p / ((p + q) / 2)) ELSE 0 END)
       + 0.5 * SUM(CASE WHEN q > 0 THEN q * ln(q / ((p + q) / 2)) ELSE 0 END) AS v
  FROM d GROUP BY "column"
), cols AS (SELECT unnest(['window_end_ts', 'product_id', 'source', 'label']) AS "column")
SELECT cols."column", CASE WHEN js.nr > 0 AND js.nc > 0 THEN sqrt(GREATEST(js.v, 0)) END AS score,
       COALESCE(CASE WHEN js.nr > 0 AND js.nc > 0 THEN sqrt(GREATEST(js.v, 0)) END >= 0.1, false) AS drifted
FROM cols LEFT JOIN js USING ("column")
