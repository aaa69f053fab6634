-- Pearson correlation of every pair of numeric columns within each dataset.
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
)
SELECT dataset, 'return_1s' AS column_a, 'spread_bps' AS column_b, COUNT(*) FILTER (WHERE return_1s IS NOT NULL AND spread_bps IS NOT NULL)::BIGINT AS pairs,
       CASE WHEN COUNT(*) FILTER (WHERE return_1s IS NOT NULL AND spread_bps IS NOT NULL) >= 2
             AND stddev_samp(CASE WHEN spread_bps IS NOT NULL THEN return_1s END) > 0 AND stddev_samp(CASE WHEN return_1s IS NOT NULL THEN spread_bps END) > 0
            THEN covar_samp(CASE WHEN spread_bps IS NOT NULL THEN return_1s END, CASE WHEN return_1s IS NOT NULL THEN spread_bps END)
                 / (stddev_samp(CASE WHEN spread_bps IS NOT NULL THEN return_1s END) * stddev_samp(CASE WHEN return_1s IS NOT NULL THEN spread_bps END)) END AS correlation
FROM ds GROUP BY dataset
UNION ALL SELECT dataset, 'return_1s' AS column_a, 'tick_count_5s' AS column_b, COUNT(*) FILTER (WHERE return_1s IS NOT NULL AND tick_count_5s IS NOT NULL)::BIGINT AS pairs,
       CASE WHEN COUNT(*) FILTER (WHERE return_1s IS NOT NULL AND tick_count_5s IS NOT NULL) >= 2
             AND stddev_samp(CASE WHEN tick_count_5s IS NOT NULL THEN return_1s END) > 0 AND stddev_samp(CASE WHEN return_1s IS NOT NULL THEN tick_count_5s END) > 0
            THEN covar_samp(CASE WHEN tick_count_5s IS NOT NULL THEN return_1s END, CASE WHEN return_1s IS NOT NULL THEN tick_count_5s END)
                 / (stddev_samp(CASE WHEN tick_count_5s IS NOT NULL THEN return_1s END) * stddev_samp(CASE WHEN return_1s IS NOT NULL THEN tick_count_5s END)) END AS correlation
FROM ds GROUP BY dataset
UNION ALL SELECT dataset, 'return_1s' AS column_a, 'tick_count_15s' AS column_b, COUNT(*) FILTER (WHERE return_1s IS NOT NULL AND tick_count_15s IS NOT NULL)::BIGINT AS pairs,
       CASE WHEN COUNT(*) FILTER (WHERE return_1s IS NOT NULL AND tick_count_15s IS NOT NULL) >= 2
             AND stddev_samp(CASE WHEN tick_count_15s IS NOT NULL THEN return_1s END) > 0 AND stddev_samp(CASE WHEN return_1s IS NOT NULL THEN tick_count_15s END) > 0
            THEN covar_samp(CASE WHEN tick_count_15s IS NOT NULL THEN return_1s END, CASE WHEN return_1s IS NOT NULL THEN tick_count_15s END)
                 / (stddev_samp(CASE WHEN tick_count_15s IS NOT NULL THEN return_1s END) * stddev_samp(CASE WHEN return_1s IS NOT NULL THEN tick_count_15s END)) END AS correlation
FROM ds GROUP BY dataset
UNION ALL SELECT dataset, 'return_1s' AS column_a, 'tick_count_60s' AS column_b, COUNT(*) FILTER (WHERE return_1s IS NOT NULL AND tick_count_60s IS NOT NULL)::BIGINT AS pairs,
       CASE WHEN COUNT(*) FILTER (WHERE return_1s IS NOT NULL AND tick_count_60s IS NOT NULL) >= 2
             AND stddev_samp(CASE WHEN tick_count_60s IS NOT NULL THEN return_1s END) > 0 AND stddev_samp(CASE WHEN return_1s IS NOT NULL THEN tick_count_60s END) > 0
            THEN covar_samp(CASE WHEN tick_count_60s IS NOT NULL THEN return_1s END, CASE WHEN return_1s IS NOT NULL THEN tick_count_60s END)
                 / (stddev_samp(CASE WHEN tick_count_60s IS NOT NULL THEN return_1s END) * stddev_samp(CASE WHEN return_1s IS NOT NULL THEN tick_count_60s END)) END AS correlation
FROM ds GROUP BY dataset
UNION ALL SELECT dataset, 'return_1s' AS column_a, 'realized_vol_15s' AS column_b, COUNT(*) FILTER (WHERE return_1s IS NOT NULL AND realized_vol_15s IS NOT NULL)::BIGINT AS pairs,
       CASE WHEN COUNT(*) FILTER (WHERE return_1s IS NOT NULL AND realized_vol_15s IS NOT NULL) >= 2
             AND stddev_samp(CASE WHEN realized_vol_15s IS NOT NULL THEN return_1s END) > 0 AND stddev_samp(CASE WHEN return_1s IS NOT NULL THEN realized_vol_15s END) > 0
            THEN covar_samp(CASE WHEN realized_vol_15s IS NOT NULL THEN return_1s END, CASE WHEN return_1s IS NOT NULL THEN realized_vol_15s END)
                 / (stddev_samp(CASE WHEN realized_vol_15s IS NOT NULL THEN return_1s END) * stddev_samp(CASE WHEN return_1s IS NOT NULL THEN realized_vol_15s END)) END AS correlation
FROM ds GROUP BY dataset
UNION ALL SELECT dataset, 'return_1s' AS column_a, 'realized_vol_60s' AS column_b, COUNT(*) FILTER (WHERE return_1s IS NOT NULL AND realized_vol_60s IS NOT NULL)::BIGINT AS pairs,
       CASE WHEN COUNT(*) FILTER (WHERE return_1s IS NOT NULL AND realized_vol_60s IS NOT NULL) >= 2
             AND stddev_samp(CASE WHEN realized_vol_60s IS NOT NULL THEN return_1s END) > 0 AND stddev_samp(CASE WHEN return_1s IS NOT NULL THEN realized_vol_60s END) > 0
            THEN covar_samp(CASE WHEN realized_vol_60s IS NOT NULL THEN return_1s END, CASE WHEN return_1s IS NOT NULL THEN realized_vol_60s END)
                 / (stddev_samp(CASE WHEN realized_vol_60s IS NOT NULL THEN return_1s END) * stddev_samp(CASE WHEN return_1s IS NOT NULL THEN realized_vol_60s END)) END AS correlation
FROM ds GROUP BY dataset
UNION ALL SELECT dataset, 'return_1s' AS column_a, 'price_range_15s' AS column_b, COUNT(*) FILTER (WHERE return_1s IS NOT NULL AND price_range_15s IS NOT NULL)::BIGINT AS pairs,
       CASE WHEN COUNT(*) FILTER (WHERE return_1s IS NOT NULL AND price_range_15s IS NOT NULL) >= 2
             AND stddev_samp(CASE WHEN price_range_15s IS NOT NULL THEN return_1s END) > 0 AND stddev_samp(CASE WHEN return_1s IS NOT NULL THEN price_range_15s END) > 0
            THEN covar_samp(CASE WHEN price_range_15s IS NOT NULL THEN return_1s END, CASE WHEN return_1s IS NOT NULL THEN price_range_15s END)
                 / (stddev_samp(CASE WHEN price_range_15s IS NOT NULL THEN return_1s END) * stddev_samp(CASE WHEN return_1s IS NOT NULL THEN price_range_15s END)) END AS correlation
FROM ds GROUP BY dataset
UNION ALL SELECT dataset, 'return_1s' AS column_a, 'price_range_60s' AS column_b, COUNT(*) FILTER (WHERE return_1s IS NOT NULL AND price_range_60s IS NOT NULL)::BIGINT AS pairs,
       CASE WHEN COUNT(*) FILTER (WHERE return_1s IS NOT NULL AND price_range_60s IS NOT NULL) >= 2
             AND stddev_samp(CASE WHEN price_range_60s IS NOT NULL THEN return_1s END) > 0 AND stddev_samp(CASE WHEN return_1s IS NOT NULL THEN price_range_60s END) > 0
            THEN covar_samp(CASE WHEN price_range_60s IS NOT NULL THEN return_1s END, CASE WHEN return_1s IS NOT NULL THEN price_range_60s END)
                 / (stddev_samp(CASE WHEN price_range_60s IS NOT NULL THEN return_1s END) * stddev_samp(CASE WHEN return_1s IS NOT NULL THEN price_range_60s END)) END AS correlation
FROM ds GROUP BY dataset
UNION ALL SELECT dataset, 'return_1s' AS column_a, 'ewma_abs_return' AS column_b, COUNT(*) FILTER (WHERE return_1s IS NOT NULL AND ewma_abs_return IS NOT NULL)::BIGINT AS pairs,
       CASE WHEN COUNT(*) FILTER (WHERE return_1s IS NOT NULL AND ewma_abs_return IS NOT NULL) >= 2
             AND stddev_samp(CASE WHEN ewma_abs_return IS NOT NULL THEN return_1s END) > 0 AND stddev_samp(CASE WHEN return_1s IS NOT NULL THEN ewma_abs_return END) > 0
            THEN covar_samp(CASE WHEN ewma_abs_return IS NOT NULL THEN return_1s END, CASE WHEN return_1s IS NOT NULL THEN ewma_abs_return END)
                 / (stddev_samp(CASE WHEN ewma_abs_return IS NOT NULL THEN return_1s END) * stddev_samp(CASE WHEN return_1s IS NOT NULL THEN ewma_abs_return END)) END AS correlation
FROM ds GROUP BY dataset
UNION ALL SELECT dataset, 'return_1s' AS column_a, 'sigma_future_60s' AS column_b, COUNT(*) FILTER (WHERE return_1s IS NOT NULL AND sigma_future_60s IS NOT NULL)::BIGINT AS pairs,
       CASE WHEN COUNT(*) FILTER (WHERE return_1s IS NOT NULL AND sigma_future_60s IS NOT NULL) >= 2
             AND stddev_samp(CASE WHEN sigma_future_60s IS NOT NULL THEN return_1s END) > 0 AND stddev_samp(CASE WHEN return_1s IS NOT NULL THEN sigma_future_60s END) > 0
            THEN covar_samp(CASE WHEN sigma_future_60s IS NOT NULL THEN return_1s END, CASE WHEN return_1s IS NOT NULL THEN sigma_future_60s END)
                 / (stddev_samp(CASE WHEN sigma_future_60s IS NOT NULL THEN return_1s END) * stddev_samp(CASE WHEN return_1s IS NOT NULL THEN sigma_future_60s END)) END AS correlation
FROM ds GROUP BY dataset
UNION ALL SELECT dataset, 'spread_bps' AS column_a, 'tick_count_5s' AS column_b, COUNT(*) FILTER (WHERE spread_bps IS NOT NULL AND tick_count_5s IS NOT NULL)::BIGINT AS pairs,
       CASE WHEN COUNT(*) FILTER (WHERE spread_bps IS NOT NULL AND tick_count_5s IS NOT NULL) >= 2
             AND stddev_samp(CASE WHEN tick_count_5s IS NOT NULL THEN spread_bps END) > 0 AND stddev_samp(CASE WHEN spread_bps IS NOT NULL THEN tick_count_5s END) > 0
            THEN covar_samp(CASE WHEN tick_count_5s IS NOT NULL THEN spread_bps END, CASE WHEN spread_bps IS NOT NULL THEN tick_count_5s END)
                 / (stddev_samp(CASE WHEN tick_count_5s IS NOT NULL THEN spread_bps END) * stddev_samp(CASE WHEN spread_bps IS NOT NULL THEN tick_count_5s END)) END AS correlation
FROM ds GROUP BY dataset
UNION ALL SELECT dataset, 'spread_bps' AS column_a, 'tick_count_15s' AS column_b, COUNT(*) FILTER (WHERE spread_bps IS NOT NULL AND tick_count_15s IS NOT NULL)::BIGINT AS pairs,
       CASE WHEN COUNT(*) FILTER (WHERE spread_bps IS NOT NULL AND tick_count_15s IS NOT NULL) >= 2
             AND stddev_samp(CASE WHEN tick_count_15s IS NOT NULL THEN spread_bps END) > 0 AND stddev_samp(CASE WHEN spread_bps IS NOT NULL THEN tick_count_15s END) > 0
            THEN covar_samp(CASE WHEN tick_count_15s IS NOT NULL THEN spread_bps END, CASE WHEN spread_bps IS NOT NULL THEN tick_count_15s END)
                 / (stddev_samp(CASE WHEN tick_count_15s IS NOT NULL THEN spread_bps END) * stddev_samp(CASE WHEN spread_bps IS NOT NULL THEN tick_count_15s END)) END AS correlation
FROM ds GROUP BY dataset
UNION ALL SELECT dataset, 'spread_bps' AS column_a, 'tick_count_60s' AS column_b, COUNT(*) FILTER (WHERE spread_bps IS NOT NULL AND tick_count_60s IS NOT NULL)::BIGINT AS pairs,
       CASE WHEN COUNT(*) FILTER (WHERE spread_bps IS NOT NULL AND tick_count_60s IS NOT NULL) >= 2
             AND stddev_samp(CASE WHEN tick_count_60s IS NOT NULL THEN spread_bps END) > 0 AND stddev_samp(CASE WHEN spread_bps IS NOT NULL THEN tick_count_60s END) > 0
            THEN covar_samp(CASE WHEN tick_count_60s IS NOT NULL THEN spread_bps END, CASE WHEN spread_bps IS NOT NULL THEN tick_count_60s END)
                 / (stddev_samp(CASE WHEN tick_count_60s IS NOT NULL THEN spread_bps END) * stddev_samp(CASE WHEN spread_bps IS NOT NULL THEN tick_count_60s END)) END AS correlation
FROM ds GROUP BY dataset
UNION ALL SELECT dataset, 'spread_bps' AS column_a, 'realized_vol_15s' AS column_b, COUNT(*) FILTER (WHERE spread_bps IS NOT NULL AND realized_vol_15s IS NOT NULL)::BIGINT AS pairs,
       CASE WHEN COUNT(*) FILTER (WHERE spread_bps IS NOT NULL AND realized_vol_15s IS NOT NULL) >= 2
             AND stddev_samp(CASE WHEN realized_vol_15s IS NOT NULL THEN spread_bps END) > 0 AND stddev_samp(CASE WHEN spread_bps IS NOT NULL THEN realized_vol_15s END) > 0
            THEN covar_samp(CASE WHEN realized_vol_15s IS NOT NULL THEN spread_bps END, CASE WHEN spread_bps IS NOT NULL THEN realized_vol_15s END)
                 / (stddev_samp(CASE WHEN realized_vol_15s IS NOT NULL THEN spread_bps END) * stddev_samp(CASE WHEN spread_bps IS NOT NULL THEN realized_vol_15s END)) END AS correlation
FROM ds GROUP BY dataset
UNION ALL SELECT dataset, 'spread_bps' AS column_a, 'realized_vol_60s' AS column_b, COUNT(*) FILTER (WHERE spread_bps IS NOT NULL AND realized_vol_60s IS NOT NULL)::BIGINT AS pairs,
       CASE WHEN COUNT(*) FILTER (WHERE spread_bps IS NOT NULL AND realized_vol_60s IS NOT NULL) >= 2
             AND stddev_samp(CASE WHEN realized_vol_60s IS NOT NULL THEN spread_bps END) > 0 AND stddev_samp(CASE WHEN spread_bps IS NOT NULL THEN realized_vol_60s END) > 0
            THEN covar_samp(CASE WHEN realized_vol_60s IS NOT NULL THEN spread_bps END, CASE WHEN spread_bps IS NOT NULL THEN realized_vol_60s END)
                 / (stddev_samp(CASE WHEN realized_vol_60s IS NOT NULL THEN spread_bps END) * stddev_samp(CASE WHEN spread_bps IS NOT NULL THEN realized_vol_60s END)) END AS correlation
FROM ds GROUP BY dataset
UNION ALL SELECT dataset, 'spread_bps' AS column_a, 'price_range_15s' AS column_b, COUNT(*) FILTER (WHERE spread_bps IS NOT NULL AND price_range_15s IS NOT NULL)::BIGINT AS pairs,
       CASE WHEN COUNT(*) FILTER (WHERE spread_bps IS NOT NULL AND price_range_15s IS NOT NULL) >= 2
             AND stddev_samp(CASE WHEN price_range_15s IS NOT NULL THEN spread_bps END) > 0 AND stddev_samp(CASE WHEN spread_bps IS NOT NULL THEN price_range_15s END) > 0
            THEN covar_samp(CASE WHEN price_range_15s IS NOT NULL THEN spread_bps END, CASE WHEN spread_bps IS NOT NULL THEN price_range_15s END)
                 / (stddev_samp(CASE WHEN price_range_15s IS NOT NULL THEN spread_bps END) * stddev_samp(CASE WHEN spread_bps IS NOT NULL THEN price_range_15s END)) END AS correlation
FROM ds GROUP BY dataset
UNION ALL SELECT dataset, 'spread_bps' AS column_a, 'price_range_60s' AS column_b, COUNT(*) FILTER (WHERE spread_bps IS NOT NULL AND price_range_60s IS NOT NULL)::BIGINT AS pairs,
       CASE WHEN COUNT(*) FILTER (WHERE spread_bps IS NOT NULL AND price_range_60s IS NOT NULL) >= 2
             AND stddev_samp(CASE WHEN price_range_60s IS NOT NULL THEN spread_bps END) > 0 AND stddev_samp(CASE WHEN spread_bps IS NOT NULL THEN price_range_60s END) > 0
            THEN covar_samp(CASE WHEN price_range_60s IS NOT NULL THEN spread_bps END, CASE WHEN spread_bps IS NOT NULL THEN price_range_60s END)
                 / (stddev_samp(CASE WHEN price_range_60s IS NOT NULL THEN spread_bps END) * stddev_samp(CASE WHEN spread_bps IS NOT NULL THEN price_range_60s END)) END AS correlation
FROM ds GROUP BY dataset
UNION ALL SELECT dataset, 'spread_bps' AS column_a, 'ewma_abs_return' AS column_b, COUNT(*) FILTER (WHERE spread_bps IS NOT NULL AND ewma_abs_return IS NOT NULL)::BIGINT AS pairs,
       CASE WHEN COUNT(*) FILTER (WHERE spread_bps IS NOT NULL AND ewma_abs_return IS NOT NULL) >= 2
             AND stddev_samp(CASE WHEN ewma_abs_return IS NOT NULL THEN spread_bps END) > 0 AND stddev_samp(CASE WHEN spread_bps IS NOT NULL THEN ewma_abs_return END) > 0
            THEN covar_samp(CASE WHEN ewma_abs_return IS NOT NULL THEN spread_bps END, CASE WHEN spread_bps IS NOT NULL THEN ewma_abs_return END)
                 / (stddev_samp(CASE WHEN ewma_abs_return IS NOT NULL THEN spread_bps END) * stddev_samp(CASE WHEN spread_bps IS NOT NULL THEN ewma_abs_return END)) END AS correlation
FROM ds GROUP BY dataset
UNION ALL SELECT dataset, 'spread_bps' AS column_a, 'sigma_future_60s' AS column_b, COUNT(*) FILTER (WHERE spread_bps IS NOT NULL AND sigma_future_60s IS NOT NULL)::BIGINT AS pairs,
       CASE WHEN COUNT(*) FILTER (WHERE spread_bps IS NOT NULL AND sigma_future_60s IS NOT NULL) >= 2
             AND stddev_samp(CASE WHEN sigma_future_60s IS NOT NULL THEN spread_bps END) > 0 AND stddev_samp(CASE WHEN spread_bps IS NOT NULL THEN sigma_future_60s END) > 0
            THEN covar_samp(CASE WHEN sigma_future_60s IS NOT NULL THEN spread_bps END, CASE WHEN spread_bps IS NOT NULL THEN sigma_future_60s END)
                 / (stddev_samp(CASE WHEN sigma_future_60s IS NOT NULL THEN spread_bps END) * stddev_samp(CASE WHEN spread_bps IS NOT NULL THEN sigma_future_60s END)) END AS correlation
FROM ds GROUP BY dataset
UNION ALL SELECT dataset, 'tick_count_5s' AS column_a, 'tick_count_15s' AS column_b, COUNT(*) FILTER (WHERE tick_count_5s IS NOT NULL AND tick_count_15s IS NOT NULL)::BIGINT AS pairs,
       CASE WHEN COUNT(*) FILTER (WHERE tick_count_5s IS NOT NULL AND tick_count_15s IS NOT NULL) >= 2
             AND stddev_samp(CASE WHEN tick_count_15s IS NOT NULL THEN tick_count_5s END) > 0 AND stddev_samp(CASE WHEN tick_count_5s IS NOT NULL THEN tick_count_15s END) > 0
            THEN covar_samp(CASE WHEN tick_count_15s IS NOT NULL THEN tick_count_5s END, CASE WHEN tick_count_5s IS NOT NULL THEN tick_count_15s END)
                 / (stddev_samp(CASE WHEN tick_count_15s IS NOT NULL THEN tick_count_5s END) * stddev_samp(CASE WHEN tick_count_5s IS NOT NULL THEN tick_count_15s END)) END AS correlation
FROM ds GROUP BY dataset
UNION ALL SELECT dataset, 'tick_count_5s' AS column_a, 'tick_count_60s' AS column_b, COUNT(*) FILTER (WHERE tick_count_5s IS NOT NULL AND tick_count_60s IS NOT NULL)::BIGINT AS pairs,
       CASE WHEN COUNT(*) FILTER (WHERE tick_count_5s IS NOT NULL AND tick_count_60s IS NOT NULL) >= 2
             AND stddev_samp(CASE WHEN tick_count_60s IS NOT NULL THEN tick_count_5s END) > 0 AND stddev_samp(CASE WHEN tick_count_5s IS NOT NULL THEN tick_count_60s END) > 0
            THEN covar_samp(CASE WHEN tick_count_60s IS NOT NULL THEN tick_count_5s END, CASE WHEN tick_count_5s IS NOT NULL THEN tick_count_60s END)
                 / (stddev_samp(CASE WHEN tick_count_60s IS NOT NULL THEN tick_count_5s END) * stddev_samp(CASE WHEN tick_count_5s IS NOT NULL THEN tick_count_60s END)) END AS correlation
FROM ds GROUP BY dataset
UNION ALL SELECT dataset, 'tick_count_5s' AS column_a, 'realized_vol_15s' AS column_b, COUNT(*) FILTER (WHERE tick_count_5s IS NOT NULL AND realized_vol_15s IS NOT NULL)::BIGINT AS pairs,
       CASE WHEN COUNT(*) FILTER (WHERE tick_count_5s IS NOT NULL AND realized_vol_15s IS NOT NULL) >= 2
             AND stddev_samp(CASE WHEN realized_vol_15s IS NOT NULL THEN tick_count_5s END) > 0 AND stddev_samp(CASE WHEN tick_count_5s IS NOT NULL THEN realized_vol_15s END) > 0
            THEN covar_samp(CASE WHEN realized_vol_15s IS NOT NULL THEN tick_count_5s END, CASE WHEN tick_count_5s IS NOT NULL THEN realized_vol_15s END)
                 / (stddev_samp(CASE WHEN realized_vol_15s IS NOT NULL THEN tick_count_5s END) * stddev_samp(CASE WHEN tick_count_5s IS NOT NULL THEN realized_vol_15s END)) END AS correlation
FROM ds GROUP BY dataset
UNION ALL SELECT dataset, 'tick_count_5s' AS column_a, 'realized_vol_60s' AS column_b, COUNT(*) FILTER (WHERE tick_count_5s IS NOT NULL AND realized_vol_60s IS NOT NULL)::BIGINT AS pairs,
       CASE WHEN COUNT(*) FILTER (WHERE tick_count_5s IS NOT NULL AND realized_vol_60s IS NOT NULL) >= 2
             AND stddev_samp(CASE WHEN realized_vol_60s IS NOT NULL THEN tick_count_5s END) > 0 AND stddev_samp(CASE WHEN tick_count_5s IS NOT NULL THEN realized_vol_60s END) > 0
            THEN covar_samp(CASE WHEN realized_vol_60s IS NOT NULL THEN tick_count_5s END, CASE WHEN tick_count_5s IS NOT NULL THEN realized_vol_60s END)
                 / (stddev_samp(CASE WHEN realized_vol_60s IS NOT NULL THEN tick_count_5s END) * stddev_samp(CASE WHEN tick_count_5s IS NOT NULL THEN realized_vol_60s END)) END AS correlation
FROM ds GROUP BY dataset
UNION ALL SELECT dataset, 'tick_count_5s' AS column_a, 'price_range_15s' AS column_b, COUNT(*) FILTER (WHERE tick_count_5s IS NOT NULL AND price_range_15s IS NOT NULL)::BIGINT AS pairs,
       CASE WHEN COUNT(*) FILTER (WHERE tick_count_5s IS NOT NULL AND price_range_15s IS NOT NULL) >= 2
             AND stddev_samp(CASE WHEN price_range_15s IS NOT NULL THEN tick_count_5s END) > 0 AND stddev_samp(CASE WHEN tick_count_5s IS NOT NULL THEN price_range_15s END) > 0
            THEN covar_samp(CASE WHEN price_range_15s IS NOT NULL THEN tick_count_5s END, CASE WHEN tick_count_5s IS NOT NULL THEN price_range_15s END)
                 / (stddev_samp(CASE WHEN price_range_15s IS NOT NULL THEN tick_count_5s END) * stddev_samp(CASE WHEN tick_count_5s IS NOT NULL THEN price_range_15s END)) END AS correlation
FROM ds GROUP BY dataset
UNION ALL SELECT dataset, 'tick_count_5s' AS column_a, 'price_range_60s' AS column_b, COUNT(*) FILTER (WHERE tick_count_5s IS NOT NULL AND price_range_60s IS NOT NULL)::BIGINT AS pairs,
       CASE WHEN COUNT(*) FILTER (WHERE tick_count_5s IS NOT NULL AND price_range_60s IS NOT NULL) >= 2
             AND stddev_samp(CASE WHEN price_range_60s IS NOT NULL THEN tick_count_5s END) > 0 AND stddev_samp(CASE WHEN tick_count_5s IS NOT NULL THEN price_range_60s END) > 0
            THEN covar_samp(CASE WHEN price_range_60s IS NOT NULL THEN tick_count_5s END, CASE WHEN tick_count_5s IS NOT NULL THEN price_range_60s END)
                 / (stddev_samp(CASE WHEN price_range_60s IS NOT NULL THEN tick_count_5s END) * stddev_samp(CASE WHEN tick_count_5s IS NOT NULL THEN price_range_60s END)) END AS correlation
FROM ds GROUP BY dataset
UNION ALL SELECT dataset, 'tick_count_5s' AS column_a, 'ewma_abs_return' AS column_b, COUNT(*) FILTER (WHERE tick_count_5s IS NOT NULL AND ewma_abs_return IS NOT NULL)::BIGINT AS pairs,
       CASE WHEN COUNT(*) FILTER (WHERE tick_count_5s IS NOT NULL AND ewma_abs_return IS NOT NULL) >= 2
             AND stddev_samp(CASE WHEN ewma_abs_return IS NOT NULL THEN tick_count_5s END) > 0 AND stddev_samp(CASE WHEN tick_count_5s IS NOT NULL THEN ewma_abs_return END) > 0
            THEN covar_samp(CASE WHEN ewma_abs_return IS NOT NULL THEN tick_count_5s END, CASE WHEN tick_count_5s IS NOT NULL THEN ewma_abs_return END)
                 / (stddev_samp(CASE WHEN ewma_abs_return IS NOT NULL THEN tick_count_5s END) * stddev_samp(CASE WHEN tick_count_5s IS NOT NULL THEN ewma_abs_return END)) END AS correlation
FROM ds GROUP BY dataset
UNION ALL SELECT dataset, 'tick_count_5s' AS column_a, 'sigma_future_60s' AS column_b, COUNT(*) FILTER (WHERE tick_count_5s IS NOT NULL AND sigma_future_60s IS NOT NULL)::BIGINT AS pairs,
       CASE WHEN COUNT(*) FILTER (WHERE tick_count_5s IS NOT NULL AND sigma_future_60s IS NOT NULL) >= 2
             AND stddev_samp(CASE WHEN sigma_future_60s IS NOT NULL THEN tick_count_5s END) > 0 AND stddev_samp(CASE WHEN tick_count_5s IS NOT NULL THEN sigma_future_60s END) > 0
            THEN covar_samp(CASE WHEN sigma_future_60s IS NOT NULL THEN tick_count_5s END, CASE WHEN tick_count_5s IS NOT NULL THEN sigma_future_60s END)
                 / (stddev_samp(CASE WHEN sigma_future_60s IS NOT NULL THEN tick_count_5s END) * stddev_samp(CASE WHEN tick_count_5s IS NOT NULL THEN sigma_future_60s END)) END AS correlation
FROM ds GROUP BY dataset
UNION ALL SELECT dataset, 'tick_count_15s' AS column_a, 'tick_count_60s' AS column_b, COUNT(*) FILTER (WHERE tick_count_15s IS NOT NULL AND tick_count_60s IS NOT NULL)::BIGINT AS pairs,
       CASE WHEN COUNT(*) FILTER (WHERE tick_count_15s IS NOT NULL AND tick_count_60s IS NOT NULL) >= 2
             AND stddev_samp(CASE WHEN tick_count_60s IS NOT NULL THEN tick_count_15s END) > 0 AND stddev_samp(CASE WHEN tick_count_15s IS NOT NULL THEN tick_count_60s END) > 0
            THEN covar_samp(CASE WHEN tick_count_60s IS NOT NULL THEN tick_count_15s END, CASE WHEN tick_count_15s IS NOT NULL THEN tick_count_60s END)
                 / (stddev_samp(CASE WHEN tick_count_60s IS NOT NULL THEN tick_count_15s END) * stddev_samp(CASE WHEN tick_count_15s IS NOT NULL THEN tick_count_60s END)) END AS correlation
FROM ds GROUP BY dataset
UNION ALL SELECT dataset, 'tick_count_15s' AS column_a, 'realized_vol_15s' AS column_b, COUNT(*) FILTER (WHERE tick_count_15s IS NOT NULL AND realized_vol_15s IS NOT NULL)::BIGINT AS pairs,
       CASE WHEN COUNT(*) FILTER (WHERE tick_count_15s IS NOT NULL AND realized_vol_15s IS NOT NULL) >= 2
             AND stddev_samp(CASE WHEN realized_vol_15s IS NOT NULL THEN tick_count_15s END) > 0 AND stddev_samp(CASE WHEN tick_count_15s IS NOT NULL THEN realized_vol_15s END) > 0
            THEN covar_samp(CASE WHEN realized_vol_15s IS NOT NULL THEN tick_count_15s END, CASE WHEN tick_count_15s IS NOT NULL THEN realized_vol_15s END)
                 / (stddev_samp(CASE WHEN realized_vol_15s IS NOT NULL THEN tick_count_15s END) * stddev_samp(CASE WHEN tick_count_15s IS NOT NULL THEN realized_vol_15s END)) END AS correlation
FROM ds GROUP BY dataset
UNION ALL SELECT dataset, 'tick_count_15s' AS column_a, 'realized_vol_60s' AS column_b, COUNT(*) FILTER (WHERE tick_count_15s IS NOT NULL AND realized_vol_60s IS NOT NULL)::BIGINT AS pairs,
       CASE WHEN COUNT(*) FILTER (WHERE tick_count_15s IS NOT NULL AND realized_vol_60s IS NOT NULL) >= 2
             AND stddev_samp(CASE WHEN realized_vol_60s IS NOT NULL THEN tick_count_15s END) > 0 AND stddev_samp(CASE WHEN tick_count_15s IS NOT NULL THEN realized_vol_60s END) > 0
            THEN covar_samp(CASE WHEN realized_vol_60s IS NOT NULL THEN tick_count_15s END, CASE WHEN tick_count_15s IS NOT NULL THEN realized_vol_60s END)
                 / (stddev_samp(CASE WHEN realized_vol_60s IS NOT NULL THEN tick_count_15s END) * stddev_samp(CASE WHEN tick_count_15s IS NOT NULL THEN realized_vol_60s END)) END AS correlation
FROM ds GROUP BY dataset
UNION ALL SELECT dataset, 'tick_count_15s' AS column_a, 'price_range_15s' AS column_b, COUNT(*) FILTER (WHERE tick_count_15s IS NOT NULL AND price_range_15s IS NOT NULL)::BIGINT AS pairs,
       CASE WHEN COUNT(*) FILTER (WHERE tick_count_15s IS NOT NULL AND price_range_15s IS NOT NULL) >= 2
             AND stddev_samp(CASE WHEN price_range_15s IS NOT NULL THEN tick_count_15s END) > 0 AND stddev_samp(CASE WHEN tick_count_15s IS NOT NULL THEN price_range_15s END) > 0
            THEN covar_samp(CASE WHEN price_range_15s IS NOT NULL THEN tick_count_15s END, CASE WHEN tick_count_15s IS NOT NULL THEN price_range_15s END)
                 / (stddev_samp(CASE WHEN price_range_15s IS NOT NULL THEN tick_count_15s END) * stddev_samp(CASE WHEN tick_count_15s IS NOT NULL THEN price_range_15s END)) END AS correlation
FROM ds GROUP BY dataset
UNION ALL SELECT dataset, 'tick_count_15s' AS column_a, 'price_range_60s' AS column_b, COUNT(*) FILTER (WHERE tick_count_15s IS NOT NULL AND price_range_60s IS NOT NULL)::BIGINT AS pairs,
       CASE WHEN COUNT(*) FILTER (WHERE tick_count_15s IS NOT NULL AND price_range_60s IS NOT NULL) >= 2
             AND stddev_samp(CASE WHEN price_range_60s IS NOT NULL THEN tick_count_15s END) > 0 AND stddev_samp(CASE WHEN tick_count_15s IS NOT NULL THEN price_range_60s END) > 0
            THEN covar_samp(CASE WHEN price_range_60s IS NOT NULL THEN tick_count_15s END, CASE WHEN tick_count_15s IS NOT NULL THEN price_range_60s END)
                 / (stddev_samp(CASE WHEN price_range_60s IS NOT NULL THEN tick_count_15s END) * stddev_samp(CASE WHEN tick_count_15s IS NOT NULL THEN price_range_60s END)) END AS correlation
FROM ds GROUP BY dataset
UNION ALL SELECT dataset, 'tick_count_15s' AS column_a, 'ewma_abs_return' AS column_b, COUNT(*) FILTER (WHERE tick_count_15s IS NOT NULL AND ewma_abs_return IS NOT NULL)::BIGINT AS pairs,
       CASE WHEN COUNT(*) FILTER (WHERE tick_count_15s IS NOT NULL AND ewma_abs_return IS NOT NULL) >= 2
             AND stddev_samp(CASE WHEN ewma_abs_return IS NOT NULL THEN tick_count_15s END) > 0 AND stddev_samp(CASE WHEN tick_count_15s IS NOT NULL THEN ewma_abs_return END) > 0
            THEN covar_samp(CASE WHEN ewma_abs_return IS NOT NULL THEN tick_count_15s END, CASE WHEN tick_count_15s IS NOT NULL THEN ewma_abs_return END)
                 / (stddev_samp(CASE WHEN ewma_abs_return IS NOT NULL THEN tick_count_15s END) * stddev_samp(CASE WHEN tick_count_15s IS NOT NULL THEN ewma_abs_return END)) END AS correlation
FROM ds GROUP BY dataset
UNION ALL SELECT dataset, 'tick_count_15s' AS column_a, 'sigma_future_60s' AS column_b, COUNT(*) FILTER (WHERE tick_count_15s IS NOT NULL AND sigma_future_60s IS NOT NULL)::BIGINT AS pairs,
       CASE WHEN COUNT(*) FILTER (WHERE tick_count_15s IS NOT NULL AND sigma_future_60s IS NOT NULL) >= 2
             AND stddev_samp(CASE WHEN sigma_future_60s IS NOT NULL THEN tick_count_15s END) > 0 AND stddev_samp(CASE WHEN tick_count_15s IS NOT NULL THEN sigma_future_60s END) > 0
            THEN covar_samp(CASE WHEN sigma_future_60s IS NOT NULL THEN tick_count_15s END, CASE WHEN tick_count_15s IS NOT NULL THEN sigma_future_60s END)
                 / (stddev_samp(CASE WHEN sigma_future_60s IS NOT NULL THEN tick_count_15s END) * stddev_samp(CASE WHEN tick_count_15s IS NOT NULL THEN sigma_future_60s END)) END AS correlation
FROM ds GROUP BY dataset
UNION ALL SELECT dataset, 'tick_count_60s' AS column_a, 'realized_vol_15s' AS column_b, COUNT(*) FILTER (WHERE tick_count_60s IS NOT NULL AND realized_vol_15s IS NOT NULL)::BIGINT AS pairs,
       CASE WHEN COUNT(*) FILTER (WHERE tick_count_60s IS NOT NULL AND realized_vol_15s IS NOT NULL) >= 2
             AND stddev_samp(CASE WHEN realized_vol_15s IS NOT NULL THEN tick_count_60s END) > 0 AND stddev_samp(CASE WHEN tick_count_60s IS NOT NULL THEN realized_vol_15s END) > 0
            THEN covar_samp(CASE WHEN realized_vol_15s IS NOT NULL THEN tick_count_60s END, CASE WHEN tick_count_60s IS NOT NULL THEN realized_vol_15s END)
                 / (stddev_samp(CASE WHEN realized_vol_15s IS NOT NULL THEN tick_count_60s END) * stddev_samp(CASE WHEN tick_count_60s IS NOT NULL THEN realized_vol_15s END)) END AS correlation
FROM ds GROUP BY dataset
UNION ALL SELECT dataset, 'tick_count_60s' AS column_a, 'realized_vol_60s' AS column_b, COUNT(*) FILTER (WHERE tick_count_60s IS NOT NULL AND realized_vol_60s IS NOT NULL)::BIGINT AS pairs,
       CASE WHEN COUNT(*) FILTER (WHERE tick_count_60s IS NOT NULL AND realized_vol_60s IS NOT NULL) >= 2
             AND stddev_samp(CASE WHEN realized_vol_60s IS NOT NULL THEN tick_count_60s END) > 0 AND stddev_samp(CASE WHEN tick_count_60s IS NOT NULL THEN realized_vol_60s END) > 0
            THEN covar_samp(CASE WHEN realized_vol_60s IS NOT NULL THEN tick_count_60s END, CASE WHEN tick_count_60s IS NOT NULL THEN realized_vol_60s END)
                 / (stddev_samp(CASE WHEN realized_vol_60s IS NOT NULL THEN tick_count_60s END) * stddev_samp(CASE WHEN tick_count_60s IS NOT NULL THEN realized_vol_60s END)) END AS correlation
FROM ds GROUP BY dataset
UNION ALL SELECT dataset, 'tick_count_60s' AS column_a, 'price_range_15s' AS column_b, COUNT(*) FILTER (WHERE tick_count_60s IS NOT NULL AND price_range_15s IS NOT NULL)::BIGINT AS pairs,
       CASE WHEN COUNT(*) FILTER (WHERE tick_count_60s IS NOT NULL AND price_range_15s IS NOT NULL) >= 2
             AND stddev_samp(CASE WHEN price_range_15s IS NOT NULL THEN tick_count_60s END) > 0 AND stddev_samp(CASE WHEN tick_count_60s IS NOT NULL THEN price_range_15s END) > 0
            THEN covar_samp(CASE WHEN price_range_15s IS NOT NULL THEN tick_count_60s END, CASE WHEN tick_count_60s IS NOT NULL THEN price_range_15s END)
                 / (stddev_samp(CASE WHEN price_range_15s IS NOT NULL THEN tick_count_60s END) * stddev_samp(CASE WHEN tick_count_60s IS NOT NULL THEN price_range_15s END)) END AS correlation
FROM ds GROUP BY dataset
UNION ALL SELECT dataset, 'tick_count_60s' AS column_a, 'price_range_60s' AS column_b, COUNT(*) FILTER (WHERE tick_count_60s IS NOT NULL AND price_range_60s IS NOT NULL)::BIGINT AS pairs,
       CASE WHEN COUNT(*) FILTER (WHERE tick_count_60s IS NOT NULL AND price_range_60s IS NOT NULL) >= 2
             AND stddev_samp(CASE WHEN price_range_60s IS NOT NULL THEN tick_count_60s END) > 0 AND stddev_samp(CASE WHEN tick_count_60s IS NOT NULL THEN price_range_60s END) > 0
            THEN covar_samp(CASE WHEN price_range_60s IS NOT NULL THEN tick_count_60s END, CASE WHEN tick_count_60s IS NOT NULL THEN price_range_60s END)
                 / (stddev_samp(CASE WHEN price_range_60s IS NOT NULL THEN tick_count_60s END) * stddev_samp(CASE WHEN tick_count_60s IS NOT NULL THEN price_range_60s END)) END AS correlation
FROM ds GROUP BY dataset
UNION ALL SELECT dataset, 'tick_count_60s' AS column_a, 'ewma_abs_return' AS column_b, COUNT(*) FILTER (WHERE tick_count_60s IS NOT NULL AND ewma_abs_return IS NOT NULL)::BIGINT AS pairs,
       CASE WHEN COUNT(*) FILTER (WHERE tick_count_60s IS NOT NULL AND ewma_abs_return IS NOT NULL) >= 2
             AND stddev_samp(CASE WHEN ewma_abs_return IS NOT NULL THEN tick_count_60s END) > 0 AND stddev_samp(CASE WHEN tick_count_60s IS NOT NULL THEN ewma_abs_return END) > 0
            THEN covar_samp(CASE WHEN ewma_abs_return IS NOT NULL THEN tick_count_60s END, CASE WHEN tick_count_60s IS NOT NULL THEN ewma_abs_return END)
                 / (stddev_samp(CASE WHEN ewma_abs_return IS NOT NULL THEN tick_count_60s END) * stddev_samp(CASE WHEN tick_count_60s IS NOT NULL THEN ewma_abs_return END)) END AS correlation
FROM ds GROUP BY dataset
UNION ALL SELECT dataset, 'tick_count_60s' AS column_a, 'sigma_future_60s' AS column_b, COUNT(*) FILTER (WHERE tick_count_60s IS NOT NULL AND sigma_future_60s IS NOT NULL)::BIGINT AS pairs,
       CASE WHEN COUNT(*) FILTER (WHERE tick_count_60s IS NOT NULL AND sigma_future_60s IS NOT NULL) >= 2
             AND stddev_samp(CASE WHEN sigma_future_60s IS NOT NULL THEN tick_count_60s END) > 0 AND stddev_samp(CASE WHEN tick_count_60s IS NOT NULL THEN sigma_future_60s END) > 0
            THEN covar_samp(CASE WHEN sigma_future_60s IS NOT NULL THEN tick_count_60s END, CASE WHEN tick_count_60s IS NOT NULL THEN sigma_future_60s END)
                 / (stddev_samp(CASE WHEN sigma_future_60s IS NOT NULL THEN tick_count_60s END) * stddev_samp(CASE WHEN tick_count_60s IS NOT NULL THEN sigma_future_60s END)) END AS correlation
FROM ds GROUP BY dataset
UNION ALL SELECT dataset, 'realized_vol_15s' AS column_a, 'realized_vol_60s' AS column_b, COUNT(*) FILTER (WHERE realized_vol_15s IS NOT NULL AND realized_vol_60s IS NOT NULL)::BIGINT AS pairs,
       CASE WHEN COUNT(*) FILTER (WHERE realized_vol_15s IS NOT NULL AND realized_vol_60s IS NOT NULL) >= 2
             AND stddev_samp(CASE WHEN realized_vol_60s IS NOT NULL THEN realized_vol_15s END) > 0 AND stddev_samp(CASE WHEN realized_vol_15s IS NOT NULL THEN realized_vol_60s END) > 0
            THEN covar_samp(CASE WHEN realized_vol_60s IS NOT NULL THEN realized_vol_15s END, CASE WHEN realized_vol_15s IS NOT NULL THEN realized_vol_60s END)
                 / (stddev_samp(CASE WHEN realized_vol_60s IS NOT NULL THEN realized_vol_15s END) * stddev_samp(CASE WHEN realized_vol_15s IS NOT NULL THEN realized_vol_60s END)) END AS correlation
FROM ds GROUP BY dataset
UNION ALL SELECT dataset, 'realized_vol_15s' AS column_a, 'price_range_15s' AS column_b, COUNT(*) FILTER (WHERE realized_vol_15s IS NOT NULL AND price_range_15s IS NOT NULL)::BIGINT AS pairs,
       CASE WHEN COUNT(*) FILTER (WHERE realized_vol_15s IS NOT NULL AND price_range_15s IS NOT NULL) >= 2
             AND stddev_samp(CASE WHEN price_range_15s IS NOT NULL THEN realized_vol_15s END) > 0 AND stddev_samp(CASE WHEN realized_vol_15s IS NOT NULL THEN price_range_15s END) > 0
            THEN covar_samp(CASE WHEN price_range_15s IS NOT NULL THEN realized_vol_15s END, CASE WHEN realized_vol_15s IS NOT NULL THEN price_range_15s END)
                 / (stddev_samp(CASE WHEN price_range_15s IS NOT NULL THEN realized_vol_15s END) * stddev_samp(CASE WHEN realized_vol_15s IS NOT NULL THEN price_range_15s END)) END AS correlation
FROM ds GROUP BY dataset
UNION ALL SELECT dataset, 'realized_vol_15s' AS column_a, 'price_range_60s' AS column_b, COUNT(*) FILTER (WHERE realized_vol_15s IS NOT NULL AND price_range_60s IS NOT NULL)::BIGINT AS pairs,
       CASE WHEN COUNT(*) FILTER (WHERE realized_vol_15s IS NOT NULL AND price_range_60s IS NOT NULL) >= 2
             AND stddev_samp(CASE WHEN price_range_60s IS NOT NULL THEN realized_vol_15s END) > 0 AND stddev_samp(CASE WHEN realized_vol_15s IS NOT NULL THEN price_range_60s END) > 0
            THEN covar_samp(CASE WHEN price_range_60s IS NOT NULL THEN realized_vol_15s END, CASE WHEN realized_vol_15s IS NOT NULL THEN price_range_60s END)
                 / (stddev_samp(CASE WHEN price_range_60s IS NOT NULL THEN realized_vol_15s END) * stddev_samp(CASE WHEN realized_vol_15s IS NOT NULL THEN price_range_60s END)) END AS correlation
FROM ds GROUP BY dataset
UNION ALL SELECT dataset, 'realized_vol_15s' AS column_a, 'ewma_abs_return' AS column_b, COUNT(*) FILTER (WHERE realized_vol_15s IS NOT NULL AND ewma_abs_return IS NOT NULL)::BIGINT AS pairs,
       CASE WHEN COUNT(*) FILTER (WHERE realized_vol_15s IS NOT NULL AND ewma_abs_return IS NOT NULL) >= 2
             AND stddev_samp(CASE WHEN ewma_abs_return IS NOT NULL THEN realized_vol_15s END) > 0 AND stddev_samp(CASE WHEN realized_vol_15s IS NOT NULL THEN ewma_abs_return END) > 0
            THEN covar_samp(CASE WHEN ewma_abs_return IS NOT NULL THEN realized_vol_15s END, CASE WHEN realized_vol_15s IS NOT NULL THEN ewma_abs_return END)
                 / (stddev_samp(CASE WHEN ewma_abs_return IS NOT NULL THEN realized_vol_15s END) * stddev_samp(CASE WHEN realized_vol_15s IS NOT NULL THEN ewma_abs_return END)) END AS correlation
FROM ds GROUP BY dataset
UNION ALL SELECT dataset, 'realized_vol_15s' AS column_a, 'sigma_future_60s' AS column_b, COUNT(*) FILTER (WHERE realized_vol_15s IS NOT NULL AND sigma_future_60s IS NOT NULL)::BIGINT AS pairs,
       CASE WHEN COUNT(*) FILTER (WHERE realized_vol_15s IS NOT NULL AND sigma_future_60s IS NOT NULL) >= 2
             AND stddev_samp(CASE WHEN sigma_future_60s IS NOT NULL THEN realized_vol_15s END) > 0 AND stddev_samp(CASE WHEN realized_vol_15s IS NOT NULL THEN sigma_future_60s END) > 0
            THEN covar_samp(CASE WHEN sigma_future_60s IS NOT NULL THEN realized_vol_15s END, CASE WHEN realized_vol_15s IS NOT NULL THEN sigma_future_60s END)
                 / (stddev_samp(CASE WHEN sigma_future_60s IS NOT NULL THEN realized_vol_15s END) * stddev_samp(CASE WHEN realized_vol_15s IS NOT NULL THEN sigma_future_60s END)) END AS correlation
FROM ds GROUP BY dataset
UNION ALL SELECT dataset, 'realized_vol_60s' AS column_a, 'price_range_15s' AS column_b, COUNT(*) FILTER (WHERE realized_vol_60s IS NOT NULL AND price_range_15s IS NOT NULL)::BIGINT AS pairs,
       CASE WHEN COUNT(*) FILTER (WHERE realized_vol_60s IS NOT NULL AND price_range_15s IS NOT NULL) >= 2
             AND stddev_samp(CASE WHEN price_range_15s IS NOT NULL THEN realized_vol_60s END) > 0 AND stddev_samp(CASE WHEN realized_vol_60s IS NOT NULL THEN price_range_15s END) > 0
            THEN covar_samp(CASE WHEN price_range_15s IS NOT NULL THEN realized_vol_60s END, CASE WHEN realized_vol_60s IS NOT NULL THEN price_range_15s END)
                 / (stddev_samp(CASE WHEN price_range_15s IS NOT NULL THEN realized_vol_60s END) * stddev_samp(CASE WHEN realized_vol_60s IS NOT NULL THEN price_range_15s END)) END AS correlation
FROM ds GROUP BY dataset
UNION ALL SELECT dataset, 'realized_vol_60s' AS column_a, 'price_range_60s' AS column_b, COUNT(*) FILTER (WHERE realized_vol_60s IS NOT NULL AND price_range_60s IS NOT NULL)::BIGINT AS pairs,
       CASE WHEN COUNT(*) FILTER (WHERE realized_vol_60s IS NOT NULL AND price_range_60s IS NOT NULL) >= 2
             AND stddev_samp(CASE WHEN price_range_60s IS NOT NULL THEN realized_vol_60s END) > 0 AND stddev_samp(CASE WHEN realized_vol_60s IS NOT NULL THEN price_range_60s END) > 0
            THEN covar_samp(CASE WHEN price_range_60s IS NOT NULL THEN realized_vol_60s END, CASE WHEN realized_vol_60s IS NOT NULL THEN price_range_60s END)
                 / (stddev_samp(CASE WHEN price_range_60s IS NOT NULL THEN realized_vol_60s END) * stddev_samp(CASE WHEN realized_vol_60s IS NOT NULL THEN price_range_60s END)) END AS correlation
FROM ds GROUP BY dataset
UNION ALL SELECT dataset, 'realized_vol_60s' AS column_a, 'ewma_abs_return' AS column_b, COUNT(*) FILTER (WHERE realized_vol_60s IS NOT NULL AND ewma_abs_return IS NOT NULL)::BIGINT AS pairs,
       CASE WHEN COUNT(*) FILTER (WHERE realized_vol_60s IS NOT NULL AND ewma_abs_return IS NOT NULL) >= 2
             AND stddev_samp(CASE WHEN ewma_abs_return IS NOT NULL THEN realized_vol_60s END) > 0 AND stddev_samp(CASE WHEN realized_vol_60s IS NOT NULL THEN ewma_abs_return END) > 0
            THEN covar_samp(CASE WHEN ewma_abs_return IS NOT NULL THEN realized_vol_60s END, CASE WHEN realized_vol_60s IS NOT NULL THEN ewma_abs_return END)
                 / (stddev_samp(CASE WHEN ewma_abs_return IS NOT NULL THEN realized_vol_60s END) * stddev_samp(CASE WHEN realized_vol_60s IS NOT NULL THEN ewma_abs_return END)) END AS correlation
FROM ds GROUP BY dataset
UNION ALL SELECT dataset, 'realized_vol_60s' AS column_a, 'sigma_future_60s' AS column_b, COUNT(*) FILTER (WHERE realized_vol_60s IS NOT NULL AND sigma_future_60s IS NOT NULL)::BIGINT AS pairs,
       CASE WHEN COUNT(*) FILTER (WHERE realized_vol_60s IS NOT NULL AND sigma_future_60s IS NOT NULL) >= 2
             AND stddev_samp(CASE WHEN sigma_future_60s IS NOT NULL THEN realized_vol_60s END) > 0 AND stddev_samp(CASE WHEN realized_vol_60s IS NOT NULL THEN sigma_future_60s END) > 0
            THEN covar_samp(CASE WHEN sigma_future_60s IS NOT NULL THEN realized_vol_60s END, CASE WHEN realized_vol_60s IS NOT NULL THEN sigma_future_60s END)
                 / (stddev_samp(CASE WHEN sigma_future_60s IS NOT NULL THEN realized_vol_60s END) * stddev_samp(CASE WHEN realized_vol_60s IS NOT NULL THEN sigma_future_60s END)) END AS correlation
FROM ds GROUP BY dataset
UNION ALL SELECT dataset, 'price_range_15s' AS column_a, 'price_range_60s' AS column_b, COUNT(*) FILTER (WHERE price_range_15s IS NOT NULL AND price_range_60s IS NOT NULL)::BIGINT AS pairs,
       CASE WHEN COUNT(*) FILTER (WHERE price_range_15s IS NOT NULL AND price_range_60s IS NOT NULL) >= 2
             AND stddev_samp(CASE WHEN price_range_60s IS NOT NULL THEN price_range_15s END) > 0 AND stddev_samp(CASE WHEN price_range_15s IS NOT NULL THEN price_range_60s END) > 0
            THEN covar_samp(CASE WHEN price_range_60s IS NOT NULL THEN price_range_15s END, CASE WHEN price_range_15s IS NOT NULL THEN price_range_60s END)
                 / (stddev_samp(CASE WHEN price_range_60s IS NOT NULL THEN price_range_15s END) * stddev_samp(CASE WHEN price_range_15s IS NOT NULL THEN price_range_60s END)) END AS correlation
FROM ds GROUP BY dataset
UNION ALL SELECT dataset, 'price_range_15s' AS column_a, 'ewma_abs_return' AS column_b, COUNT(*) FILTER (WHERE price_range_15s IS NOT NULL AND ewma_abs_return IS NOT NULL)::BIGINT AS pairs,
       CASE WHEN COUNT(*) FILTER (WHERE price_range_15s IS NOT NULL AND ewma_abs_return IS NOT NULL) >= 2
             AND stddev_samp(CASE WHEN ewma_abs_return IS NOT NULL THEN price_range_15s END) > 0 AND stddev_samp(CASE WHEN price_range_15s IS NOT NULL THEN ewma_abs_return END) > 0
            THEN covar_samp(CASE WHEN ewma_abs_return IS NOT NULL THEN price_range_15s END, CASE WHEN price_range_15s IS NOT NULL THEN ewma_abs_return END)
                 / (stddev_samp(CASE WHEN ewma_abs_return IS NOT NULL THEN price_range_15s END) * stddev_samp(CASE WHEN price_range_15s IS NOT NULL THEN ewma_abs_return END)) END AS correlation
FROM ds GROUP BY dataset
UNION ALL SELECT dataset, 'price_range_15s' AS column_a, 'sigma_future_60s' AS column_b, COUNT(*) FILTER (WHERE price_range_15s IS NOT NULL AND sigma_future_60s IS NOT NULL)::BIGINT AS pairs,
       CASE WHEN COUNT(*) FILTER (WHERE price_range_15s IS NOT NULL AND sigma_future_60s IS NOT NULL) >= 2
             AND stddev_samp(CASE WHEN sigma_future_60s IS NOT NULL THEN price_range_15s END) > 0 AND stddev_samp(CASE WHEN price_range_15s IS NOT NULL THEN sigma_future_60s END) > 0
            THEN covar_samp(CASE WHEN sigma_future_60s IS NOT NULL THEN price_range_15s END, CASE WHEN price_range_15s IS NOT NULL THEN sigma_future_60s END)
                 / (stddev_samp(CASE WHEN sigma_future_60s IS NOT NULL THEN price_range_15s END) * stddev_samp(CASE WHEN price_range_15s IS NOT NULL THEN sigma_future_60s END)) END AS correlation
FROM ds GROUP BY dataset
UNION ALL SELECT dataset, 'price_range_60s' AS column_a, 'ewma_abs_return' AS column_b, COUNT(*) FILTER (WHERE price_range_60s IS NOT NULL AND ewma_abs_return IS NOT NULL)::BIGINT AS pairs,
       CASE WHEN COUNT(*) FILTER (WHERE price_range_60s IS NOT NULL AND ewma_abs_return IS NOT NULL) >= 2
             AND stddev_samp(CASE WHEN ewma_abs_return IS NOT NULL THEN price_range_60s END) > 0 AND stddev_samp(CASE WHEN price_range_60s IS NOT NULL THEN ewma_abs_return END) > 0
            THEN covar_samp(CASE WHEN ewma_abs_return IS NOT NULL THEN price_range_60s END, CASE WHEN price_range_60s IS NOT NULL THEN ewma_abs_return END)
                 / (stddev_samp(CASE WHEN ewma_abs_return IS NOT NULL THEN price_range_60s END) * stddev_samp(CASE WHEN price_range_60s IS NOT NULL THEN ewma_abs_return END)) END AS correlation
FROM ds GROUP BY dataset
UNION ALL SELECT dataset, 'price_range_60s' AS column_a, 'sigma_future_60s' AS column_b, COUNT(*) FILTER (WHERE price_range_60s IS NOT NULL AND sigma_future_60s IS NOT NULL)::BIGINT AS pairs,
       CASE WHEN COUNT(*) FILTER (WHERE price_range_60s IS NOT NULL AND sigma_future_60s IS NOT NULL) >= 2
             AND stddev_samp(CASE WHEN sigma_future_60s IS NOT NULL THEN price_range_60s END) > 0 AND stddev_samp(CASE WHEN price_range_60s IS NOT NULL THEN sigma_future_60s END) > 0
            THEN covar_samp(CASE WHEN sigma_future_60s IS NOT NULL THEN price_range_60s END, CASE WHEN price_range_60s IS NOT NULL THEN sigma_future_60s END)
                 / (stddev_samp(CASE WHEN sigma_future_60s IS NOT NULL THEN price_range_60s END) * stddev_samp(CASE WHEN price_range_60s IS NOT NULL THEN sigma_future_60s END)) END AS correlation
FROM ds GROUP BY dataset
UNION ALL SELECT dataset, 'ewma_abs_return' AS column_a, 'sigma_future_60s' AS column_b, COUNT(*) FILTER (WHERE ewma_abs_return IS NOT NULL AND sigma_future_60s IS NOT NULL)::BIGINT AS pairs,
       CASE WHEN COUNT(*) FILTER (WHERE ewma_abs_return IS NOT NULL AND sigma_future_60s IS NOT NULL) >= 2
             AND stddev_samp(CASE WHEN sigma_future_60s IS NOT NULL THEN ewma_abs_return END) > 0 AND stddev_samp(CASE WHEN ewma_abs_return IS NOT NULL THEN sigma_future_60s END) > 0
            THEN covar_samp(CASE WHEN sigma_future_60s IS NOT NULL THEN ewma_abs_return END, CASE WHEN ewma_abs_return IS NOT NULL THEN sigma_future_60s END)
                 / (stddev_samp(CASE WHEN sigma_future_60s IS NOT NULL THEN ewma_abs_return END) * stddev_samp(CASE WHEN ewma_abs_return IS NOT NULL THEN sigma_future_60s END)) END AS correlation
FROM ds GROUP BY dataset
