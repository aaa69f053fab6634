-- Each product's rows at positions divisible by max(1, floor(n / 400)).
WITH p AS (
  SELECT product_id, (CAST(window_end_ts AS TIMESTAMPTZ) AT TIME ZONE 'UTC') AS window_end_ts, source, midprice, realized_vol_60s, label,
         row_number() OVER (PARTITION BY product_id ORDER BY (CAST(window_end_ts AS TIMESTAMPTZ) AT TIME ZONE 'UTC') ASC NULLS FIRST, source ASC NULLS FIRST, midprice ASC NULLS FIRST,
           realized_vol_60s ASC NULLS FIRST, label ASC NULLS FIRST) - 1 AS pos,
         COUNT(*) OVER (PARTITION BY product_id) AS n
  FROM bar_features
)
SELECT product_id, pos::BIGINT AS pos, window_end_ts, source, midprice, realized_vol_60s, label::BIGINT AS label
FROM p WHERE pos % GREATEST(1, n // 400) = 0
