-- First and last mid per product (ties: smallest first mid, largest last mid).
WITH b AS (
  SELECT product_id, (CAST(window_end_ts AS TIMESTAMPTZ) AT TIME ZONE 'UTC') AS ts, CASE WHEN isnan(midprice) THEN NULL ELSE midprice END AS mid
  FROM bar_features
), e AS (
  SELECT product_id, MIN(ts) AS first_ts, MAX(ts) AS last_ts FROM b GROUP BY product_id
), f AS (
  SELECT b.product_id, MIN(b.mid) AS first_mid FROM b JOIN e ON b.product_id = e.product_id AND b.ts = e.first_ts GROUP BY b.product_id
), l AS (
  SELECT b.product_id, MAX(b.mid) AS last_mid FROM b JOIN e ON b.product_id = e.product_id AND b.ts = e.last_ts GROUP BY b.product_id
)
SELECT e.product_id, e.first_ts, f.first_mid, e.last_ts, l.last_mid,
       CASE WHEN f.first_mid <> 0 THEN (l.last_mid - f.first_mid) / f.first_mid * 100.0 END AS delta_pct
FROM e JOIN f ON e.product_id = f.product_id JOIN l ON e.product_id = l.product_id
